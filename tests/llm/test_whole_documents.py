"""Word-wise encoding against the tokenizers library, and packing of whole documents, on made-up texts."""

from __future__ import annotations

import os
import random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scorewire.llm import grouped_packing as packing
from scorewire.llm.encoding import TextEncoder, shared_tokenizer

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


@pytest.mark.parametrize("name", FILES)
@pytest.mark.parametrize("plain", [False, True])
def test_ids_equal_those_of_the_library(name, plain):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        definition = file.read()
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = plain
    signs = [*"ab Z  \n\t\r\x0b.,'s'<1  　é«“İΣß́\u0085\x1c 中😀", "<|endoftext|>", "the", "'ll "]
    choose = random.Random(5)
    texts = ["".join(choose.choices(signs, k=choose.randint(0, 30))) for _ in range(4000)]
    wanted = [x.ids for x in library.encode_batch_fast(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in TextEncoder(definition, plain).encode(texts)] == wanted


def _spread(slots, counts, window):
    """Contents of each sequence of a plan, after checks that places fit together."""
    sequences = {}
    for length, count in counts.items():
        own = np.flatnonzero(slots.length == length)
        ends = [*slots.rank[own][1:], count]
        for at, end in zip(own, ends):
            for n in range(end - slots.rank[at]):
                sequences.setdefault(int(slots.sequence[at] + n), []).append((int(slots.offset[at]), length))
    for contents in sequences.values():
        contents.sort()
        ends = np.cumsum([length for _, length in contents])
        assert [offset for offset, _ in contents] == [0, *ends[:-1]] and ends[-1] <= window
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


@pytest.mark.parametrize(
    "lengths, most",
    [([34, 33] * 300, 229), ([100] * 7, 7), ([51] * 40 + [49] * 40, 40), (list(range(1, 101)) * 5, 256), ([70, 26, 4] * 30, 30), ([1], 1), ([], 0)],
)
def test_plans_come_close_to_the_fewest_sequences(lengths, most):
    counts = {length: lengths.count(length) for length in set(lengths)}
    sequences = _spread(packing.plan_sequences(counts, 100), counts, 100)
    assert sum(map(len, sequences.values())) == len(lengths) and len(sequences) <= most


def test_whole_documents_keep_every_id(spark):
    long = " ".join(f"word{n}" for n in range(400))
    texts = [None, "", " \t\n", "One two", "one  TWO", long, long, long + " more", "naïve 日本 ok.\nLine", *[f"text {n} " * (n % 40) for n in range(300)]]
    rows = [*enumerate(texts), (3, "One two"), (None, "no id")]
    docs = spark.createDataFrame([(*row, "own", 7) for row in rows], "doc_id long, text string, piece string, length int").repartition(3)
    tokenizer = shared_tokenizer(spark, name=FILES[1])
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/whole-documents"
    found = packing.pack_whole_documents(docs, tokenizer, 1, f"{folder}-1", 128).collect()
    library, wanted = Tokenizer.from_str(tokenizer.value), []
    for doc_id, text in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        wanted += [(doc_id, n, at, crc32(ids[at : at + 128].tobytes())) for n, at in enumerate(range(0, len(ids), 128))]
    order = lambda row: (row[0] is None, row)
    assert sorted([(row.doc_id, row.piece, row.start, crc32(row.ids)) for row in found], key=order) == sorted(wanted, key=order)
    places = sorted((row.sequence_id, row.offset, row.length) for row in found)
    for before, after in zip([(-1, 0, 0), *places], places):
        assert after[:2] == ((before[0], before[1] + before[2]) if after[0] == before[0] else (before[0] + 1, 0))
        assert after[1] + after[2] <= 128
    assert places[-1][0] + 1 <= 1.02 * sum(row.length for row in found) / 128 + 1
    assert packing.pack_whole_documents(docs.where(F.lit(False)), tokenizer, 1, f"{folder}-2", 128).count() == 0
