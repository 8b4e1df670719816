"""Alignment of two tokenizers on made-up texts, against a plain version that works token by token."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from scorewire.llm import alignment
from scorewire.llm.encoding import shared_tokenizer


def _byte_table():
    """Bytes of the signs that stand for them in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = {chr(n): n for n in shown}
    return table | {chr(256 + n): byte for n, byte in enumerate(byte for byte in range(256) if byte not in shown)}


def _plain_alignment(texts):
    folder, signs = os.environ["TOKENIZER_DIR"], _byte_table()
    assert set(signs) == set(ByteLevel.alphabet())
    a, b = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    found = []
    for text in texts:
        found.append(([], [], [], []))
        if not text:
            continue
        left, right = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)
        left_bytes = [bytes(signs[sign] for sign in a.id_to_token(n)) for n in left]
        right_bytes = [bytes([int(b.id_to_piece(n)[3:5], 16)]) if b.is_byte(n) else b.id_to_piece(n).replace("▁", " ").encode() for n in right]
        if not b"".join(left_bytes) == b"".join(right_bytes) == f" {text}".encode():
            continue
        spans = []
        for parts in (left_bytes, right_bytes):
            at, own = 0, []
            for part in parts:
                own.append((at, at + len(part)))
                at += len(part)
            spans.append(own)
        links = [(x, y) for x, (low, high) in zip(left, spans[0]) for y, (begin, end) in zip(right, spans[1]) if low < end and begin < high]
        groups, before = [], 0
        for stop in sorted({end for _, end in spans[0]} & {end for _, end in spans[1]}):
            sides = [",".join(str(n) for n, (low, high) in zip(ids, own) if before <= low and high <= stop) for ids, own in zip((left, right), spans)]
            groups.append("|".join(sides))
            before = stop
        found[-1] = (left, right, groups, links)
    counts = Counter(link for *_, links in found for link in links)
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    return [
        (len(left), len(right), len(groups), len(links), sum(counts[link] == most[link[1]] for link in links), sum(counts[link] for link in links),
         sha256(";".join(groups).encode()).hexdigest() if left else "")
        for left, right, groups, links in found
    ]


def test_alignment_matches_a_plain_version(spark):
    choose = random.Random(4)
    signs = [*"ab Z   \n\t.,'1<  　é«中😀▁\u0000\u0085", "<|endoftext|>", "</s>", "<0x41>", " the", " tokenizers", "ization", " 2024", " and the"]
    texts = [None, "", " ", "  x", "x  ", "a▁b", "the the the the the " * 40]
    texts += ["".join(choose.choices(signs, k=choose.randint(1, 25))) for _ in range(500)]
    texts += [" ".join(choose.choices(["The", "unusual", "word", "aligned", "naïve", "tokens,", "\nNext"], k=60)) for _ in range(60)]
    rows = [(n, text, "own") for n, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[9], (None, "the", "own")], "doc_id long, text string, pair string").repartition(3)
    path = f"{spark.conf.get('spark.checkpoint.dir')}/alignment"
    found = alignment.align_tokenizers(docs, shared_tokenizer(spark), alignment.shared_pieces(spark), path).collect()
    wanted = _plain_alignment([*texts, texts[9], "the"])
    ids = [*range(len(texts)), 9, -1]
    assert sorted((-1 if row.doc_id is None else row.doc_id, *row[1:]) for row in found) == sorted((n, *own) for n, own in zip(ids, wanted))
    assert sum(own[0] > 0 for own in wanted) > 300
    pairs = spark.read.parquet(f"{path}/pairs")
    assert pairs.where("links < documents or documents < 1").isEmpty() and not pairs.where("links > documents").isEmpty()
    assert alignment.align_tokenizers(docs.limit(0), shared_tokenizer(spark), alignment.shared_pieces(spark), f"{path}-empty").count() == 0
