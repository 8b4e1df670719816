"""Align two tokenizers: which tokens of one cover the same bytes as which tokens of the other, and how often.

Both tokenizers cut a text before a single blank, so texts are aligned word by word, and each different word
of a batch once.  Every stretch of bytes between two neighbouring token ends lies in one token of either
side; that makes one link.

For every pair of linked ids there are bitmaps of the documents that have it, in blocks of documents.  Plane 0
holds all documents with the pair; plane k, from 1 on, holds those with bit k - 1 set in the number of
further links.  So bit counts of the planes give the pair's documents and links in the whole corpus, and the
same bitmaps say which documents get the pair's score back.  A bitmap is a list of document numbers where
that is shorter than the bits.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewire.llm.encoding import TextEncoder, byte_set, cut_words, gather, slabs

#: Documents in one block of a bitmap at most, and bytes of their texts, unless one is longer.
BLOCK, BLOCK_TEXT = 8192, 4 << 20

_TOTALS = ["n_a", "n_b", "n_groups", "n_links"]
_DOCUMENT = pa.schema([("block", pa.int64()), ("doc", pa.int32()), ("doc_id", pa.int64()), *((name, pa.int64()) for name in _TOTALS), ("groups_sha256", pa.string())])
_BITMAP = pa.schema([("block", pa.int64()), ("pair", pa.int64()), ("plane", pa.int32()), ("documents", pa.int64()), ("listed", pa.bool_()), ("bits", pa.binary())])
_SAVED = pa.schema([*_DOCUMENT, *list(_BITMAP)[1:]])
_SAVED_COLUMNS = (
    "block long, doc int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "pair long, plane int, documents long, listed boolean, bits binary"
)
_ALIGNED = pa.schema([("doc_id", pa.int64()), *((name, pa.int64()) for name in [*_TOTALS, "n_best", "count_sum"]), ("groups_sha256", pa.string())])


class AlignedWords(NamedTuple):
    """Different words with their tokens and links; ``bounds`` say where each word's links lie in ``pairs``."""

    valid: np.ndarray
    totals: np.ndarray  # ids of either side, groups and links of every word
    groups: pa.StringArray
    pairs: np.ndarray
    bounds: np.ndarray


class TokenAligner:
    """Aligns a byte-level BPE tokenizer (A) with a sentencepiece model that puts a blank before texts (B)."""

    def __init__(self, tokenizer_json: str, pieces: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self._a, self._b = TextEncoder(tokenizer_json, plain=True), SentencePieceProcessor(model_proto=pieces)
        ids = range(self._b.get_piece_size())
        texts = [self._b.id_to_piece(n) for n in ids]
        self._bytes = pa.array(
            [bytes([int(text[3:5], 16)]) if self._b.is_byte(n) else text.replace("▁", " ").encode() for n, text in zip(ids, texts)], pa.binary()
        )
        self._sizes = pc.binary_length(self._bytes).to_numpy().astype(np.int64)
        self._names = pa.array(list(map(str, range(max(len(self._a.sizes), len(texts))))))
        # A blank starts a word if no other is before it and no white space behind it.
        self.rules = ~byte_set(b" "), byte_set(b" "), ~byte_set(b"\t\n\x0b\x0c\r \xc2\xe1\xe2\xe3")

    def _pieces(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """B's ids of words that start with a blank, and their bounds."""
        found = self._b.encode([word[1:] for word in words.to_pylist()], num_threads=1)
        bounds = np.concatenate(([0], np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))))
        return np.fromiter(chain.from_iterable(found), np.int64, int(bounds[-1])), bounds

    def _keep_bytes(self, words: pa.StringArray, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Whether the bytes of B's ids are those of the word; A never changes any."""
        parts = self._bytes.take(pa.array(ids))
        ends = np.frombuffer(parts.buffers()[1], np.int32)[: len(ids) + 1] if len(ids) else np.zeros(1, np.int32)
        offsets = pa.py_buffer(ends[bounds].astype(np.int32))
        joined = pa.BinaryArray.from_buffers(pa.binary(), len(words), [None, offsets, parts.buffers()[2] or pa.py_buffer(b"")])
        return pc.equal(joined, words.cast(pa.binary())).to_numpy(zero_copy_only=False)

    def _join(self, ids: np.ndarray, bounds: np.ndarray) -> pa.StringArray:
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), self._names.take(pa.array(ids))), ",")

    def align(self, words: pa.StringArray) -> AlignedWords:
        """Tokens, groups and links of different words; one whose bytes B changes has none and isn't ``valid``."""
        a, a_bounds = self._a.encode_words(words)
        b, b_bounds = self._pieces(words)
        valid = self._keep_bytes(words, b, b_bounds)
        good = np.flatnonzero(valid)
        a, a_starts = gather(a.astype(np.int64), a_bounds, good)
        b, b_starts = gather(b, b_bounds, good)
        a_ends, b_ends = np.cumsum(self._a.sizes[a]), np.cumsum(self._sizes[b])
        ends = np.union1d(a_ends, b_ends)
        a_of, b_of = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        common = (a_ends[a_of] == ends) & (b_ends[b_of] == ends)
        a_groups, b_groups = (np.concatenate(([0], own[common] + 1)) for own in (a_of, b_of))
        groups = pc.binary_join_element_wise(self._join(a, a_groups), self._join(b, b_groups), "|")
        word_ends = np.concatenate(([0], a_ends))[a_starts]  # in bytes
        link_starts = np.searchsorted(ends, word_ends, "right")
        group_starts = np.searchsorted(ends[common], word_ends, "right")
        totals = np.zeros((len(words), 4), np.int64)
        totals[good] = np.stack([np.diff(own) for own in (a_starts, b_starts, group_starts, link_starts)], 1)
        texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(group_starts, pa.int32()), groups), ";")
        place = np.cumsum(valid) - 1
        named = texts.take(pa.array(np.maximum(place, 0), mask=~valid))
        return AlignedWords(valid, totals, named, a[a_of] << 32 | b[b_of], np.concatenate(([0], np.cumsum(totals[:, 3]))))


@lru_cache(maxsize=1)
def _aligner(tokenizer_json: str, pieces: bytes) -> TokenAligner:
    return TokenAligner(tokenizer_json, pieces)


def _bitmaps(block: int, pairs: np.ndarray, docs: np.ndarray, n_docs: int) -> Iterator[pa.RecordBatch]:
    """Planes of all pairs, given one pair and document per link."""
    known, codes = np.unique(pairs, return_inverse=True)
    keys, links = np.unique(codes * n_docs + docs, return_counts=True)
    more = links - 1
    for plane in range(1 + int(more.max(initial=0)).bit_length()):
        members = more >> (plane - 1) & 1 > 0 if plane else more >= 0
        codes, docs = np.divmod(keys[members], n_docs)
        starts = np.flatnonzero(np.diff(codes, prepend=-1))
        sizes = np.diff(np.append(starts, len(codes)))
        listed = sizes * 16 <= n_docs
        for kind in (True, False):
            chosen = np.flatnonzero(listed == kind)
            if not len(chosen):
                continue
            inside, bounds = gather(docs, np.append(starts, len(docs)), chosen)
            if kind:
                data, offsets = inside.astype("<u2"), bounds * 2
            else:
                bits = np.zeros((len(chosen), n_docs), bool)
                bits[np.repeat(np.arange(len(chosen)), sizes[chosen]), inside] = True
                data = np.packbits(bits, axis=1)
                offsets = np.arange(len(chosen) + 1) * data.shape[1]
            packed = pa.BinaryArray.from_buffers(pa.binary(), len(chosen), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data.tobytes())])
            columns = {"block": np.full(len(chosen), block), "pair": known[codes[starts[chosen]]], "plane": np.full(len(chosen), plane, np.int32),
                       "documents": sizes[chosen], "listed": np.full(len(chosen), kind), "bits": packed}
            yield _saved(len(chosen), columns)


def _saved(rows: int, columns: dict) -> pa.RecordBatch:
    return pa.record_batch([pa.array(columns[field.name], field.type) if field.name in columns else pa.nulls(rows, field.type) for field in _SAVED], schema=_SAVED)


def align_texts(docs: DataFrame, tokenizer: Broadcast[str], pieces: Broadcast[bytes]) -> DataFrame:
    """One row per document with its own figures, and one per pair, plane and block with a bitmap."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = _aligner(tokenizer.value, pieces.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            at = 0
            for slab in slabs(batch.column(1), BLOCK_TEXT):
                for first in range(0, len(slab), BLOCK):
                    texts = slab.slice(first, BLOCK)
                    yield from _align_block(aligner, block, batch.column(0).slice(at, len(texts)), texts)
                    at += len(texts)
                    block += 1

    return docs.select("doc_id", "text").mapInArrow(align, _SAVED_COLUMNS)


def _align_block(aligner: TokenAligner, block: int, doc_ids: pa.Array, texts: pa.StringArray) -> Iterator[pa.RecordBatch]:
    filled = pc.greater(pc.binary_length(texts), 0)
    spaced = pc.if_else(filled, pc.binary_join_element_wise("", texts, " "), "")
    words = cut_words(spaced, *aligner.rules)
    found = aligner.align(words.different)
    bad = np.concatenate(([0], np.cumsum(~found.valid[words.numbers])))
    good = np.diff(bad[words.bounds]) == 0
    sums = np.concatenate((np.zeros((1, 4), np.int64), np.cumsum(found.totals[words.numbers], 0)))
    totals = np.diff(sums[words.bounds], axis=0) * good[:, None]
    groups = pa.ListArray.from_arrays(pa.array(words.bounds, pa.int32()), found.groups.take(pa.array(words.numbers)))
    lines = pc.binary_join(groups, ";").cast(pa.binary())
    digests = [sha256(line.as_buffer()).hexdigest() if n else "" for line, n in zip(lines, totals[:, 0])]
    columns = {"block": np.full(len(texts), block), "doc": np.arange(len(texts), dtype=np.int32), "doc_id": doc_ids, "groups_sha256": digests}
    yield _saved(len(texts), columns | dict(zip(_TOTALS, totals.T)))
    own = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    used = good[own]
    numbers, own = words.numbers[used], own[used]
    pairs, _ = gather(found.pairs, found.bounds, numbers)
    yield from _bitmaps(block, pairs, np.repeat(own, found.totals[numbers, 3]), len(texts))


def pair_counts(saved: DataFrame) -> DataFrame:
    """``documents`` and ``links`` of every pair of ids, and whether none links A's ids to B's more often (``best``)."""
    weight = F.expr("case when plane = 0 then 1L else shiftleft(1L, plane - 1) end")
    counts = saved.where("pair is not null").groupBy("pair").agg(
        F.sum(F.when(F.col("plane") == 0, F.col("documents"))).alias("documents"), F.sum(F.col("documents") * weight).alias("links")
    )
    counts = counts.withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    most = counts.groupBy("b").agg(F.max("links").alias("most"))
    return counts.join(most, "b").select("pair", "documents", "links", (F.col("links") == F.col("most")).alias("best"))


def _return_scores(block: pa.Table) -> pa.Table:
    """Add up, for every document of a block, the scores of the pairs whose bitmaps hold it."""
    docs = block.filter(pc.is_valid(block["doc"])).sort_by("doc")
    sums = np.zeros((2, len(docs)), np.int64)
    maps = block.filter(pc.is_valid(block["pair"]))
    for listed in (True, False):
        own = maps.filter(pc.equal(maps["listed"], listed)).combine_chunks()
        for at in range(0, len(own), 4096):
            part = own.slice(at, 4096).combine_chunks()
            plane, links, best = (part[name].to_numpy() for name in ("plane", "links", "best"))
            weight = np.where(plane == 0, 1, 1 << np.maximum(plane - 1, 0).astype(np.int64))
            scores, data = np.stack((weight * best, weight * links)), b"".join(part["bits"].to_pylist())
            if listed:
                inside, every = np.frombuffer(data, "<u2"), np.repeat(scores, part["documents"].to_numpy(), axis=1)
                for total, score in zip(sums, every):
                    np.add.at(total, inside, score)
            else:
                bits = np.frombuffer(data, np.uint8).reshape(len(part), -1)
                for row, score in zip(bits, scores.T):
                    sums[:, np.flatnonzero(np.unpackbits(row, count=len(docs)))] += score[:, None]
    columns = [docs["doc_id"], *(docs[name] for name in _TOTALS), pa.array(sums[0]), pa.array(sums[1]), docs["groups_sha256"]]
    return pa.table(columns, schema=_ALIGNED)


def shared_pieces(spark: SparkSession, folder: str | None = None, name: str = "piece_bpe_32k.model") -> Broadcast[bytes]:
    """Read a sentencepiece model on the driver; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def align_tokenizers(docs: DataFrame, tokenizer: Broadcast[str], pieces: Broadcast[bytes], path: str) -> DataFrame:
    """Align the tokens that two tokenizers make of every ``text``, after a blank, and score all links.

    Returns one row per document: ``doc_id``; its tokens ``n_a`` and ``n_b``; ``n_groups``, the smallest runs of
    tokens that cover the same bytes on both sides; ``n_links``, its pairs of overlapping tokens; ``n_best``, the
    links whose pair is the most frequent one of its B id in the corpus; ``count_sum``, the corpus-wide counts of its
    links added up; and ``groups_sha256``, a digest of all groups written as ``a1,a2|b1;a3|b2``.

    A null or empty text has no tokens, nor has one that B changes; its figures are 0 and its digest is empty.
    Repeated rows count each time, a null ``doc_id`` stays null, other columns are ignored, and an empty table
    gives no rows.  Bitmaps and pair counts are saved below ``path``, a new folder.
    """
    spark = docs.sparkSession
    align_texts(docs, tokenizer, pieces).write.parquet(f"{path}/bitmaps")
    saved = spark.read.parquet(f"{path}/bitmaps")
    pair_counts(saved).write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs").select("pair", "links", F.col("best").cast("long"))
    # Pairs grow with the corpus, so they aren't broadcast; the hint spares a sort of the bitmaps.
    scored = saved.where("pair is not null").join(pairs.hint("shuffle_hash"), "pair")
    rows = scored.unionByName(saved.where("doc is not null"), allowMissingColumns=True)
    columns = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return rows.groupBy("block").applyInArrow(_return_scores, columns)
