"""Encode whole texts with byte-level BPE tokenizers inside Spark tasks, each different word once."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

TOKENIZER_FILE = "byte_bpe_50k.json"

#: Bytes of text that are encoded at once; a longer text is taken alone.
SLAB = 4 << 20
#: Words that go to the tokenizer as one text, and texts that go to it at once; its results are large.
JOINED, AT_ONCE = 64, 256
#: An encoder starts to remember words anew when it has so many; they take about 50 bytes each.
MAX_WORDS = 500_000

#: First bytes of white space outside ASCII.  Many other characters start with them too.
_WIDE_SPACE = b"\xc2\xe1\xe2\xe3"
_SPACE = b"\t\n\x0b\x0c\r "


def byte_set(members: bytes) -> np.ndarray:
    """A table that says for every byte whether it is one of ``members``."""
    return np.isin(np.arange(256), list(members))


class Words(NamedTuple):
    """The words of some texts, in order: text i has those from ``bounds[i]`` to ``bounds[i + 1]``."""

    different: pa.StringArray
    numbers: np.ndarray  # which of the different words each one is
    bounds: np.ndarray


def cut_words(texts: pa.StringArray, before: np.ndarray, start: np.ndarray, after: np.ndarray) -> Words:
    """Cut texts before every byte in ``start`` that has one of ``before`` in front and one of ``after`` behind it."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    low, high = int(ends[0]), int(ends[-1])
    if low == high:
        return Words(pa.array([], pa.string()), np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[low:high]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-2] = before[data[:-2]] & start[data[1:-1]] & after[data[2:]] if len(data) > 2 else False
    cut[np.maximum(ends - low - 1, 0)] = False  # the last byte of a text has nothing behind it
    cut[ends - low] = True
    places = np.flatnonzero(cut)
    offsets = pa.py_buffer((places + low).astype(np.int32))
    words = pa.StringArray.from_buffers(len(places) - 1, offsets, texts.buffers()[2]).dictionary_encode()
    return Words(words.dictionary, words.indices.to_numpy(), np.searchsorted(places, ends - low))


def slabs(texts: pa.Array, size: int = SLAB) -> Iterator[pa.StringArray]:
    """Runs of texts of ``size`` bytes at most, or of one text; nulls become empty texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64))
    at = 0
    while at < len(texts):
        before = int(ends[at - 1]) if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
        yield texts.slice(at, stop - at)
        at = stop


def gather(values: np.ndarray, bounds: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``values[bounds[i]:bounds[i + 1]]`` of all ``wanted`` i in a row, and where each one starts there."""
    sizes = np.diff(bounds)[wanted]
    starts = np.concatenate(([0], np.cumsum(sizes)))
    return values[np.repeat(bounds[wanted] - starts[:-1], sizes) + np.arange(starts[-1])], starts


class TextEncoder:
    """Encodes texts word by word and remembers the ids of words, as most words of a corpus repeat.

    These tokenizers never merge across the last white space before a word, so texts may be cut there.
    They aren't cut before a character that may be white space outside ASCII or start an added token,
    such as ``<|endoftext|>``, which the tokenizer looks for before it splits.

    With ``plain``, added tokens are ordinary text.
    """

    def __init__(self, tokenizer_json: str, plain: bool = False) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = plain
        suffix = json.loads(tokenizer_json)["model"].get("end_of_word_suffix") or ""
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)  # bytes of every token
        for token, number in vocabulary.items():
            self.sizes[number] = len(token.removesuffix(suffix))
        added = b"" if plain else bytes(t.content.encode()[0] for t in self._tokenizer.get_added_tokens_decoder().values())
        self._rules = ~byte_set(b""), byte_set(_SPACE), ~byte_set(_SPACE + _WIDE_SPACE + added)
        self._drops_space = not self._tokenizer.encode(" ", add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        self._known, self._ids, self._bounds = pa.array([], pa.string()), np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _tokenize(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each text has."""
        ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for at in range(0, len(texts), AT_ONCE):
            found = [x.ids for x in self._tokenizer.encode_batch_fast(texts[at : at + AT_ONCE], add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32, int(sizes[-1].sum())))
        return np.concatenate(ids), np.concatenate(sizes)

    def encode_words(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of different words in a row, and where each word's ids start and end there."""
        if len(self._known) > MAX_WORDS:
            self._forget()
        places = pc.index_in(words, value_set=self._known)
        new = places.is_null().to_numpy(zero_copy_only=False)
        numbers = np.where(new, len(self._known) + np.cumsum(new) - 1, places.fill_null(0).to_numpy())
        fresh = words.filter(pa.array(new))
        ids, bounds = self._encode_new(fresh)
        self._known, self._ids = pa.concat_arrays([self._known, fresh]), np.concatenate((self._ids, ids))
        self._bounds = np.concatenate((self._bounds, self._bounds[-1] + bounds[1:]))
        return gather(self._ids, self._bounds, numbers)

    def _encode_new(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode_words``, by the tokenizer.

        Words that start with one white space are joined to longer texts, which the tokenizer takes faster,
        and told apart by the bytes of their tokens.  A tokenizer that drops white space changes letters
        too; of these, ASCII and the accented letters up to U+00FF keep their number of bytes.
        """
        if not len(words):
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
        data = np.frombuffer(words.buffers()[2], np.uint8)
        white = byte_set(_SPACE)
        sizes = np.diff(ends)
        joined = white[data[ends[:-1]]] & (sizes > 1) & self._rules[2][data[np.minimum(ends[:-1] + 1, len(data) - 1)]]
        if self._drops_space:
            steady = np.concatenate(([0], np.cumsum((data > 0xC3) | (data == 0xC2))))
            spaces = np.concatenate(([0], np.cumsum(white[data])))
            joined &= np.diff(steady[ends]) == 0
            sizes = sizes - np.diff(spaces[ends])
        together, alone = np.flatnonzero(joined), np.flatnonzero(~joined)
        texts = words.take(pa.array(together)).to_pylist()
        ids, _ = self._tokenize(["".join(texts[at : at + JOINED]) for at in range(0, len(texts), JOINED)])
        reached, wanted = np.cumsum(self.sizes[ids]), np.cumsum(sizes[together])
        stops = np.searchsorted(reached, wanted) + 1
        if len(together) and (stops[-1] != len(ids) or (reached[stops - 1] != wanted).any()):
            raise ValueError("this tokenizer doesn't keep the bytes of its texts")
        rest, counts = self._tokenize(words.take(pa.array(alone)).to_pylist())
        lengths = np.zeros(len(words), np.int64)
        lengths[together], lengths[alone] = np.diff(stops, prepend=0), counts
        starts = np.zeros(len(words), np.int64)
        starts[together], starts[alone] = stops - lengths[together], len(ids) + np.cumsum(counts) - counts
        bounds = np.concatenate(([0], np.cumsum(lengths)))
        every = np.concatenate((ids, rest))
        return every[np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])], bounds

    def encode(self, texts: pa.Array | Sequence[str | None]) -> Iterator[np.ndarray]:
        """Each text's ids; a null counts as an empty text."""
        for slab in slabs(texts if isinstance(texts, (pa.Array, pa.ChunkedArray)) else pa.array(texts, pa.string())):
            words = cut_words(slab, *self._rules)
            ids, starts = gather(*self.encode_words(words.different), words.numbers)
            yield from np.split(ids, starts[words.bounds[1:-1]])


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> TextEncoder:
    return TextEncoder(tokenizer_json)


def shared_tokenizer(spark: SparkSession, folder: str | None = None, name: str = TOKENIZER_FILE) -> Broadcast[str]:
    """Read the tokenizer's definition on the driver, for tasks that may not see the driver's files.

    ``folder`` holds the file ``name``; the default is the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(tokenizer: Broadcast[str], texts: pa.Array | Sequence[str | None], end_id: int) -> Iterator[bytes]:
    """Ids of every text followed by ``end_id``, as little-endian unsigned 32-bit integers."""
    end = end_id.to_bytes(4, "little")
    return (ids.tobytes() + end for ids in _encoder(tokenizer.value).encode(texts))
