"""Distinct word shingles of many texts at once, as 64-bit hashes computed by numpy on the UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed together until they reach this many bytes, which bounds the working memory.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """A one-to-one scramble of 64-bit numbers; every salt gives another one, and so another order."""
    x = values ^ np.uint64(salt * 0xD1B54A32D192ED03 % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random number for each byte value; A-Z count as a-z.
_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, kept for the longest slice so far."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            made = []
            for base in (_BASE, _BASE_INVERSE):
                steps = np.full(n, base, dtype=np.uint64)
                steps[0] = 1
                made.append(np.multiply.accumulate(steps))
            self.up, self.down = made
        return self.up[:n], self.down


_powers = _Powers()


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of the texts that lie between consecutive ``bounds`` in ``data`` (UTF-8 bytes).

    A word is a run without space or tab to carriage return.  Returns all hashes in order and, for
    each text, the index of its first word (with one more entry at the end).
    """
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(bounds), dtype=np.int64)
    inside = ~_IS_SPACE[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[bounds] = True
    before = np.concatenate(([False], inside[:-1])) & ~cut[:-1]
    after = np.concatenate((inside[1:], [False])) & ~cut[1:]
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    up, down = _powers.of(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * up, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, bounds)


def _slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    begin = 0
    while begin < len(offsets) - 1:
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + SLICE_BYTES, side="right")) - 1)
        yield begin, end
        begin = end


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text, in order.

    A shingle is ``width`` consecutive words.  A text with fewer words has one shingle, the whole
    sequence; one without words, and a null, has none.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.empty(0, np.uint8)
    factors = mix(np.arange(1, width + 1, dtype=np.uint64), salt=1) | np.uint64(1)
    for begin, end in _slices(offsets):
        base = offsets[begin]
        words, firsts = word_hashes(data[base : offsets[end]], offsets[begin : end + 1] - base)
        rolled = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
        for k in range(width):
            rolled += words[k : k + len(rolled)] * factors[k]
        rolled = mix(rolled)
        for first, last in zip(firsts[:-1], firsts[1:]):
            count = last - first
            if count >= width:
                own = np.sort(rolled[first : last - width + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif count:
                whole = (words[first:last] * factors[:count]).sum(dtype=np.uint64, keepdims=True)
                yield mix(whole, salt=int(count) + 1)
            else:
                yield np.empty(0, np.uint64)
