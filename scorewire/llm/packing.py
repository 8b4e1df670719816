"""Pack encoded documents into training sequences of a fixed length with hardly any padding.

Every task fills its own sequences while it reads, so nothing is shuffled.  A document that is longer
than a sequence gives whole sequences first; what remains of it waits in a bounded pool.  A sequence
is filled from the pool by a subset-sum search: the longest waiting piece is taken, then the multiset
of lengths that comes closest to the room left.  If some room stays, the next piece is cut to fill it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame

from scorewire.llm.encoding import encode_texts

WINDOW = 2048
#: Pieces that wait at once in a task.
POOL = 4096

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def closest_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length to take so that they leave the least of ``room``.

    Bit t of ``reach`` says whether some choice adds up to t.  Lengths are tried from the longest on
    until the room is met exactly; then the choice is read back from the bits before each length.
    """
    mask, reach, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        steps.append((length, reach))
        for _ in range(min(counts[length], room // length)):
            wider = reach | (reach << length) & mask
            if wider == reach:
                break
            reach = wider
        if reach >> room & 1:
            break
    total, taken = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            taken[length] = taken.get(length, 0) + 1
    return taken


class SequenceFiller:
    """Takes documents one by one and yields placed pieces."""

    def __init__(self, first_sequence: int, window: int = WINDOW, pool: int = POOL) -> None:
        self._next, self._window, self._limit = first_sequence, window, pool
        self._waiting: dict[int, list[tuple]] = {}
        self._counts: dict[int, int] = {}
        self._size = 0

    def _wait(self, piece: tuple) -> None:
        length = len(piece[2]) // 4
        self._waiting.setdefault(length, []).append(piece)
        self._counts[length] = self._counts.get(length, 0) + 1
        self._size += 1

    def _take(self, length: int) -> tuple:
        piece = self._waiting[length].pop()
        self._counts[length] -= 1
        self._size -= 1
        if not self._counts[length]:
            del self._counts[length], self._waiting[length]
        return piece

    def _place(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, tokens in pieces:
            yield doc_id, start, len(ids) // 4, ids, tokens, self._next, offset
            offset += len(ids) // 4
        self._next += 1

    def _fill(self, room: int) -> Iterator[tuple]:
        pieces = []
        longest = max((x for x in self._counts if x <= room), default=0)
        if longest:
            pieces.append(self._take(longest))
            for length, count in closest_fill(self._counts, room - longest).items():
                pieces += [self._take(length) for _ in range(count)]
        room -= sum(len(piece[2]) // 4 for piece in pieces)
        if room and self._size:  # every piece that waits is longer than the room
            doc_id, start, ids, tokens = self._take(min(self._counts))
            pieces.append((doc_id, start, ids[: 4 * room], tokens))
            self._wait((doc_id, start + room, ids[4 * room :], tokens))
        yield from self._place(pieces)

    def add(self, doc_id: int, ids: bytes) -> Iterator[tuple]:
        tokens, step = len(ids) // 4, 4 * self._window
        whole = len(ids) - len(ids) % step
        for at in range(0, whole, step):
            yield from self._place([(doc_id, at // 4, ids[at : at + step], tokens)])
        if whole < len(ids):
            self._wait((doc_id, whole // 4, ids[whole:], tokens))
        if self._size > self._limit:
            while self._size > self._limit // 2:
                yield from self._fill(self._window)

    def finish(self) -> Iterator[tuple]:
        """Place what waits.  The last tokens go to sequences as long as a power of two, unpadded."""
        left = sum(length * count for length, count in self._counts.items())
        while left:
            room = min(self._window, 1 << (left.bit_length() - 1))
            yield from self._fill(room)
            left -= room


def pack_documents(docs: DataFrame, tokenizer: Broadcast[str], end_id: int, window: int = WINDOW) -> DataFrame:
    """Encode ``text`` of every row, end it with ``end_id`` and place all ids in sequences.

    Returns one row per piece: its document, the document's ids before it (``start``), its ``ids``
    (little-endian unsigned 32-bit), the document's number of ids, and its place.  Every id is in
    exactly one piece and a sequence has no gaps.  Sequences hold ``window`` ids; only at the end of a
    task they may be shorter, and are then as long as a power of two.

    A null or empty text is just its end id.  Repeated rows are packed one by one, a null ``doc_id``
    stays null, other columns are ignored, and an empty table gives no pieces.  ``window`` has to be a
    power of two.
    """
    if window < 1 or window & (window - 1):
        raise ValueError(f"window must be a power of two, not {window}")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filler = SequenceFiller(TaskContext.get().partitionId() << 40, window)
        rows: list[tuple] = []
        held = 0

        def batch() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * len(_ARROW)
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, _ARROW.types)], schema=_ARROW)

        for incoming in batches:
            encoded = encode_texts(tokenizer, incoming.column(1), end_id)
            for doc_id, ids in zip(incoming.column(0).to_pylist(), encoded):
                for row in filler.add(doc_id, ids):
                    rows.append(row)
                    held += len(row[3])
                if held > 1 << 21:
                    yield batch()
                    rows.clear()
                    held = 0
        rows.extend(filler.finish())
        yield batch()

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)
