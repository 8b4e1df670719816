"""Pack whole documents into as few sequences as possible by linear grouping and best fit.

Lengths are whole numbers up to the sequence length, so a count per length says all that a packing plan
needs.  The plan is made from these counts on Spark's driver and is as small for billions of documents as
for thousands; documents then find their places by their rank among those of equal length.

The plan rounds large lengths up to the greatest of their group, with equally many documents in each group.
For these few sizes a linear programme finds which configurations of a sequence to use, and how often.
Actual documents take the places, so room is left; documents that have no place yet, all small ones
among them, go from the longest on to the sequence that they fill best.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewire.llm.encoding import encode_texts

WINDOW = 4096
#: Groups of large lengths.
GROUPS = 48
#: Shares of a sequence above which a length may count as large; the best plan of these wins.  With few small
#: documents to fill gaps, a low share gives fewer sequences.
LARGE = (1 / 2, 1 / 4, 1 / 8)

_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                     ("ids", pa.binary()), ("task", pa.int32()), ("nth", pa.int64())])


class Slots(NamedTuple):
    """Places for documents: those of ``length`` with ranks from ``rank`` on go to the sequences from ``sequence`` on."""

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def group_lengths(counts: Mapping[int, int], groups: int) -> list[list[list[int]]]:
    """Split documents, the longest first, into groups of equal size; a group lists ``[length, count]``."""
    each, found, room = -(-sum(counts.values()) // groups) if counts else 0, [], 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if not room:
                found.append([])
                room = each
            taken = min(left, room)
            found[-1].append([length, taken])
            left, room = left - taken, room - taken
    return found


def _best_configuration(sizes: np.ndarray, values: np.ndarray, window: int) -> np.ndarray:
    """How many of each size fill ``window`` with the greatest value."""
    best, before = np.zeros(window + 1), []
    for size, value in zip(sizes, values):
        before.append(best)
        for _ in range(window // size if value > 1e-9 else 0):
            wider = best.copy()
            np.maximum(wider[size:], before[-1][size:] if wider is best else best[:-size] + value, out=wider[size:])
            if (wider == best).all():
                break
            best = wider
    chosen, room = np.zeros(len(sizes)), window
    for n in range(len(sizes) - 1, -1, -1):
        while best[room] > before[n][room] + 1e-12:
            chosen[n] += 1
            room -= sizes[n]
        best = before[n]
    return chosen


def choose_configurations(sizes: np.ndarray, demand: np.ndarray, window: int) -> Iterator[tuple[np.ndarray, int]]:
    """Configurations for the sizes and how many sequences use each, rounded down.

    Solves the linear programme of the fewest sequences, with a new configuration in each step as long as
    one saves more than a thousandth of a sequence.
    """
    basis = np.diag((window // sizes).astype(float))
    used = demand / np.diag(basis)
    while True:
        values = np.linalg.solve(basis.T, np.ones(len(sizes)))
        new = _best_configuration(sizes, values, window)
        if values @ new <= 1.001:
            break
        change = np.linalg.solve(basis, new)
        steps = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        leaves = int(steps.argmin())
        used = np.maximum(used - steps[leaves] * change, 0)
        used[leaves], basis[:, leaves] = steps[leaves], new
    for column, times in zip(basis.T, used):
        if int(times + 1e-6):
            yield column.round().astype(int), int(times + 1e-6)


class _Rooms:
    """Sequences by the room that they have left; equal ones are kept as one entry with their number."""

    def __init__(self) -> None:
        self._by_room: dict[int, list[tuple[int, tuple]]] = {}
        self._rooms: list[int] = []

    def put(self, room: int, number: int, contents: tuple) -> None:
        if room not in self._by_room:
            insort(self._rooms, room)
        self._by_room.setdefault(room, []).append((number, contents))

    def take(self, length: int) -> tuple[int, int, tuple] | None:
        """Sequences with the least room for ``length``: their room, number and contents."""
        at = bisect_left(self._rooms, length)
        if at == len(self._rooms):
            return None
        room = self._rooms[at]
        number, contents = self._by_room[room].pop()
        if not self._by_room[room]:
            del self._by_room[room], self._rooms[at]
        return room, number, contents

    def all(self) -> Iterator[tuple[int, tuple]]:
        for room in self._rooms:
            yield from self._by_room[room]


def _fill_sequences(counts: Mapping[int, int], window: int, groups: int, large: float) -> list[tuple[int, tuple]]:
    """Sequences as lists of lengths, each list with the number of sequences that have it."""
    left, rooms = dict(counts), _Rooms()
    grouped = group_lengths({length: n for length, n in counts.items() if length > window * large}, groups)
    if grouped:
        # Groups that round up to the same size are one size.
        sizes = sorted({own[0][0] for own in grouped}, reverse=True)
        waiting = {size: [part for own in grouped if own[0][0] == size for part in own] for size in sizes}
        demand = np.array([sum(n for _, n in waiting[size]) for size in sizes], float)
        for configuration, times in choose_configurations(np.array(sizes), demand, window):
            runs = [(times, ())]
            for size in [size for size, n in zip(sizes, configuration) for _ in range(n)]:
                filled = []
                for number, contents in runs:
                    while number and waiting[size]:
                        length, n = waiting[size][0]
                        taken = min(n, number)
                        filled.append((taken, (*contents, length)))
                        left[length] -= taken
                        number -= taken
                        waiting[size][0][1] -= taken
                        if taken == n:
                            waiting[size].pop(0)
                    if number:
                        filled.append((number, contents))
                runs = filled
            for number, contents in runs:
                if contents:
                    rooms.put(window - sum(contents), number, contents)
    for length in sorted(left, reverse=True):
        while left[length]:
            room, number, contents = rooms.take(length) or (window, left[length], ())
            each = min(room // length, left[length])
            filled = min(number, left[length] // each)
            rooms.put(room - each * length, filled, (*contents, *[length] * each))
            left[length] -= filled * each
            if number > filled and contents:
                rooms.put(room, number - filled, contents)
    return list(rooms.all())


def plan_sequences(counts: Mapping[int, int], window: int = WINDOW, groups: int = GROUPS) -> Slots:
    """Places for ``counts[length]`` documents of each length, in as few sequences of ``window`` as possible."""
    plans = [_fill_sequences(counts, window, groups, large) for large in LARGE]
    rows, first, ranks = [], 0, dict.fromkeys(counts, 0)
    for number, contents in min(plans, key=lambda plan: sum(number for number, _ in plan)):
        offset = 0
        for length in contents:
            rows.append((length, ranks[length], first, offset))
            ranks[length] += number
            offset += length
        first += number
    return Slots(*np.array(sorted(rows), np.int64).reshape(-1, 4).T)


def encode_pieces(docs: DataFrame, tokenizer: Broadcast[str], end_id: int, window: int) -> DataFrame:
    """Pieces of up to ``window`` ids of every text, numbered within each length of each task."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen, rows, held = TaskContext.get().partitionId(), [0] * (window + 1), [], 0

        def batch() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * len(_PIECES)
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, _PIECES.types)], schema=_PIECES)

        for incoming in batches:
            for doc_id, ids in zip(incoming.column(0).to_pylist(), encode_texts(tokenizer, incoming.column(1), end_id)):
                for piece, at in enumerate(range(0, len(ids), 4 * window)):
                    own = ids[at : at + 4 * window]
                    length = len(own) // 4
                    rows.append((doc_id, piece, at // 4, length, own, task, seen[length]))
                    seen[length] += 1
                    held += len(own)
                    if held > 1 << 23:
                        yield batch()
                        rows.clear()
                        held = 0
        yield batch()

    columns = "doc_id long, piece int, start long, length long, ids binary, task int, nth long"
    return docs.select("doc_id", "text").mapInArrow(encode, columns)


def pack_whole_documents(docs: DataFrame, tokenizer: Broadcast[str], end_id: int, path: str, window: int = WINDOW) -> DataFrame:
    """Encode ``text`` of every row, end it with ``end_id`` and place documents whole in few sequences.

    Returns one row per piece: ``doc_id``, ``piece``, the document's ids before it (``start``), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and ``offset``, its place there.  Only documents
    of more than ``window`` ids are cut, after every ``window`` ids.  Sequences are numbered from 0.

    A null or empty text is just its end id.  Repeated rows are packed one by one, a null ``doc_id`` stays
    null, other columns are ignored, and an empty table gives no pieces.  Pieces are saved below ``path``, a
    new folder, as their ranks must not change when a task runs again.
    """
    spark = docs.sparkSession
    encode_pieces(docs, tokenizer, end_id, window).write.parquet(f"{path}/pieces")
    pieces = spark.read.parquet(f"{path}/pieces")
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    # One row for each length, so no more than ``window``.
    found = {row.length: row.n for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.sparkContext.broadcast(plan_sequences(found, window))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        own, shift = slots.value, np.int64(1) << 48
        keys, wanted = own.length * shift + own.rank, length.to_numpy() * shift + rank.to_numpy()
        at = np.searchsorted(keys, wanted, "right") - 1
        return pd.DataFrame({"sequence_id": own.sequence[at] + wanted - keys[at], "offset": own.offset[at]})

    # Spark broadcasts the counts only while their file is small.
    ranked = pieces.join(counts.select("length", "task", "before"), ["length", "task"])
    placed = ranked.withColumn("place", place("length", F.col("before") + F.col("nth")))
    return placed.select("doc_id", "piece", "start", "length", "ids", "place.sequence_id", "place.offset")
