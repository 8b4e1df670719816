"""Nearest neighbours by cosine, found along several shifted Hilbert curves.

Vectors are projected to a few dimensions, shifted, and sorted by their place on a Hilbert curve, once
for each of several projections.  A query is compared with the windows around its place on every curve;
the merged and reranked result gives a bound for its true neighbours.  Each window also knows its mean
direction and the widest angle to it.  A second pass visits only the windows that may still hold a nearer
vector by that bound, so the result is exact for data of any shape; how much it skips depends on the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Curves, dimensions and bits per dimension of their keys, and vectors in a window.
CURVES, DIMENSIONS, BITS, WINDOW = 4, 6, 10, 512
#: Queries that meet a window at once, and windows that a task compares them with.
QUERIES, WINDOWS = 2048, 32

_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of every grid cell (one row of non-negative integers below 2**bits) on a Hilbert curve."""
    x = cells.astype(np.int64).T.copy()
    level = 1 << (bits - 1)
    while level > 1:
        low = level - 1
        for axis in range(len(x)):
            high = (x[axis] & level) != 0
            swap = np.where(high, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(high, low, swap)
            x[axis] ^= swap
        level >>= 1
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flip, level = np.zeros_like(x[0]), 1 << (bits - 1)
    while level > 1:
        flip ^= np.where((x[-1] & level) != 0, level - 1, 0)
        level >>= 1
    x ^= flip
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            keys = keys << 1 | (axis >> bit) & 1
    return keys


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _units(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True))


def cosines(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Row-wise cosines of unit vectors, added up in a fixed order, so equal vectors get equal values."""
    total = np.zeros(len(queries))
    for left, right in zip(queries.T, vectors.T):
        total += left * right
    return total


def nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int, least: np.ndarray | None = None) -> pa.RecordBatch:
    """The ``k`` nearest of ``vectors`` for each query but itself, ties to smaller ids, if their cosine is at least ``least``."""
    near = queries @ vectors.T
    near[query_ids[:, None] == ids] = -np.inf
    kth = np.partition(near, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(near), -2.0)
    rows, columns = np.nonzero(near >= np.maximum(kth, -2.0 if least is None else least)[:, None] - 1e-12)
    scores = cosines(queries[rows], vectors[columns])
    best = np.lexsort((ids[columns], -scores, rows))
    rows, columns, scores = rows[best], columns[best], scores[best]
    keep = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return pa.record_batch([query_ids[rows[keep]], ids[columns[keep]], scores[keep]], schema=_FOUND)


def _lay_out(vectors: DataFrame) -> DataFrame:
    """All vectors once per curve, in windows of neighbours; vectors with equal keys may go to several windows."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            units = _units(_matrix(batch.column(1)))
            for curve in range(CURVES):
                random = np.random.default_rng(curve)
                axes = np.linalg.qr(random.normal(size=(units.shape[1], min(DIMENSIONS, units.shape[1]))))[0]
                spread = units @ axes * np.sqrt(units.shape[1]) / 8 + 0.5 + random.uniform(-0.1, 0.1, axes.shape[1])
                keys = hilbert_keys((np.clip(spread, 0, 1 - 2**-BITS) * 2**BITS).astype(np.int64))
                yield pa.record_batch([pa.array(np.full(len(keys), curve)), pa.array(keys), *batch.columns], names=["curve", "key", "vec_id", "embedding"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() << 40
        for batch in batches:
            windows = (place + np.arange(batch.num_rows)) // WINDOW
            place += batch.num_rows
            yield pa.record_batch([batch.column(0), pa.array(windows), *batch.columns[2:]], names=["curve", "window", "vec_id", "embedding"])

    shape = "vec_id long, embedding array<double>"
    keys = vectors.mapInArrow(keyed, f"curve long, key long, {shape}")
    order = ["curve", "key", "vec_id"]
    return keys.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(cut, f"curve long, window long, {shape}")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_windows(laid: DataFrame, every: int, k: int) -> DataFrame:
    """Each query's nearest in the windows around it on every curve."""

    def search(group: pa.Table) -> pa.Table:
        asks = group.column("asks").to_numpy()
        ids, units = group.column("vec_id").to_numpy(), _units(_matrix(group.column("embedding")))
        if asks.all() or not asks.any():
            return _FOUND.empty_table()
        return pa.Table.from_batches([nearest(ids[asks], units[asks], ids[~asks], units[~asks], k)])

    near = F.array(F.struct("window", F.lit(False).alias("asks")))
    asked = F.array(*(F.struct((F.col("window") + step).alias("window"), F.lit(True).alias("asks")) for step in (-1, 0, 1)))
    places = F.when(F.col("vec_id") % every == 0, F.concat(near, asked)).otherwise(near)
    rows = laid.select("vec_id", "embedding", F.inline(places))
    found = rows.groupBy("window").applyInArrow(search, "query_id long, vec_id long, score double")
    return _best(found.dropDuplicates(["query_id", "vec_id"]), k)


def nearest_neighbours(vectors: DataFrame, path: str, every: int, k: int) -> DataFrame:
    """The ``k`` vectors with the largest cosine for every row whose ``vec_id`` is a multiple of ``every``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller ``vec_id``, and
    a query with fewer candidates gets all of them.  Vectors that are null, zero, or hold a null or a
    non-finite number, and rows without ``vec_id``, take no part.  All vectors need the same length.
    Other columns are ignored and an empty table gives no rows.  ``path`` is a new shared folder
    for the vectors in curve order.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = vectors.where(usable).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    _lay_out(rows).write.parquet(path)
    # Read anew for each side of a join, which tells their columns apart.
    first, again = (spark.read.parquet(path).where("curve = 0").select("window", "vec_id", "embedding") for _ in range(2))
    close = _search_windows(spark.read.parquet(path), every, k).groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("least"))
    least = close.select(F.col("query_id").alias("vec_id"), F.when(F.col("n") == k, F.col("least")).otherwise(-2.0).alias("least"))

    total = first.count()
    lots, lanes = 1 + total // every // QUERIES, 1 + total // (WINDOWS * WINDOW)

    def complete(asked: pa.Table, there: pa.Table) -> pa.Table:
        if not asked.num_rows or not there.num_rows:
            return _FOUND.empty_table()
        query_ids, queries = asked.column("vec_id").to_numpy(), _units(_matrix(asked.column("embedding")))
        bounds = asked.column("least").to_numpy()
        there = there.sort_by("window")
        windows, ids, units = there.column("window").to_numpy(), there.column("vec_id").to_numpy(), _units(_matrix(there.column("embedding")))
        found = []
        for begin, end in zip(starts := np.flatnonzero(np.diff(windows, prepend=-1)), [*starts[1:], len(windows)]):
            middle = units[begin:end].mean(axis=0)
            middle /= np.linalg.norm(middle) or 1
            widest = np.arccos(np.clip((units[begin:end] @ middle).min(), -1, 1))
            apart = np.arccos(np.clip(queries @ middle, -1, 1))
            visit = np.cos(np.maximum(0, apart - widest)) >= bounds - 1e-9
            if visit.any():
                found.append(nearest(query_ids[visit], queries[visit], ids[begin:end], units[begin:end], k, bounds[visit]))
        return pa.Table.from_batches(found, _FOUND)

    spread = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    asked = first.where(F.col("vec_id") % every == 0).join(least, "vec_id", "left").fillna(-2.0, ["least"])
    asked = asked.withColumn("lot", F.pmod(F.xxhash64("vec_id"), F.lit(lots)).cast("int")).withColumn("lane", spread(lanes))
    there = again.withColumn("lane", F.pmod(F.xxhash64("window"), F.lit(lanes)).cast("int")).withColumn("lot", spread(lots))
    found = asked.groupBy("lot", "lane").cogroup(there.groupBy("lot", "lane")).applyInArrow(complete, "query_id long, vec_id long, score double")
    return _best(found, k).select("query_id", "rank", "vec_id", "score")
