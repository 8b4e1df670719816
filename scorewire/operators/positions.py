"""Operators on topic positions: copies at one position, lateness within a partition, samples.

A position is (topic, partition, offset).  The archive may hold the same record twice at one position;
such rows are equal in every column, so any copy may stand for the position.

Kafka partitions are not balanced: one producer key may fill a third of a topic, all in one partition.
Nothing here therefore puts a whole partition in one task: lateness is computed per block of offsets
with a prefix maximum carried across blocks, and sampling ranks within salted sub-groups first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POSITION = ("topic", "partition", "offset")
# Offsets per block when a partition is split for ordered work; bounds the rows one task sorts.
OFFSET_BLOCK = 1 << 20
# Sub-groups per group when picking a bounded number of rows from a possibly hot group.
SAMPLE_SALTS = 64


def distinct_positions(df: DataFrame, position: Sequence[str] = POSITION) -> DataFrame:
    """One row per position (a shuffle on the position, which is evenly spread)."""
    return df.dropDuplicates(list(position))


def late_rows(
    messages: DataFrame,
    threshold_s: float = 3600.0,
    block: int = OFFSET_BLOCK,
) -> DataFrame:
    """Rows whose timestamp is more than ``threshold_s`` before the greatest earlier timestamp.

    "Earlier" means a lower offset in the same (topic, partition).  Returns topic, partition, offset,
    timestamp and ``lateness_s`` (greatest earlier timestamp minus this one, in seconds), one row per
    late position.

    Plan: offsets are cut into blocks of ``block`` and rows are shuffled once, by (topic, partition,
    block).  Inside a block a window gives the running maximum before each row; the greatest
    timestamp of each block comes from the same shuffled rows; a running maximum over the (few)
    blocks of a partition gives the greatest timestamp before each block, and it is joined back on
    the block key.  No task ever sorts more than one block.  Copies at one position share their
    timestamp, so they cannot change a maximum: they are removed only from the (small) output.
    """
    keys = F.col("topic").isNotNull() & F.col("partition").isNotNull() & F.col("offset").isNotNull()
    rows = messages.where(keys).select("topic", "partition", "offset", "timestamp").withColumn(
        "block", F.floor(F.col("offset") / F.lit(block))
    )
    # Both branches below read this one shuffle; Spark reuses the identical exchange.
    by_block = rows.repartition("topic", "partition", "block")
    inside = Window.partitionBy("topic", "partition", "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    ranked = by_block.withColumn("inside_max", F.max("timestamp").over(inside))
    block_max = by_block.groupBy("topic", "partition", "block").agg(F.max("timestamp").alias("block_max"))
    before = Window.partitionBy("topic", "partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = block_max.select("topic", "partition", "block", F.max("block_max").over(before).alias("carried_max"))
    joined = ranked.join(carried, ["topic", "partition", "block"], "left")
    earlier = F.greatest(F.col("inside_max"), F.col("carried_max"))
    lateness = (F.unix_micros(earlier) - F.unix_micros(F.col("timestamp"))) / F.lit(1e6)
    late = joined.withColumn("lateness_s", lateness).where(F.col("lateness_s") > F.lit(float(threshold_s)))
    return distinct_positions(late.select("topic", "partition", "offset", "timestamp", "lateness_s"))


def sample_per_group(
    df: DataFrame,
    group: Sequence[str],
    n: int,
    position: Sequence[str] = POSITION,
    salts: int = SAMPLE_SALTS,
) -> DataFrame:
    """Up to ``n`` distinct positions per group: exactly ``min(n, distinct positions)`` of them.

    Positions are ranked by a hash so the pick is spread over the group.  Ranking first runs inside
    ``salts`` sub-groups (keyed by the same hash), so a hot group is ranked by many tasks; at most
    ``salts * n`` candidates per group reach the final ranking.  Copies of one position share a hash
    and a rank, so a position is never picked twice.
    """
    group, position = list(group), list(position)
    h = F.xxhash64(*[F.col(c) for c in position])
    keyed = df.withColumn("__h", h).withColumn("__salt", F.pmod(F.col("__h"), F.lit(salts)))
    order = [F.col("__h"), *[F.col(c) for c in position]]
    first = Window.partitionBy(*group, "__salt").orderBy(*order)
    candidates = keyed.withColumn("__r", F.dense_rank().over(first)).where(F.col("__r") <= n)
    candidates = candidates.dropDuplicates([*group, *position])
    final = Window.partitionBy(*group).orderBy(*order)
    return (
        candidates.withColumn("__r", F.row_number().over(final))
        .where(F.col("__r") <= n)
        .drop("__h", "__salt", "__r")
    )
