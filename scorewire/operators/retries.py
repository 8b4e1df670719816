"""Producer retries: the same topic, key and payload sent again shortly after, at a new offset.

A row is a retry when an earlier row (in (timestamp, partition, offset) order) of the same topic, key
and payload bytes (null equal to null) has a timestamp at most ``window_s`` seconds before it.  The
nearest earlier row decides, so a retry of a retry is a retry too.

Groups can be hot: every tombstone of a topic with a null key is one group.  The nearest earlier row
is the one with the greatest earlier timestamp, so time is cut into short buckets (a minute by
default): rows are ordered only inside a (group, bucket), and the first row of a bucket takes the
greatest timestamp of all earlier buckets of its group, a running maximum over the small table of
per-bucket maxima.  No task sorts more than one minute of one group, and payloads are compared by a
SHA-256 digest so long texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def retry_flags(rows: DataFrame, window_s: int = 900, bucket_s: int = 60) -> DataFrame:
    """Add ``is_retry`` to rows with topic, partition, offset, key, timestamp and value (one per position).

    Rows may have the payload's SHA-256 as ``digest`` instead of ``value``.
    """
    digest = F.col("digest") if "digest" in rows.columns else F.sha2(F.col("value"), 256)
    width = int(window_s) * 1_000_000
    keyed = rows.withColumn("__digest", digest).withColumn(
        "__bucket", F.floor(F.unix_micros("timestamp") / F.lit(int(bucket_s) * 1_000_000))
    )
    group = ["topic", "key", "__digest"]
    inside = Window.partitionBy(*group, "__bucket").orderBy("timestamp", "partition", "offset")
    with_lag = keyed.withColumn("__prev_ts", F.lag("timestamp").over(inside))
    bucket_max = keyed.groupBy(*group, "__bucket").agg(F.max("timestamp").alias("__bucket_max"))
    before = Window.partitionBy(*group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = bucket_max.select(
        *[F.col(c).alias(f"__b_{c}") for c in group], F.col("__bucket").alias("__b_bucket"),
        F.max("__bucket_max").over(before).alias("__carried"),
    )
    cond = [F.col(c).eqNullSafe(F.col(f"__b_{c}")) for c in group] + [F.col("__bucket") == F.col("__b_bucket")]
    joined = with_lag.join(carried, cond, "left")
    pred = F.coalesce(F.col("__prev_ts"), F.col("__carried"))
    gap = F.unix_micros("timestamp") - F.unix_micros(pred)
    flagged = joined.withColumn("is_retry", pred.isNotNull() & (gap <= F.lit(width)))
    return flagged.select(*rows.columns, "is_retry")
