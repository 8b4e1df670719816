"""Event-time windows over scored streams, with or without a watermark.

Without a watermark every row counts however late it is, and the state keeps every window.  With a
watermark the state stays bounded, but rows whose window has already closed when they arrive are
dropped.  :func:`rows_behind_watermark` finds these rows, so the cost of a watermark can be seen beforehand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewire.functions.columns import HOUR_MICROS, utc_hour_start

# Micro-batches whose running latest time one task works out.
BATCHES_PER_GROUP = 10_000


def hourly_label_counts(scored: DataFrame, watermark: str | None = None) -> DataFrame:
    """Count rows per UTC hour of ``timestamp`` and ``prediction_label``.

    With ``watermark`` (such as ``"2 hours"``) the count uses Spark's event-time window, so late rows
    beyond the watermark are dropped and finished windows leave the state.
    """
    if watermark is None:
        return scored.groupBy(utc_hour_start(F.col("timestamp")).alias("window_start"), "prediction_label").agg(
            F.count("*").alias("messages")
        )
    counts = (
        scored.withWatermark("timestamp", watermark)
        .groupBy(F.window("timestamp", "1 hour"), "prediction_label")
        .agg(F.count("*").alias("messages"))
    )
    return counts.select(F.col("window.start").alias("window_start"), "prediction_label", "messages")


def _latest_before(order: str, *partition: str) -> Column:
    """The greatest ``latest`` of all rows before each row."""
    before = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.max("latest").over(before)


def rows_behind_watermark(rows: DataFrame, delay_s: int) -> DataFrame:
    """The rows that an hourly streaming count with a watermark of ``delay_s`` seconds drops.

    ``rows`` has ``timestamp`` and ``batch``, the number of the micro-batch that brings the row; a batch
    may have no rows here.  Spark drops a row if its hour has ended by the watermark of the batch before,
    which is the latest time of the batches before that one less the delay.  Adds that ``watermark``.
    Rows without a timestamp are not reported.
    """
    batches = rows.groupBy("batch").agg(F.max("timestamp").alias("latest"))
    # The watermark of a batch also filters the next one, so a batch's latest time counts one batch later.
    later = batches.select((F.col("batch") + 1).alias("batch"), "latest")
    batches = batches.select("batch").join(later, "batch", "full")
    batches = batches.withColumn("group", F.floor(F.col("batch") / BATCHES_PER_GROUP))
    groups = batches.groupBy("group").agg(F.max("latest").alias("latest"))
    groups = groups.select("group", _latest_before("group").alias("earlier"))
    latest = F.greatest(_latest_before("batch", "group"), "earlier")
    marks = batches.join(groups, "group").select("batch", latest.alias("latest")).where("latest is not null")
    millis = F.unix_millis("latest") - 1000 * delay_s
    marks = marks.select("batch", F.timestamp_millis(millis).alias("watermark"))
    hour_end = F.timestamp_micros(F.unix_micros(utc_hour_start(F.col("timestamp"))) + HOUR_MICROS)
    return rows.join(marks, "batch").where(hour_end <= F.col("watermark"))
