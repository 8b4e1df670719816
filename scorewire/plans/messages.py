"""Jobs over the message archive: decoding, routing, health counts and traffic shape.

The archive has the Kafka envelope schema (key, value, topic, partition, offset, timestamp,
timestampType).  Each topic is decoded by its active package's contract (see
:mod:`scorewire.models.catalog`).  Every job takes the folder holding ``messages.parquet`` and
``packages.parquet`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewire.functions.columns import q, utc_day, utc_hour_start
from scorewire.functions.decode import decode_messages, with_route
from scorewire.models.catalog import catalog_active_spec, catalog_active_specs
from scorewire.operators.positions import distinct_positions, late_rows, sample_per_group
from scorewire.operators.routing import (
    NO_PACKAGE,
    unknown_fields,
    classify_payload,
    null_fields_expr,
    per_topic,
    validity_and_id,
    with_generated,
    with_reasons,
)
from scorewire.session import read_table

def messages_table(spark: SparkSession, folder: str, spread: bool = True) -> DataFrame:
    """The archive; ``spread`` for row-wise heavy work (decoding), off where a shuffle comes first."""
    return read_table(spark, folder, "messages", spread=spread)


def topic_contracts(spark: SparkSession, folder: str) -> dict:
    return {topic: spec.contract for topic, spec in catalog_active_specs(spark, folder).items()}


# ---------------------------------------------------------------- decoding


def decode_topic(messages: DataFrame, contract, topic: str) -> DataFrame:
    """One topic's rows decoded: topic, partition, offset, id, features..., timestamp.

    One output row per input row (copies kept); bad payloads give nulls, never errors.
    """
    rows = messages.where(F.col("topic") == F.lit(topic)).select("topic", "partition", "offset", "value", "timestamp")
    decoded = decode_messages(rows, contract, keep=["topic", "partition", "offset", "timestamp"])
    return decoded.select("topic", "partition", "offset", *[q(c) for c in contract.field_names], "timestamp")


def decode_topic_payloads(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    spec = catalog_active_spec(spark, folder, topic)
    return decode_topic(messages_table(spark, folder), spec.contract, topic)


def decode_review_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Review messages decoded into id and clean_text by the reviews package contract."""
    return decode_topic_payloads(spark, folder, "reviews")


def decode_ticket_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket messages decoded into id, channel, wait_minutes and attempts."""
    return decode_topic_payloads(spark, folder, "tickets")


def decode_meter_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Meter messages decoded into id, site, temp_c and hour (no range checks)."""
    return decode_topic_payloads(spark, folder, "meters")


# ---------------------------------------------------------------- routing


def routed(spark: SparkSession, folder: str) -> DataFrame:
    """Every message row with its ``reason`` (null when valid), in one pass over the archive."""
    return with_reasons(messages_table(spark, folder), topic_contracts(spark, folder))


def route_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message row sent to the ``prediction`` or the ``reject`` route, with its reason."""
    return routed(spark, folder).select(
        "topic", "partition", "offset",
        F.when(F.col("reason").isNull(), F.lit("prediction")).otherwise(F.lit("reject")).alias("route"),
        "reason",
    )


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per topic, UTC day and reason ('valid' for valid rows), with the share of the day."""
    counts = (
        routed(spark, folder)
        .select("topic", utc_day(F.col("timestamp")).alias("day"), F.coalesce("reason", F.lit("valid")).alias("reason"))
        .groupBy("topic", "day", "reason")
        .agg(F.count("*").alias("messages"))
    )
    day = Window.partitionBy("topic", "day")
    return counts.withColumn("share", F.col("messages") / F.sum("messages").over(day))


def sender_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and rejects per topic, producer key and UTC day.

    The hot key is one group of a map-side-combined aggregation, so its rows never meet in one task.
    """
    rows = routed(spark, folder)
    return (
        rows.groupBy("topic", "key", utc_day(F.col("timestamp")).alias("day"))
        .agg(F.count("*").alias("messages"), F.count("reason").alias("rejects"))
        .withColumn("reject_share", F.col("rejects") / F.col("messages"))
    )


def reject_samples_by_reason(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """Up to ``n`` distinct rejected positions per topic and reason, with their original bytes."""
    rejects = routed(spark, folder).where(F.col("reason").isNotNull())
    picked = sample_per_group(rejects.select("topic", "reason", "partition", "offset", "value"), ["topic", "reason"], n)
    return picked.select("topic", "reason", "partition", "offset", "value")


def unknown_payload_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level payload fields that the topic's contract does not declare, with the rows carrying them.

    Only payloads that parse as one JSON object count; a field repeated inside one object counts once.
    """
    return unknown_fields(messages_table(spark, folder), topic_contracts(spark, folder))


def valid_topic_rows(spark: SparkSession, folder: str, topics=None) -> DataFrame:
    """Valid rows of the given topics (all with an active package by default), decoded per topic.

    Columns: topic, partition, offset, key, value, timestamp, id and a ``features`` struct.
    """
    messages = messages_table(spark, folder)
    specs = catalog_active_specs(spark, folder)
    parts = []
    for topic, spec in specs.items():
        if topics is not None and topic not in topics:
            continue
        rows = messages.where(F.col("topic") == F.lit(topic))
        decoded = with_route(
            decode_messages(rows, spec.contract, keep=["topic", "partition", "offset", "key", "value", "timestamp"]),
            spec.contract,
        )
        parts.append(decoded.where(F.col("reason").isNull()).select(
            "topic", "partition", "offset", "key", "value", "timestamp", "id",
            F.struct(*[q(c) for c in spec.contract.feature_names]).alias("features"),
        ))
    if not parts:
        raise KeyError("no topic has an active package")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def repeated_payload_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Payload ids found at two or more distinct valid positions of a topic.

    One pass over the archive decodes every topic by its own contract.  Copies at one position count
    once.  Payloads are compared by a SHA-256 digest, so only 32 bytes per row are shuffled however
    long the text is.
    """
    rows = messages_table(spark, folder).select("topic", "partition", "offset", "value", "timestamp")
    checked = with_generated(rows, validity_and_id(topic_contracts(spark, folder)))
    valid = checked.where(F.col("reason").isNull()).select(
        "topic", "partition", "offset", "id", F.sha2(F.col("value"), 256).alias("digest"), "timestamp"
    )
    positions = distinct_positions(valid)
    per_payload = positions.groupBy("topic", "id", "digest").agg(
        F.count("*").alias("n"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")
    )
    return (
        per_payload.groupBy("topic", "id")
        .agg(
            F.count("*").alias("distinct_payloads"),
            F.sum("n").alias("occurrences"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
        .where(F.col("occurrences") >= 2)
        .select("topic", "id", "occurrences", "distinct_payloads", "first_ts", "last_ts")
    )


def nonfinite_feature_rows(spark: SparkSession, folder: str, topics=("tickets", "meters")) -> DataFrame:
    """Valid rows whose DOUBLE features hold NaN or an infinity, naming the first such feature.

    One pass over the chosen topics; each row is decoded by its own topic's contract.
    """
    contracts = {t: c for t, c in topic_contracts(spark, folder).items() if t in topics and c.double_features()}
    value, timestamp = F.col("value"), F.col("timestamp")

    def build(d, contract):
        name = F.when(F.lit(False), F.lit(None).cast("string"))
        number = F.when(F.lit(False), F.lit(None).cast("double"))
        for f in contract.double_features():
            x = d.getField(f)
            bad = F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
            name, number = name.when(bad, F.lit(f)), number.when(bad, x)
        return F.struct(
            classify_payload(d, contract, value, timestamp).alias("reason"), d.getField("id").alias("id"),
            name.alias("feature"), number.alias("feature_value"),
        )

    missing = F.struct(
        F.lit(NO_PACKAGE).alias("reason"), F.lit(None).cast("int").alias("id"),
        F.lit(None).cast("string").alias("feature"), F.lit(None).cast("double").alias("feature_value"),
    )
    rows = messages_table(spark, folder).where(F.col("topic").isin(list(contracts))).select(
        "topic", "partition", "offset", "value", "timestamp"
    )
    checked = with_generated(rows, per_topic(contracts, build, missing))
    return checked.where(F.col("reason").isNull() & F.col("feature").isNotNull()).select(
        "topic", "partition", "offset", "id", "feature", "feature_value"
    )


# ---------------------------------------------------------------- traffic shape


def topic_partition_load(spark: SparkSession, folder: str) -> DataFrame:
    """Positions per (topic, partition), their share of the topic, null keys and the busiest key.

    Counting per (topic, partition, key) first is map-side combined, so the hot key costs one row per
    task rather than one task for all of its rows.
    """
    positions = distinct_positions(messages_table(spark, folder, spread=False).select("topic", "partition", "offset", "key"))
    per_key = positions.groupBy("topic", "partition", "key").agg(F.count("*").alias("n"))
    per_partition = per_key.groupBy("topic", "partition").agg(
        F.sum("n").alias("messages"),
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
        F.coalesce(F.max(F.when(F.col("key").isNotNull(), F.col("n"))), F.lit(0)).alias("top_key_messages"),
    )
    topic = Window.partitionBy("topic")
    return per_partition.select(
        "topic", "partition", "messages",
        (F.col("messages") / F.sum("messages").over(topic)).alias("share"),
        F.col("null_keys").cast("long").alias("null_keys"),
        F.col("top_key_messages").cast("long").alias("top_key_messages"),
    )


def approx_distinct_senders_hourly(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Messages and an HyperLogLog++ estimate of distinct non-null keys per topic and UTC hour."""
    return (
        messages_table(spark, folder, spread=False)
        .groupBy("topic", utc_hour_start(F.col("timestamp")).alias("window_start"))
        .agg(F.count("*").alias("messages"), F.approx_count_distinct("key", rsd).alias("distinct_keys"))
    )


def approx_payload_size_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 of payload size in bytes per topic, with exact rows and maximum.

    ``percentile_approx`` keeps a bounded sketch per group and returns sizes that occur, with rank error
    at most ``n / accuracy``.
    """
    sizes = messages_table(spark, folder, spread=False).where(F.col("value").isNotNull()).select(
        "topic", F.octet_length("value").alias("size")
    )
    agg = sizes.groupBy("topic").agg(
        F.count("*").alias("rows"),
        F.percentile_approx("size", [0.5, 0.95, 0.99], accuracy).alias("p"),
        F.max("size").alias("max_bytes"),
    )
    return agg.select(
        "topic", "rows",
        F.col("p")[0].cast("int").alias("p50"),
        F.col("p")[1].cast("int").alias("p95"),
        F.col("p")[2].cast("int").alias("p99"),
        F.col("max_bytes").cast("int").alias("max_bytes"),
    )


def late_messages(spark: SparkSession, folder: str, threshold_s: float = 3600.0) -> DataFrame:
    """Positions whose timestamp lags more than an hour behind an earlier offset of their partition."""
    return late_rows(messages_table(spark, folder, spread=False), threshold_s)


# Reference SQL (DuckDB, tables as views under their names) for the jobs that need no JSON decoding.
TOPIC_PARTITION_LOAD_SQL = """
WITH p AS (SELECT DISTINCT topic, "partition", "offset", key FROM messages),
k AS (SELECT topic, "partition", key, count(*) AS n FROM p GROUP BY topic, "partition", key),
t AS (
  SELECT topic, "partition", sum(n) AS messages,
         coalesce(sum(n) FILTER (WHERE key IS NULL), 0) AS null_keys,
         coalesce(max(n) FILTER (WHERE key IS NOT NULL), 0) AS top_key_messages
  FROM k GROUP BY topic, "partition"
)
SELECT topic, "partition", CAST(messages AS BIGINT) AS messages,
       messages / sum(messages) OVER (PARTITION BY topic) AS share,
       CAST(null_keys AS BIGINT) AS null_keys, CAST(top_key_messages AS BIGINT) AS top_key_messages
FROM t
"""

LATE_MESSAGES_SQL = """
WITH p AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM messages),
w AS (
  SELECT *, max("timestamp") OVER (
    PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
  ) AS prev_max
  FROM p
)
SELECT topic, "partition", "offset", "timestamp",
       (epoch_us(prev_max) - epoch_us("timestamp")) / 1e6 AS lateness_s
FROM w
WHERE (epoch_us(prev_max) - epoch_us("timestamp")) / 1e6 > 3600
"""


def missing_field_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Which contract fields are missing or null in the ``null_field`` rejects of each topic.

    One row per (topic, field) that is null in at least one well-formed payload, with the number of
    message rows (copies included) where it is null; a row missing two fields counts for both.  It
    tells producers exactly what they leave out, which the reject reason alone does not.
    """
    contracts = topic_contracts(spark, folder)
    fields = F.when(F.lit(False), F.array().cast("array<string>"))
    for topic, contract in contracts.items():
        fields = fields.when(F.col("topic") == F.lit(topic), null_fields_expr(contract, F.col("value"), F.col("timestamp")))
    rows = messages_table(spark, folder).select("topic", F.explode(fields).alias("field"))
    return rows.groupBy("topic", "field").agg(F.count("*").alias("messages"))
