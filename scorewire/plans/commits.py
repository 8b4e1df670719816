"""Jobs over the progress the scoring queries commit: lag, replays and where a restart resumes.

A commit row says that ``query_name`` processed ``topic``/``partition`` up to, not including,
``next_offset``.  Rows are not in time order and a replayed batch commits the same offset again.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewire.functions.columns import utc_day
from scorewire.models.catalog import catalog_active_spec
from scorewire.operators.positions import OFFSET_BLOCK, distinct_positions
from scorewire.operators.routing import topic_reason
from scorewire.operators.timeline import exact_quantiles, next_value
from scorewire.session import read_table, run_dir


def log_bounds(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): ``earliest`` stored offset and ``log_end`` (one past the greatest)."""
    return messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("earliest"), (F.max("offset") + 1).alias("log_end")
    )


def committed_offsets(commits: DataFrame) -> DataFrame:
    """Per (query_name, topic, partition): the greatest committed ``next_offset``."""
    return commits.groupBy("query_name", "topic", "partition").agg(F.max("next_offset").alias("committed"))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far each query's committed progress lags the end of each partition, and whether it expired.

    Both sides are aggregated to one row per partition before the join, so the join is small whatever
    the size of the archive.
    """
    committed = committed_offsets(read_table(spark, folder, "offset_commits"))
    bounds = log_bounds(read_table(spark, folder, "messages").select("topic", "partition", "offset"))
    joined = committed.join(bounds, ["topic", "partition"], "left")
    lag = F.greatest(F.col("log_end") - F.greatest(F.col("committed"), F.col("earliest")), F.lit(0))
    return joined.select(
        "query_name", "topic", "partition", "committed", "earliest", "log_end",
        F.when(F.col("log_end").isNull(), F.lit(None).cast("long")).otherwise(lag).alias("lag"),
        F.when(F.col("earliest").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("committed") < F.col("earliest")).alias("expired"),
        F.when(F.col("log_end").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("committed") > F.col("log_end")).alias("ahead"),
    )


def replayed_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Offsets a query committed two or more times for one partition: the trace of replayed batches."""
    commits = read_table(spark, folder, "offset_commits")
    return (
        commits.groupBy("query_name", "topic", "partition", "next_offset")
        .agg(F.count("*").alias("commits"), F.min("committed_at").alias("first_at"), F.max("committed_at").alias("last_at"))
        .where(F.col("commits") >= 2)
    )


def resume_offsets(commits: DataFrame, messages: DataFrame, query_name: str, topic: str, start: str = "latest") -> DataFrame:
    """Per partition of the topic: where ``query_name`` resumes.

    The greatest committed offset, raised to the smallest stored offset when the committed data has
    expired.  A partition without commits resumes after its last message (``start="latest"``) or at
    its first (``start="earliest"``).
    """
    if start not in ("latest", "earliest"):
        raise ValueError("start must be 'latest' or 'earliest'")
    bounds = log_bounds(messages.where(F.col("topic") == F.lit(topic)).select("topic", "partition", "offset"))
    committed = committed_offsets(
        commits.where((F.col("query_name") == F.lit(query_name)) & (F.col("topic") == F.lit(topic)))
    ).drop("query_name")
    joined = bounds.join(committed, ["topic", "partition"], "left")
    fallback = F.col("log_end") if start == "latest" else F.col("earliest")
    resume = F.when(F.col("committed").isNull(), fallback).otherwise(F.greatest("committed", "earliest"))
    return joined.select("topic", "partition", resume.alias("resume_offset"))


def kafka_starting_offsets(resume: DataFrame) -> str:
    """The Kafka source's ``startingOffsets`` JSON for resume offsets (one row per partition)."""
    offsets: dict[str, dict[str, int]] = {}
    for row in resume.collect():
        offsets.setdefault(row["topic"], {})[str(row["partition"])] = int(row["resume_offset"])
    return json.dumps(offsets)


def stream_resume_from_commits(
    spark: SparkSession, folder: str, query_name: str = "mood-scorer", topic: str = "reviews", start: str = "latest"
) -> DataFrame:
    """The positions a restarted query still has to process, each once, with their validity.

    Where to resume is one row per partition of the topic, so it is broadcast.  Payloads are validated
    before repeated positions are removed, and so never shuffled.
    """
    messages = read_table(spark, folder, "messages")
    commits = read_table(spark, folder, "offset_commits")
    resume = F.broadcast(resume_offsets(commits, messages, query_name, topic, start))
    rows = messages.where(F.col("topic") == F.lit(topic)).join(resume, ["topic", "partition"]).where("offset >= resume_offset")
    contract = catalog_active_spec(spark, folder, topic).contract
    valid = topic_reason({topic: contract}).isNull().alias("valid")
    return distinct_positions(rows.select("partition", "offset", "timestamp", valid), ("partition", "offset"))


def commit_delays(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Each position with the commit that first covered it, once for every query that commits its partition.

    Columns: query_name, topic, partition, offset, timestamp; ``delay_s`` from the message to the commit, null
    while the position is pending; ``commits``, how often the query committed that very offset.
    """
    log = ["query_name", "topic", "partition"]
    points = commits.groupBy(*log, "next_offset").agg(F.min("committed_at").alias("first_at"), F.count("*").alias("commits"))
    # A commit covers the offsets below it, so it stands at the last of these.
    points = points.select(*log, (F.col("next_offset") - 1).alias("at"), F.struct("first_at", "commits").alias("value"))
    positions = distinct_positions(messages.select("topic", "partition", "offset", "timestamp"))
    covered = positions.join(commits.select(*log).distinct(), ["topic", "partition"]).withColumnRenamed("offset", "at")
    found = next_value(covered.unionByName(points, allowMissingColumns=True), log, OFFSET_BLOCK).where("timestamp is not null")
    delay = (F.unix_micros("next.first_at") - F.unix_micros("timestamp")) / 1e6
    return found.select(*log, F.col("at").alias("offset"), "timestamp", delay.alias("delay_s"), "next.commits")


def delivery_report_daily(spark: SparkSession, folder: str) -> DataFrame:
    """How long did each day's messages wait for their prediction, and how many still wait or were sent again?"""
    day = ["query_name", "topic", "day"]
    delays = commit_delays(read_table(spark, folder, "messages"), read_table(spark, folder, "offset_commits"))
    counts = delays.groupBy("query_name", "topic", utc_day(F.col("timestamp")).alias("day"), F.col("delay_s").alias("value"))
    # Saved, since the totals and both steps of the quantiles read it.
    out = run_dir(spark, "delivery-report")
    counts.agg(F.count("*").alias("n"), F.count_if(F.col("commits") >= 2).alias("resent")).write.parquet(out)
    counts = spark.read.parquet(out)
    pending = F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0))
    totals = counts.groupBy(*day).agg(F.sum("n").alias("messages"), pending.alias("pending"), F.sum("resent").alias("resent"))
    waits = exact_quantiles(counts.where("value is not null"), day, [50, 95])
    return totals.join(waits, day, "left").withColumnsRenamed({"p50": "p50_delay_s", "p95": "p95_delay_s"})


# Reference SQL (DuckDB, tables as views under their names) for the commit-log jobs.
DELIVERY_REPORT_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts FROM messages),
q AS (SELECT DISTINCT query_name, topic, "partition" FROM offset_commits),
p AS (
  SELECT query_name, topic, "partition", next_offset, min(committed_at) AS first_at, count(*) AS n
  FROM offset_commits GROUP BY ALL
), d AS (
  SELECT q.query_name, m.topic, CAST(m.ts AT TIME ZONE 'UTC' AS DATE) AS day, p.n,
         (epoch_us(p.first_at) - epoch_us(m.ts)) / 1e6 AS delay
  FROM m JOIN q USING (topic, "partition")
  ASOF LEFT JOIN p ON q.query_name = p.query_name AND m.topic = p.topic AND m."partition" = p."partition"
    AND m."offset" < p.next_offset
), r AS (
  SELECT *, row_number() OVER (PARTITION BY query_name, topic, day ORDER BY delay NULLS LAST) AS rank,
         count(delay) OVER (PARTITION BY query_name, topic, day) AS known
  FROM d
)
SELECT query_name, topic, day, count(*) AS messages, count(*) - count(delay) AS pending,
       count(*) FILTER (WHERE n >= 2) AS resent,
       max(delay) FILTER (WHERE rank = (known + 1) // 2) AS p50_delay_s,
       max(delay) FILTER (WHERE rank = (95 * known + 99) // 100) AS p95_delay_s
FROM r GROUP BY query_name, topic, day
"""

CONSUMER_LAG_SQL = """
WITH c AS (
  SELECT query_name, topic, "partition", max(next_offset) AS committed
  FROM offset_commits GROUP BY query_name, topic, "partition"
), b AS (
  SELECT topic, "partition", min("offset") AS earliest, max("offset") + 1 AS log_end
  FROM messages GROUP BY topic, "partition"
)
SELECT c.query_name, c.topic, c."partition", c.committed, b.earliest, b.log_end,
       CASE WHEN b.log_end IS NULL THEN NULL ELSE greatest(b.log_end - greatest(c.committed, b.earliest), 0) END AS lag,
       CASE WHEN b.earliest IS NULL THEN NULL ELSE c.committed < b.earliest END AS expired,
       CASE WHEN b.log_end IS NULL THEN NULL ELSE c.committed > b.log_end END AS ahead
FROM c LEFT JOIN b ON c.topic = b.topic AND c."partition" = b."partition"
"""

REPLAYED_COMMITS_SQL = """
SELECT query_name, topic, "partition", next_offset, count(*) AS commits,
       min(committed_at) AS first_at, max(committed_at) AS last_at
FROM offset_commits
GROUP BY query_name, topic, "partition", next_offset
HAVING count(*) >= 2
"""
