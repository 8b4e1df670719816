"""Message sources: the Kafka topic, an archive of it in Parquet, and envelope files.

Every source yields the Kafka envelope (or at least ``value`` and ``timestamp``), so the same
scoring code runs on all of them.  The Kafka adapters only assemble options; they need the
``spark-sql-kafka-0-10`` package on the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

KAFKA_ENVELOPE = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# Offsets one micro-batch may take from Kafka unless the caller says otherwise.
DEFAULT_MAX_OFFSETS_PER_TRIGGER = 1000


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = DEFAULT_MAX_OFFSETS_PER_TRIGGER,
    fail_on_data_loss: bool = False,
    **options: str,
) -> dict[str, str]:
    """Source options for one topic.  Expired offsets are skipped rather than failing the query by default.

    ``starting_offsets`` is ``latest``, ``earliest`` or a JSON of per-partition offsets, as produced
    by :func:`scorewire.plans.commits.kafka_starting_offsets`.
    """
    found = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if max_offsets_per_trigger is not None:
        found["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    return found | options


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str, **settings) -> DataFrame:
    """Subscribe to a topic; ``settings`` are those of :func:`kafka_options`."""
    return spark.readStream.format("kafka").options(**kafka_options(bootstrap_servers, topic, **settings)).load()


def batch_numbers(archive: DataFrame, offsets: int) -> tuple[DataFrame, int]:
    """How the offsets of every partition are dealt to batches, and how many batches there are.

    The batch of an offset is ``before + (offset - first) * batches / length``, rounded down.  As in Kafka, each batch takes from every
    partition in proportion to its length, and ``offsets`` at most in all.  With so many partitions that this
    can't be, partitions take turns in groups.
    """
    ends = archive.groupBy("topic", "partition").agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
    # One row for each partition.
    rows = sorted(ends.collect(), key=lambda row: (row["topic"], row["partition"]))
    each, found, before = max(1, offsets // 2), [], 0
    for at in range(0, len(rows), each):
        group = rows[at : at + each]
        lengths = [row["last"] - row["first"] + 1 for row in group]
        # A partition gives up to one offset more than its exact share, so a few batches more may be needed.
        batches = -(-sum(lengths) // offsets)
        while sum(-(-length // batches) for length in lengths) > offsets:
            batches += 1
        found += [(row["topic"], row["partition"], row["first"], length, batches, before) for row, length in zip(group, lengths)]
        before += batches
    columns = "topic string, partition int, first bigint, length bigint, batches bigint, before bigint"
    return archive.sparkSession.createDataFrame(found, columns), before


def _dealt(archive: DataFrame, offsets: int) -> tuple[DataFrame, int]:
    """The table with one partition per ``batch`` of at most ``offsets`` positions, and how many batches there are."""
    parts, batches = batch_numbers(archive, offsets)
    number = F.col("before") + F.expr("(offset - first) * batches div length")
    placed = archive.select(KAFKA_ENVELOPE.fieldNames()).join(F.broadcast(parts), ["topic", "partition"])
    return placed.withColumn("batch", number.cast("int")).repartitionById(max(1, batches), "batch"), batches


def write_slices(archive: DataFrame, path: str, offsets: int = DEFAULT_MAX_OFFSETS_PER_TRIGGER, lanes: int | None = None) -> None:
    """Lay a message table out under ``path``, a new folder, with one file per ``offsets`` positions of all partitions.

    With ``lanes`` the files are dealt to that many folders, ``lane=0`` and so on, for streams that run side by side.
    """
    dealt, columns = _dealt(archive, offsets)[0], KAFKA_ENVELOPE.fieldNames()
    if lanes is None:
        dealt.select(columns).write.parquet(path)
    else:
        dealt.select(*columns, F.pmod("batch", F.lit(lanes)).alias("lane")).write.partitionBy("lane").parquet(path)


def sliced_stream(archive: DataFrame, path: str, offsets: int = DEFAULT_MAX_OFFSETS_PER_TRIGGER, in_order: bool = False) -> DataFrame:
    """Stream a bounded message table with at most ``offsets`` positions per micro-batch, from all partitions.

    One job lays the table out under ``path``, a new folder, with one file per batch.  A stream takes files by
    their age, so batches come in any order; with ``in_order`` each file is written again, one after the other.
    """
    spark = archive.sparkSession
    if not in_order:
        write_slices(archive, path, offsets)
        return archive_stream(spark, path, max_files_per_trigger=1)
    dealt, batches = _dealt(archive, offsets)
    if not batches:
        return sliced_stream(archive, path, offsets)
    # A folder per batch, so that each is read once; offsets may leave out a whole batch.
    dealt.write.partitionBy("batch").parquet(f"{path}/any-order")
    numbers = spark.read.parquet(f"{path}/any-order").select("batch").distinct().collect()
    for number in sorted(row["batch"] for row in numbers):
        own = spark.read.schema(KAFKA_ENVELOPE).parquet(f"{path}/any-order/batch={number}")
        own.coalesce(1).write.mode("append").parquet(f"{path}/in-order")
    return archive_stream(spark, f"{path}/in-order", max_files_per_trigger=1)


def archive_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read Parquet archive files (Kafka envelope schema) as a stream; ``folder`` may hold a pattern.

    ``file_glob`` keeps only matching file names (for a folder shared with other tables).
    """
    reader = spark.readStream.schema(KAFKA_ENVELOPE)
    if file_glob is not None:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def envelope_file_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = 1
) -> DataFrame:
    """Read a folder of Parquet envelope files as a stream, at most ``max_files_per_trigger`` per batch."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)
