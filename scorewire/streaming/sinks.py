"""Sinks for the micro-batch router: per-batch folder tables, Kafka topics, or any callable.

A sink is a callable ``(DataFrame, batch_id) -> None``.  A failing sink raises, so Spark does not
commit the batch and replays it after a restart.

:class:`BatchFolderSink` writes each micro-batch to its own folder named by batch id and overwrites
that folder when the batch is replayed, so replays never duplicate rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorewire.functions.columns import q
from scorewire.functions.encode import kafka_records


class BatchFolderSink:
    """``<path>/batch_id=<n>/`` per micro-batch, replaced on replay; read back with a ``batch_id`` column."""

    def __init__(self, path: str, columns: Sequence[str] | None = None, fmt: str = "parquet"):
        self.path = path.rstrip("/")
        self.columns = list(columns) if columns is not None else None
        self.fmt = fmt

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        out = df if self.columns is None else df.select(*[q(c) for c in self.columns])
        out.write.mode("overwrite").format(self.fmt).save(f"{self.path}/batch_id={int(batch_id)}")

    def clear(self, empty: DataFrame, batch_id: int) -> None:
        """Replace what an earlier attempt at this batch wrote, if anything, by the ``empty`` table."""
        try:
            empty.sparkSession.read.format(self.fmt).load(f"{self.path}/batch_id={int(batch_id)}")
        except AnalysisException:
            return
        self(empty, batch_id)

    def read(self, spark: SparkSession, schema: StructType | str | None = None) -> DataFrame:
        """Everything the sink holds, with ``batch_id`` (bigint); empty with ``schema`` if nothing was written."""
        try:
            df = spark.read.format(self.fmt).load(self.path)
        except AnalysisException:
            if schema is None:
                raise
            return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("long"))
        return df.withColumn("batch_id", F.col("batch_id").cast("long"))


class KafkaSink:
    """Publish rows as unkeyed JSON records; only ``key`` and ``value`` reach the Kafka writer."""

    def __init__(self, bootstrap_servers: str, topic: str, columns: Sequence[str] | None = None, **options: str):
        self.bootstrap_servers = bootstrap_servers
        self.topic = topic
        self.columns = columns
        self.options = options

    def records(self, df: DataFrame) -> DataFrame:
        return kafka_records(df, self.columns)

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        writer = (
            self.records(df).write.format("kafka")
            .option("kafka.bootstrap.servers", self.bootstrap_servers)
            .option("topic", self.topic)
        )
        for key, value in self.options.items():
            writer = writer.option(key, value)
        writer.save()


class KafkaDeadLetterSink(KafkaSink):
    """Publish rejected payloads byte for byte; the reason travels as a record header."""

    def records(self, df: DataFrame) -> DataFrame:
        return df.select(
            F.lit(None).cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value"),
            F.array(F.struct(F.lit("reason").alias("key"), F.encode("reason", "UTF-8").alias("value"))).alias("headers"),
        )


class ConsoleSink:
    """Print up to ``rows`` rows of each batch (for trying a package out); writes nothing."""

    def __init__(self, rows: int = 20, truncate: bool = True):
        self.rows = rows
        self.truncate = truncate

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        print(f"batch {batch_id}")
        df.show(self.rows, truncate=self.truncate)


class RecordFolderSink(BatchFolderSink):
    """The exact records a Kafka sink would publish (``key``, ``value``), one folder per batch.

    A stand-in for a topic where no broker is reachable, and an offline copy of what was published.
    """

    def __init__(self, path: str, publisher: KafkaSink):
        super().__init__(path)
        self.publisher = publisher

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        super().__call__(self.publisher.records(df), batch_id)


class FanOutSink:
    """Deliver each batch to several sinks in order; the first failure fails the batch."""

    def __init__(self, *sinks):
        self.sinks = sinks

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        for sink in self.sinks:
            sink(df, batch_id)

    def clear(self, empty: DataFrame, batch_id: int) -> None:
        for sink in self.sinks:
            if hasattr(sink, "clear"):
                sink.clear(empty, batch_id)
