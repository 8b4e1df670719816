"""A folder table whose readers see each write complete or not at all."""

from __future__ import annotations

from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class PublishedTable:
    """Named writes into one table, each visible only once it is complete.

    Spark writes the rows to a folder of their own, where a task that runs twice leaves its rows once.  When all
    tasks have succeeded, one more row in the table of finished writes makes them visible.  A write that fails is
    emptied, and a name that is finished is never written again.  One writer at a time may use a name.
    """

    def __init__(self, path: str):
        self.rows = f"{path.rstrip('/')}/rows"
        self.finished = f"{path.rstrip('/')}/finished"

    def finished_writes(self, spark: SparkSession) -> DataFrame:
        """``write_id``, ``name`` and ``attempt`` of every write that readers see."""
        schema = "write_id string, name string, attempt int"
        try:
            return spark.read.schema(schema).parquet(self.finished)
        except AnalysisException:
            return spark.createDataFrame([], schema)

    def write(self, df: DataFrame, name: str, attempt: int = 1) -> bool:
        """Publish ``df`` as the write called ``name``; false, and nothing changes, if that is finished already."""
        spark = df.sparkSession
        if not self.finished_writes(spark).where(F.col("name") == name).isEmpty():
            return False
        write_id = uuid4().hex
        folder = f"{self.rows}/write_id={write_id}"
        try:
            df.write.parquet(folder)
        except Exception:
            spark.createDataFrame([], df.schema).write.mode("overwrite").parquet(folder)
            raise
        done = spark.createDataFrame([(write_id, name, attempt)], "write_id string, name string, attempt int")
        done.coalesce(1).write.mode("append").parquet(self.finished)
        return True

    def read(self, spark: SparkSession) -> DataFrame:
        """The rows of all finished writes, each with the ``attempt`` that made it visible."""
        # Names of folders could look like numbers, so their type is given.
        columns = spark.read.parquet(self.rows).drop("write_id").schema.add("write_id", "string")
        rows = spark.read.schema(columns).parquet(self.rows)
        return rows.join(self.finished_writes(spark).drop("name"), "write_id").drop("write_id")
