"""Session helpers: where the library may write, and how to read the input tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is the folder named by ``spark.checkpoint.dir``.  On a cluster it must be a shared file system
    (HDFS, S3, ...), never a machine-local temporary folder, since any executor may read what another
    one wrote.

    When the setting is absent the folder already given to ``SparkContext.setCheckpointDir`` is used,
    and failing that a ``_scorewire`` folder in the session's warehouse (``spark.sql.warehouse.dir``),
    which a cluster also keeps on shared storage.
    """
    base = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not base:
        base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_scorewire"
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.checkpoint`` at the shared folder and return it."""
    base = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{base}/rdd-checkpoints")
    return base


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job; nothing else writes there."""
    return f"{shared_dir(spark)}/scorewire/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, folder: str, name: str, spread: bool = False) -> DataFrame:
    """Read one input table stored as ``<folder>/<name>.parquet``.

    With ``spread`` a table whose scan yields fewer partitions than the cluster has cores is spread
    evenly over them (see :func:`spread_rows`); use it for tables that feed row-wise heavy work.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return spread_rows(df) if spread else df


def spread_rows(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when the input has fewer partitions than cores.

    A table stored as a few large files (or one row group) scans as a few tasks, which would leave
    JSON decoding and model scoring on a handful of cores.  A round-robin repartition fixes that at
    the cost of one shuffle; an input already split into at least as many partitions as cores (any
    large archive of many files) is returned unchanged, with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
