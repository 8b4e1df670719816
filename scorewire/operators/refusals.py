"""Score rows with a model that fails on some of them: find exactly those rows and score all others.

A model's failure ends a Spark job without saying which row caused it.  So after a failure sets of rows are
tried as jobs of their own, several at once, and each set that fails is split and tried again, until it holds
equal rows only.  Rows with a feature that isn't finite are tried apart from the others, as these are what
models refuse most often; then the others mostly pass in one job, and each refused row takes little more than one.
Rows count as equal if the columns that the model reads are, so refused rows with the same features are tried once.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from py4j.protocol import Py4JJavaError

from scorewire.functions.columns import q
from scorewire.models.package import Package
from scorewire.operators.scoring import score_valid_rows

MODEL_REFUSED = "model_refused"

#: Parts that a set is split into when it fails, and jobs that run at once.
SPLIT, JOBS_AT_ONCE = 8, 8

#: A set of so many rows that fails is tried row by row: ordinary ones, and those with a feature that isn't finite.
ALONE = (8, 32)

_HASH = "__row_hash"


def columns_read(rows: DataFrame, package: Package) -> list[str]:
    """The model's input columns that it can't do without; the others it only carries along."""
    given = rows.select(*[q(name) for name in [*package.contract.field_names, "timestamp"]]).limit(0)

    def needed(name: str) -> bool:
        try:
            package.model.transform(given.drop(q(name)))
            return False
        except (PySparkException, Py4JJavaError):
            return True

    return [name for name in given.columns if needed(name)] or given.columns


def _passes(rows: DataFrame, package: Package) -> bool:
    """Whether the model scores all ``rows``."""
    try:
        score_valid_rows(rows, package).write.format("noop").mode("overwrite").save()
        return True
    except (PySparkException, Py4JJavaError):
        return False


def refused_hashes(rows: DataFrame, package: Package, path: str) -> list[int]:
    """Hashes (column ``__row_hash``) of the rows that the model refuses even alone; ``rows`` are saved in ``path``."""
    odd = F.lit(False)
    for name in package.contract.double_features():
        odd |= ~(F.abs(q(name)) < float("inf"))
    rows.withColumn("odd", odd.cast("int")).write.partitionBy("odd").parquet(path)
    saved = rows.sparkSession.read.parquet(path)

    def sets(known: DataFrame, part: Column) -> list[Row]:
        """The parts that hold rows, each with their number and its least and greatest hash."""
        found = known.groupBy("odd", part.alias("part"))
        return found.agg(F.count("*").alias("rows"), F.min(_HASH).alias("low"), F.max(_HASH).alias("high")).collect()

    def passes(trial: Row) -> bool:
        own = F.col(_HASH) == trial["low"] if trial["low"] == trial["high"] else number == trial["part"]
        return _passes(saved.where((F.col("odd") == trial["odd"]) & own).drop("odd"), package)

    refused, split, number = [], 1, F.lit(0).cast("long")
    trials = sets(saved, number)
    with ThreadPoolExecutor(JOBS_AT_ONCE) as pool:
        while trials:
            failed = [trial for trial, fine in zip(trials, pool.map(passes, trials)) if not fine]
            refused += [trial["low"] for trial in failed if trial["low"] == trial["high"]]
            mixed = [trial for trial in failed if trial["low"] != trial["high"]]
            if not mixed:
                break
            few = [2 * trial["part"] + trial["odd"] for trial in mixed if trial["rows"] <= ALONE[trial["odd"]]]
            many = [2 * trial["part"] + trial["odd"] for trial in mixed if trial["rows"] > ALONE[trial["odd"]]]
            place = 2 * number + F.col("odd")
            split *= SPLIT
            number = F.pmod(F.col(_HASH), F.lit(split))
            trials = sets(saved.where(place.isin(few)), F.col(_HASH)) if few else []
            trials += sets(saved.where(place.isin(many)), number) if many else []
    return refused


def score_around_refusals(valid: DataFrame, package: Package, path: str, passthrough: list[str]) -> tuple[DataFrame, DataFrame]:
    """Score valid rows; returns the scored ones and those that the model refuses, each of them alone.

    If the model takes all rows, they are scored in one job.  Results are saved below ``path``, a new folder.
    Scored rows have ``passthrough``, the contract's fields, ``prediction``, ``timestamp``, ``prediction_label``
    and, where the prediction has no label, the payload ``value``; refused rows keep the columns of ``valid``.
    """
    spark = valid.sparkSession

    def scored(rows: DataFrame) -> DataFrame:
        found = score_valid_rows(rows, package, [*passthrough, "value"])
        return found.withColumn("value", F.when(F.col("prediction_label").isNull(), F.col("value")))

    try:
        scored(valid).write.parquet(f"{path}/scored")
        return spark.read.parquet(f"{path}/scored"), valid.limit(0)
    except (PySparkException, Py4JJavaError):
        pass
    # What the model reads decides whether it refuses a row.
    seen = [q(name) for name in [*package.contract.field_names, "timestamp"]]
    hashed = valid.withColumn(_HASH, F.xxhash64(*[q(name) for name in columns_read(valid, package)]))
    refused = refused_hashes(hashed.select(*seen, _HASH).dropDuplicates([_HASH]), package, f"{path}/parts")
    known = F.broadcast(spark.createDataFrame([(value,) for value in refused], f"{_HASH} bigint"))
    # Saved before scoring, so that no plan brings the model in front of this filter.
    hashed.join(known, _HASH, "left_anti").drop(_HASH).write.parquet(f"{path}/accepted")
    scored(spark.read.parquet(f"{path}/accepted")).write.parquet(f"{path}/scored-apart")
    return spark.read.parquet(f"{path}/scored-apart"), hashed.join(known, _HASH, "left_semi").drop(_HASH)
