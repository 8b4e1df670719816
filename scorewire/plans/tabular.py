"""Packages for the tickets and meters topics: fitted from labeled tickets and measured loads, then put to work."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewire.functions.columns import q
from scorewire.functions.decode import envelope_column
from scorewire.models.catalog import catalog_spec
from scorewire.models.group_effects import fit_group_effects
from scorewire.models.package import Package, load_saved_package, package_path, save_package
from scorewire.models.training import class_of
from scorewire.operators.scoring import route_for_scoring, score_valid_rows
from scorewire.plans.service import POSITION_COLS, score_archive
from scorewire.session import read_table, run_dir

TICKET_PACKAGE, METER_PACKAGE = "ticket-priority-v1", "meter-load-v1"
# Ticket priorities in class-number order.
PRIORITIES = ("low", "normal", "urgent")
NONFINITE_FEATURE = "nonfinite_feature"


def is_finite(column: Column) -> Column:
    """True for a number that is neither NaN nor infinite; false for null."""
    return F.coalesce(F.abs(column) < float("inf"), F.lit(False))


def _saved(spark: SparkSession, folder: str, name: str, model: PipelineModel, root: str | None) -> Package:
    """Save a fitted model with its sidecar from the packages table, and load it as any other package."""
    spec, root = catalog_spec(spark, folder, name), root or run_dir(spark, "packages")
    save_package(spark, model, spec.config_json, package_path(root, name))
    return load_saved_package(spark, spec, root)


# ---------------------------------------------------------------- tickets


def ticket_rows(labeled_tickets: DataFrame) -> DataFrame:
    """Usable labeled tickets: a known priority and complete features with a finite waiting time."""
    rows = labeled_tickets.withColumn("class", class_of(F.col("priority"), PRIORITIES))
    return rows.where(F.col("class").isNotNull() & is_finite(F.col("wait_minutes"))).dropna(subset=["channel", "attempts"])


def fit_ticket_priority(rows: DataFrame) -> PipelineModel:
    """A random forest over channel, waiting time and attempts.

    Channels compare without case and outer blanks, and one never seen in training is a channel of its own.
    A waiting time that isn't finite becomes NaN, which the assembler refuses.
    """
    clean = SQLTransformer(
        statement="SELECT *, lower(trim(channel)) AS __channel, wait_minutes + 0 * wait_minutes AS __wait FROM __THIS__"
    )
    indexer = StringIndexer(inputCol="__channel", outputCol="__channel_number", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["__channel_number", "__wait", "attempts"], outputCol="__features", handleInvalid="error")
    channels = rows.select(F.lower(F.trim("channel"))).distinct().count()
    forest = RandomForestClassifier(
        featuresCol="__features", labelCol="class", numTrees=30, maxDepth=6, minInstancesPerNode=5, maxBins=max(32, channels + 1), seed=1
    )
    return Pipeline(stages=[clean, indexer, assembler, forest]).fit(rows.select("channel", "wait_minutes", "attempts", F.col("class").cast("double")))


def ticket_package(spark: SparkSession, folder: str, model_root: str | None = None) -> Package:
    """Fit the ticket package on the training split (``ticket_id % 5 <> 0``) and save it below ``model_root``."""
    rows = ticket_rows(read_table(spark, folder, "labeled_tickets")).where(F.pmod("ticket_id", F.lit(5)) != 0)
    return _saved(spark, folder, TICKET_PACKAGE, fit_ticket_priority(rows), model_root)


def train_ticket_priority(spark: SparkSession, folder: str, model_root: str | None = None) -> DataFrame:
    """Fit the ticket package, score the tickets topic with it, and return its predictions on held-out tickets.

    Ticket messages that can't be scored go to an error table beside the predictions.
    """
    package = ticket_package(spark, folder, model_root)
    score_archive(spark, folder, "tickets", package, run_dir(spark, "ticket-priority"))
    held = ticket_rows(read_table(spark, folder, "labeled_tickets")).where(F.pmod("ticket_id", F.lit(5)) == 0)
    names = F.array(*map(F.lit, PRIORITIES))
    scored = package.model.transform(held.select("ticket_id", F.get(names, F.col("class")).alias("priority"), "channel", "wait_minutes", "attempts"))
    return scored.select("ticket_id", "priority", "prediction", package.labels.label(F.col("prediction")).alias("prediction_label"))


def backfill_reject_refused(spark: SparkSession, folder: str, model_root: str | None = None) -> DataFrame:
    """Score all ticket messages with a model that fails on some: only those it refuses are rejected.

    One row per message with its ``route``, and the ``reason`` of a reject.
    """
    package = ticket_package(spark, folder, model_root)
    predictions, errors = score_archive(spark, folder, "tickets", package, run_dir(spark, "ticket-backfill"))
    own = ["partition", "offset", "id", "timestamp"]
    none = F.lit(None)
    return predictions.select(*own, F.lit("prediction").alias("route"), none.cast("string").alias("reason"), "prediction", "prediction_label").unionByName(
        errors.select(*own, F.lit("reject").alias("route"), "reason", none.cast("double").alias("prediction"), none.cast("string").alias("prediction_label"))
    )


# ---------------------------------------------------------------- meters


def meter_package(spark: SparkSession, folder: str, model_root: str | None = None) -> Package:
    """Fit load = constant of the site + temperature and hour by least squares, and save it below ``model_root``."""
    loads = read_table(spark, folder, "meter_loads")
    usable = loads.dropna(subset=["site", "hour"]).where(is_finite(F.col("temp_c")) & is_finite(F.col("load_kw")))
    model = fit_group_effects(usable, "site", ["temp_c", "hour"], "load_kw", run_dir(spark, "site-statistics"))
    return _saved(spark, folder, METER_PACKAGE, model, model_root)


def score_meter_load(spark: SparkSession, folder: str, model_root: str | None = None) -> DataFrame:
    """Fit the meter package and predict the load for every valid meter message with a finite temperature.

    All others go to an error table with their original bytes and reason.
    """
    package = meter_package(spark, folder, model_root)
    out = run_dir(spark, "meter-load")
    reason = envelope_column("reason", package.contract)
    messages = read_table(spark, folder, "messages", spread=True).where(F.col("topic") == "meters")
    routed = route_for_scoring(messages, package, POSITION_COLS)
    finite = is_finite(F.col("temp_c"))
    why = F.when(q(reason).isNull() & ~finite, F.lit(NONFINITE_FEATURE)).otherwise(q(reason))
    routed.withColumn(reason, why).where(q(reason).isNotNull()).write.parquet(f"{out}/errors")
    scored = score_valid_rows(routed.where(q(reason).isNull() & finite), package, POSITION_COLS)
    scored.write.parquet(f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions").select(
        "partition", "offset", "id", "site", "temp_c", "hour", "timestamp", "prediction", "prediction_label"
    )
