"""Model packages on storage: a saved ``PipelineModel`` plus its ``config.json`` sidecar.

Layout of a package folder::

    <root>/<package_name>/metadata/      the PipelineModel, as Spark saves it
    <root>/<package_name>/stages/
    <root>/<package_name>/config.json    {"input_schema": {...}, "output_labels": {...}}

The sidecar is read through Spark, so the root may be on any file system Spark reads (HDFS, S3, ...).
``config.json`` may be a plain file or, when this library saved the package, a folder of text parts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from scorewire.models.catalog import PackageRefused, PackageSpec, package_spec

SIDECAR_FILE = "config.json"


@dataclass(frozen=True)
class Package:
    """A loaded package: its checked sidecar and its fitted model."""

    spec: PackageSpec
    model: Transformer

    @property
    def name(self) -> str:
        return self.spec.name

    @property
    def contract(self):
        return self.spec.contract

    @property
    def labels(self):
        return self.spec.labels


def package_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def save_package(spark: SparkSession, model: PipelineModel, config_json: str, path: str) -> str:
    """Save a fitted pipeline and its sidecar so that :func:`load_package` can read it back."""
    model.write().overwrite().save(path)
    spark.createDataFrame([(config_json,)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{path}/{SIDECAR_FILE}"
    )
    return path


def read_sidecar(spark: SparkSession, path: str) -> str:
    rows = spark.read.text(f"{path}/{SIDECAR_FILE}", wholetext=True).collect()
    if len(rows) != 1:
        raise PackageRefused(path, "bad_json")
    return rows[0]["value"]


def load_package(spark: SparkSession, path: str, name: str | None = None) -> Package:
    """Load a package folder: check its sidecar, load its model and check the two fit together."""
    name = name or path.rstrip("/").rsplit("/", 1)[-1]
    sidecar = read_sidecar(spark, path)
    row = spark.createDataFrame(
        [(name, None, 0, sidecar, [])],
        "package_name string, topic string, version int, config_json string, stages array<string>",
    ).withColumn("saved_at", F.current_timestamp())
    spec = package_spec(row, name)
    package = Package(spec, PipelineModel.load(path))
    check_against_model(spark, package)
    return package


def load_saved_package(spark: SparkSession, spec: PackageSpec, root: str) -> Package:
    """Load the model of a checked sidecar from ``root/<package_name>`` and check the two fit together."""
    package = Package(spec, PipelineModel.load(package_path(root, spec.name)))
    check_against_model(spark, package)
    return package


def stage_names(model: Transformer) -> list[str]:
    stages = model.stages if isinstance(model, PipelineModel) else [model]
    return [type(s).__name__ for s in stages]


def _drops_rows(model: Transformer) -> bool:
    stages = model.stages if isinstance(model, PipelineModel) else [model]
    for stage in stages:
        if stage.hasParam("handleInvalid") and stage.isDefined(stage.getParam("handleInvalid")):
            if stage.getOrDefault(stage.getParam("handleInvalid")) == "skip":
                return True
    return False


def check_against_model(spark: SparkSession, package: Package) -> str:
    """Refuse a package whose model does not take its contract or emits no ``prediction``.

    The model transforms an empty table of the contract's schema (plus ``timestamp`` and ``value``),
    which checks column names and types without reading any message.  A stage that skips invalid rows
    is refused too, because scoring must return one output per valid input row.  Returns the
    prediction's Spark type.
    """
    fields = [*package.contract.schema().fields, StructField("timestamp", TimestampType()), StructField("value", StringType())]
    empty = spark.createDataFrame([], StructType(fields))
    try:
        out = package.model.transform(empty)
        schema = out.schema
    except Exception as err:  # the model rejects the contract's columns or types
        raise PackageRefused(package.name, f"model_rejects_contract ({type(err).__name__})") from err
    if "prediction" not in schema.fieldNames():
        raise PackageRefused(package.name, "no_prediction")
    if _drops_rows(package.model):
        raise PackageRefused(package.name, "drops_rows")
    return schema["prediction"].dataType.simpleString()
