"""The package catalog: check every model package's ``config.json`` sidecar as one Spark job.

A package is refused, before any message is read, with the first reason that applies:

``bad_json``         the sidecar is not one JSON object;
``missing_key``      ``input_schema`` or ``output_labels`` is absent or not an object;
``bad_type``         a feature type other than exactly ``STRING``, ``INTEGER`` or ``DOUBLE``;
``reserved_name``    a feature named id, value, timestamp, prediction or prediction_label (any case);
``bad_label_key``    a label key that is not a decimal number such as ``12``, ``-1`` or ``1.0``;
``label_collision``  two label keys equal as numbers, such as ``1`` and ``01``.

An accepted package selects the ``identity`` label rule when its label table is empty and the
``dictionary`` rule otherwise.  A topic's active package is its accepted package with the highest
version.  The catalog is tiny, but it is still checked with Spark expressions so that the same code
serves a table of thousands of sidecars.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewire.functions.contract import RESERVED_NAMES, TYPE_NAMES, Contract
from scorewire.functions.labels import DECIMAL_KEY_SQL, LabelRule, LabelTableError, rule_for_table

SIDECAR_SCHEMA = "input_schema map<string,string>, output_labels map<string,string>"

BAD_JSON = "bad_json"
MISSING_KEY = "missing_key"
BAD_TYPE = "bad_type"
RESERVED_NAME = "reserved_name"
BAD_LABEL_KEY = "bad_label_key"
LABEL_COLLISION = "label_collision"


def refusal_reason(config_json: Column) -> tuple[Column, Column, Column]:
    """(reason, input_schema map, output_labels map) for a sidecar text column."""
    is_object = F.json_object_keys(config_json).isNotNull()
    sidecar = F.from_json(config_json, SIDECAR_SCHEMA)
    schema_map = sidecar.getField("input_schema")
    labels_map = sidecar.getField("output_labels")
    bad_type = F.exists(F.map_values(schema_map), lambda t: t.isNull() | ~t.isin(list(TYPE_NAMES)))
    reserved = F.exists(F.map_keys(schema_map), lambda k: F.lower(k).isin(list(RESERVED_NAMES)))
    bad_key = F.exists(F.map_keys(labels_map), lambda k: ~k.rlike(DECIMAL_KEY_SQL))
    keys_as_numbers = F.transform(F.map_keys(labels_map), lambda k: k.cast("double") + 0.0)  # -0 becomes 0
    collision = F.size(F.array_distinct(keys_as_numbers)) < F.size(keys_as_numbers)
    reason = (
        F.when(~is_object | config_json.isNull(), F.lit(BAD_JSON))
        .when(schema_map.isNull() | labels_map.isNull(), F.lit(MISSING_KEY))
        .when(bad_type, F.lit(BAD_TYPE))
        .when(reserved, F.lit(RESERVED_NAME))
        .when(bad_key, F.lit(BAD_LABEL_KEY))
        .when(collision, F.lit(LABEL_COLLISION))
    )
    return reason, schema_map, labels_map


def check_packages(packages: DataFrame) -> DataFrame:
    """Every package with its verdict.

    Columns: package_name, topic, version, saved_at, stages, config_json, status (ok/refused), reason,
    n_features (null for bad_json and missing_key), label_rule (null when refused), input_schema and
    output_labels (maps in declaration order).
    """
    reason, schema_map, labels_map = refusal_reason(F.col("config_json"))
    checked = packages.select(
        "package_name", "topic", "version", "saved_at", "stages", "config_json",
        reason.alias("reason"), schema_map.alias("input_schema"), labels_map.alias("output_labels"),
    )
    return checked.select(
        "package_name", "topic", "version", "saved_at", "stages", "config_json",
        F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("refused")).alias("status"),
        "reason",
        F.when(F.col("reason").isin(BAD_JSON, MISSING_KEY), F.lit(None).cast("int"))
        .otherwise(F.size("input_schema"))
        .alias("n_features"),
        F.when(F.col("reason").isNotNull(), F.lit(None).cast("string"))
        .when(F.size("output_labels") == 0, F.lit("identity"))
        .otherwise(F.lit("dictionary"))
        .alias("label_rule"),
        "input_schema",
        "output_labels",
    )


def accepted_packages(packages: DataFrame) -> DataFrame:
    return check_packages(packages).where(F.col("status") == "ok")


def contract_fields(packages: DataFrame) -> DataFrame:
    """The decoded message schema of each accepted package, one row per field.

    Position 0 is ``id`` (int); positions 1.. are the features in the order written in the sidecar.
    """
    spark_types = F.create_map(*[x for name, t in TYPE_NAMES.items() for x in (F.lit(name), F.lit(t.simpleString()))])
    ok = accepted_packages(packages)
    features = ok.select(
        "package_name", F.posexplode(F.map_entries("input_schema")).alias("pos", "entry")
    ).select(
        "package_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("entry.key").alias("field"),
        spark_types[F.col("entry.value")].alias("spark_type"),
    )
    ids = ok.select(
        "package_name", F.lit(0).alias("position"), F.lit("id").alias("field"), F.lit("int").alias("spark_type")
    )
    return ids.unionByName(features)


def label_tables(packages: DataFrame) -> DataFrame:
    """Each accepted package's label table as numeric keys and display labels."""
    return (
        accepted_packages(packages)
        .where(F.size("output_labels") > 0)
        .select("package_name", F.explode("output_labels").alias("key", "label"))
        .select("package_name", F.col("key").cast("double").alias("key_value"), "label")
    )


def active_packages(packages: DataFrame) -> DataFrame:
    """Per topic, the accepted package bound to it with the highest version."""
    ok = accepted_packages(packages).where(F.col("topic").isNotNull())
    w = Window.partitionBy("topic").orderBy(F.col("version").desc(), F.col("package_name").desc())
    return ok.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


@dataclass(frozen=True)
class PackageSpec:
    """An accepted sidecar, held on the driver: name, topic, version, contract and label rule."""

    name: str
    topic: str | None
    version: int
    contract: Contract
    labels: LabelRule
    config_json: str
    stages: tuple[str, ...]


class PackageRefused(ValueError):
    def __init__(self, name: str, reason: str):
        super().__init__(f"package {name!r} refused: {reason}")
        self.reason = reason


def _spec_from_row(row) -> PackageSpec:
    if row["status"] != "ok":
        raise PackageRefused(row["package_name"], row["reason"])
    pairs = [(e["key"], e["value"]) for e in row["schema_entries"]]
    labels = {e["key"]: e["value"] for e in row["label_entries"]}
    return PackageSpec(
        name=row["package_name"],
        topic=row["topic"],
        version=row["version"],
        contract=Contract.from_pairs(pairs),
        labels=rule_for_table(labels),
        config_json=row["config_json"],
        stages=tuple(row["stages"] or ()),
    )


def _spec_rows(checked: DataFrame) -> DataFrame:
    # Map entries keep declaration order; a Python dict built from a collected map might not.
    return checked.select(
        "*",
        F.map_entries("input_schema").alias("schema_entries"),
        F.map_entries("output_labels").alias("label_entries"),
    )


def package_spec(packages: DataFrame, name: str) -> PackageSpec:
    """The checked sidecar of one named package (one row reaches the driver)."""
    rows = _spec_rows(check_packages(packages).where(F.col("package_name") == name)).limit(2).collect()
    if not rows:
        raise KeyError(f"no package named {name!r}")
    return _spec_from_row(rows[0])


def active_spec(packages: DataFrame, topic: str) -> PackageSpec:
    """The active package of a topic (one row reaches the driver)."""
    rows = _spec_rows(active_packages(packages).where(F.col("topic") == topic)).collect()
    if not rows:
        raise KeyError(f"no accepted package is bound to topic {topic!r}")
    return _spec_from_row(rows[0])


def active_specs(packages: DataFrame) -> dict[str, PackageSpec]:
    """Active package of every topic; one row per topic reaches the driver."""
    return {row["topic"]: _spec_from_row(row) for row in _spec_rows(active_packages(packages)).collect()}


def topic_specs(packages: DataFrame, topic: str) -> list[PackageSpec]:
    """Every accepted package of a topic, the active one last; one row per package reaches the driver."""
    found = []
    for row in _spec_rows(accepted_packages(packages).where(F.col("topic") == topic)).collect():
        try:
            found.append(_spec_from_row(row))
        except LabelTableError:
            continue
    return sorted(found, key=lambda spec: (spec.version, spec.name))


# Checked sidecars of a packages table, by (application id, table folder).  A service reads its
# catalog once at start-up; later changes to the table need a new application (or clear_cache()).
_SPECS: dict[tuple[str, str], dict[str, PackageSpec | PackageRefused]] = {}


def _catalog(spark, folder: str) -> dict[str, PackageSpec | PackageRefused]:
    from scorewire.session import read_table

    key = (spark.sparkContext.applicationId, folder)
    if key not in _SPECS:
        specs: dict[str, PackageSpec | PackageRefused] = {}
        for row in _spec_rows(check_packages(read_table(spark, folder, "packages"))).collect():
            try:
                specs[row["package_name"]] = _spec_from_row(row)
            except PackageRefused as err:
                specs[row["package_name"]] = err
            except LabelTableError as err:
                specs[row["package_name"]] = PackageRefused(row["package_name"], str(err))
        _SPECS[key] = specs
    return _SPECS[key]


def clear_cache() -> None:
    _SPECS.clear()


def catalog_spec(spark, folder: str, name: str) -> PackageSpec:
    """The checked sidecar of a named package in ``folder/packages.parquet`` (cached per process)."""
    found = _catalog(spark, folder).get(name)
    if found is None:
        raise KeyError(f"no package named {name!r}")
    if isinstance(found, PackageRefused):
        raise found
    return found


def catalog_accepted_specs(spark, folder: str) -> list[PackageSpec]:
    """Every accepted package of ``folder/packages.parquet``, by name (cached per process)."""
    return sorted((s for s in _catalog(spark, folder).values() if isinstance(s, PackageSpec)), key=lambda s: s.name)


def catalog_active_specs(spark, folder: str) -> dict[str, PackageSpec]:
    """Active package of every topic in ``folder/packages.parquet`` (cached per process).

    The same rule as :func:`active_packages`: accepted, bound to the topic, highest version (ties
    broken by the greater name).
    """
    best: dict[str, PackageSpec] = {}
    for spec in _catalog(spark, folder).values():
        if isinstance(spec, PackageRefused) or spec.topic is None:
            continue
        current = best.get(spec.topic)
        if current is None or (spec.version, spec.name) > (current.version, current.name):
            best[spec.topic] = spec
    return best


def catalog_active_spec(spark, folder: str, topic: str) -> PackageSpec:
    specs = catalog_active_specs(spark, folder)
    if topic not in specs:
        raise KeyError(f"no accepted package is bound to topic {topic!r}")
    return specs[topic]
