"""Score message tables with a package: decode, split, transform, project and label.

``score_messages`` is the whole batch flow for one package and returns two DataFrames:

* predictions: ``id``, the contract's features, ``prediction`` (double), ``timestamp``,
  ``prediction_label``, in that order, plus any ``passthrough`` columns in front;
* rejects: the passthrough columns, ``timestamp``, the original ``value`` unchanged, the decoded
  fields and ``reason``.

A passthrough column, or ``reason``, that has the name of a feature is called ``message_<name>`` in both.

Everything is narrow: the plan has one JSON parse per row, the model's own stages and no exchange,
so scoring scales with the number of input partitions and never shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewire.functions.columns import q
from scorewire.functions.decode import UNMAPPED_PREDICTION, decode_messages, envelope_column, with_route
from scorewire.functions.labels import CustomLabels, LabelRule
from scorewire.models.package import Package

ON_UNMAPPED = ("reject", "fail")


def route(df: DataFrame, package_or_contract, keep: Sequence[str] | None = None) -> DataFrame:
    """Decode every row by the contract and add ``reason`` (null for a valid row).

    ``keep`` lists envelope columns to carry; ``value`` and ``timestamp`` are always carried.
    """
    contract = getattr(package_or_contract, "contract", package_or_contract)
    keep = list(df.columns if keep is None else keep)
    for needed in ("timestamp", "value"):
        if needed not in keep:
            keep.append(needed)
    return with_route(decode_messages(df, contract, keep=keep), contract)


def _beside(names: Sequence[str], package: Package) -> list[str]:
    return [envelope_column(name, package.contract) for name in names]


def label_column(prediction: Column, rule: LabelRule, on_unmapped: str = "reject") -> Column:
    """The label of ``prediction`` under ``rule``.

    With ``on_unmapped="fail"`` a prediction missing from the label table fails the job, as a
    dictionary lookup error would; with ``"reject"`` the label is null and the row is rejected.
    """
    if on_unmapped not in ON_UNMAPPED:
        raise ValueError(f"on_unmapped must be one of {ON_UNMAPPED}")
    label = rule.label(prediction)
    if on_unmapped == "fail":
        return F.when(rule.is_mapped(prediction), label).otherwise(
            F.raise_error(F.concat(F.lit("prediction has no label: "), prediction.cast("string")))
        )
    return label


def transform_valid(valid: DataFrame, package: Package, passthrough: Sequence[str] = ()) -> DataFrame:
    """Run the model on valid rows and project: passthrough, id, features, prediction, timestamp.

    The model sees ``id``, the features and ``timestamp`` (and the passthrough columns, which fitted
    MLlib stages carry along untouched); token, vector and probability columns are projected away.
    The prediction goes through a generator, which later filters on it or its label don't pass, so the
    model runs once per row.
    """
    fields = package.contract.field_names
    model_input = valid.select(*[q(c) for c in passthrough], *[q(c) for c in fields], q("timestamp"))
    scored = package.model.transform(model_input)
    return scored.select(
        *[q(c) for c in passthrough],
        *[q(c) for c in fields],
        _prediction(),
        q("timestamp"),
    )


def with_labels(scored: DataFrame, rule: LabelRule, on_unmapped: str = "reject") -> DataFrame:
    """Add ``prediction_label`` and ``__mapped`` (false where the label table has no entry)."""
    # A caller's rule may hold a Python function, which belongs to one Spark application.
    build = _label_columns.__wrapped__ if isinstance(rule, CustomLabels) else _label_columns
    label, mapped = build(rule, on_unmapped)
    return scored.withColumns({"prediction_label": label, "__mapped": mapped})


@lru_cache(maxsize=256)
def _label_columns(rule: LabelRule, on_unmapped: str) -> tuple[Column, Column]:
    return label_column(q("prediction"), rule, on_unmapped), rule.is_mapped(q("prediction"))


@lru_cache(maxsize=1)
def _prediction() -> Column:
    return F.explode(F.array(q("prediction").cast("double"))).alias("prediction")


def route_for_scoring(df: DataFrame, package: Package, passthrough: Sequence[str] = ()) -> DataFrame:
    """Decode an envelope table by the package contract and add ``reason`` (null when valid)."""
    named = df.select(*[q(c).alias(n) for c, n in zip(passthrough, _beside(passthrough, package))], "timestamp", "value")
    return route(named, package)


def label_routed(
    routed: DataFrame,
    package: Package,
    passthrough: Sequence[str] = (),
    on_unmapped: str = "reject",
    rule: LabelRule | None = None,
) -> DataFrame:
    """The valid rows of a routed table with prediction, label and ``__mapped``."""
    valid = routed.where(q(envelope_column("reason", package.contract)).isNull())
    scored = transform_valid(valid, package, [*_beside(passthrough, package), "value"])
    return with_labels(scored, rule or package.labels, on_unmapped)


def split_labeled(
    routed: DataFrame, labeled: DataFrame, package: Package, passthrough: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """(predictions, rejects) from a routed table and its labeled rows; cache both to decode and score once."""
    reason = envelope_column("reason", package.contract)
    passthrough = _beside(passthrough, package)
    invalid = routed.where(q(reason).isNotNull())
    fields = package.contract.field_names
    out_cols = [*passthrough, *fields, "prediction", "timestamp", "prediction_label"]
    predictions = labeled.where(F.col("__mapped")).select(*[q(c) for c in out_cols])
    reject_cols = [*passthrough, "timestamp", "value", *fields, reason]
    unmapped = labeled.where(~F.col("__mapped")).withColumn(reason, F.lit(UNMAPPED_PREDICTION))
    rejects = invalid.select(*[q(c) for c in reject_cols]).unionByName(unmapped.select(*[q(c) for c in reject_cols]))
    return predictions, rejects


def score_messages(
    df: DataFrame,
    package: Package,
    passthrough: Sequence[str] = (),
    on_unmapped: str = "reject",
    rule: LabelRule | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Score an envelope table (``value``, ``timestamp`` and any passthrough columns).

    Returns (predictions, rejects).  Rejects hold every invalid row with its reason and, unless
    ``on_unmapped="fail"``, every scored row whose prediction has no label, with reason
    ``unmapped_prediction``.  Each input row lands in exactly one of the two outputs.
    """
    routed = route_for_scoring(df, package, passthrough)
    return split_labeled(routed, label_routed(routed, package, passthrough, on_unmapped, rule), package, passthrough)


def score_valid_rows(valid: DataFrame, package: Package, passthrough: Sequence[str] = (), rule: LabelRule | None = None) -> DataFrame:
    """Score rows already known to be valid; returns passthrough + the prediction columns.

    Rows whose prediction has no label keep a null ``prediction_label``.
    """
    rule = rule or package.labels
    scored = transform_valid(valid, package, list(passthrough))
    return scored.withColumn("prediction_label", rule.label(F.col("prediction")))
