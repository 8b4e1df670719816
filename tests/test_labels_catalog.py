"""Label rules and the package catalog."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from scorewire.functions.labels import CustomLabels, DictionaryLabels, IdentityLabels, LabelTableError, rule_for_table, whole_number_class
from scorewire.models.catalog import active_packages, active_spec, check_packages, contract_fields, label_tables
from scorewire.operators.scoring import label_column


def _predictions(spark):
    return spark.createDataFrame([(0.0,), (1.0,), (2.0,), (1.5,), (-0.0,), (None,), (1000.0,)], "prediction double")


def test_dictionary_matches_numbers_not_text(spark):
    table = {"0": "zero", "1000": "thousand", "1": "one"}
    rule = DictionaryLabels.from_table(table)
    assert table == {"0": "zero", "1000": "thousand", "1": "one"}
    got = [r[0] for r in _predictions(spark).select(rule.label(F.col("prediction"))).collect()]
    assert got == ["zero", "one", None, None, "zero", None, "thousand"]


def test_dictionary_refuses_bad_and_colliding_keys():
    with pytest.raises(LabelTableError) as bad:
        DictionaryLabels.from_table({"a": "x"})
    assert bad.value.reason == "bad_label_key"
    with pytest.raises(LabelTableError) as clash:
        DictionaryLabels.from_table({"1": "x", "01": "y"})
    assert clash.value.reason == "label_collision"
    assert DictionaryLabels.from_table({"-1": "neg", "1.0": "one"}).entries == ((-1.0, "neg"), (1.0, "one"))


def test_identity_custom_and_empty_table(spark):
    assert isinstance(rule_for_table({}), IdentityLabels)
    df = _predictions(spark)
    identity = [r[0] for r in df.select(IdentityLabels().label(F.col("prediction"))).collect()]
    assert identity[:3] == ["0.0", "1.0", "2.0"] and identity[5] is None
    custom = [r[0] for r in df.select(CustomLabels(whole_number_class()).label(F.col("prediction"))).collect()]
    assert custom[:3] == ["class_0", "class_1", "class_2"] and custom[5] is None
    python_rule = CustomLabels(lambda p: f"p{int(p)}", python=True)
    assert [r[0] for r in df.select(python_rule.label(F.col("prediction"))).collect()][:3] == ["p0", "p1", "p2"]


def test_unmapped_prediction_can_fail_the_job(spark):
    rule = DictionaryLabels.from_table({"0": "a"})
    df = spark.createDataFrame([(0.0,), (2.0,)], "prediction double")
    assert df.where(F.col("prediction") == 0).select(label_column(F.col("prediction"), rule, "fail")).first()[0] == "a"
    with pytest.raises(Exception):
        df.select(label_column(F.col("prediction"), rule, "fail")).collect()


# Sidecars made up for the test, one per refusal reason plus accepted ones.
SIDECARS = [
    ("ok-a", "t1", 1, '{"input_schema": {"b": "STRING", "a": "INTEGER"}, "output_labels": {"0": "x", "1": "y"}}'),
    ("ok-b", "t1", 2, '{\n "input_schema": {"page.section": "DOUBLE"},\n "output_labels": {}\n}'),
    ("bad-json", "t1", 9, '{input_schema: {"a": "STRING"}'),
    ("missing", "t2", 1, '{"input_schema": {"a": "STRING"}}'),
    ("not-object", "t2", 2, '{"input_schema": ["a"], "output_labels": {}}'),
    ("bad-type", "t2", 3, '{"input_schema": {"a": "string"}, "output_labels": {}}'),
    ("reserved", "t2", 4, '{"input_schema": {"Timestamp": "STRING"}, "output_labels": {}}'),
    ("bad-key", None, 1, '{"input_schema": {"a": "STRING"}, "output_labels": {"x": "y"}}'),
    ("collide", None, 1, '{"input_schema": {"a": "STRING"}, "output_labels": {"1": "y", "1.0": "z"}}'),
]


def _packages(spark):
    rows = [(n, t, v, c, [], dt.datetime(2025, 1, 1)) for n, t, v, c in SIDECARS]
    return spark.createDataFrame(rows, "package_name string, topic string, version int, config_json string, stages array<string>, saved_at timestamp")


def test_check_packages_reasons(spark):
    got = {r["package_name"]: (r["status"], r["reason"], r["n_features"], r["label_rule"]) for r in check_packages(_packages(spark)).collect()}
    assert got == {
        "ok-a": ("ok", None, 2, "dictionary"),
        "ok-b": ("ok", None, 1, "identity"),
        "bad-json": ("refused", "bad_json", None, None),
        "missing": ("refused", "missing_key", None, None),
        "not-object": ("refused", "missing_key", None, None),
        "bad-type": ("refused", "bad_type", 1, None),
        "reserved": ("refused", "reserved_name", 1, None),
        "bad-key": ("refused", "bad_label_key", 1, None),
        "collide": ("refused", "label_collision", 1, None),
    }


def test_contract_fields_keep_declaration_order_and_active_package(spark):
    pkgs = _packages(spark)
    fields = [(r["package_name"], r["position"], r["field"], r["spark_type"]) for r in contract_fields(pkgs).orderBy("package_name", "position").collect()]
    assert fields == [
        ("ok-a", 0, "id", "int"), ("ok-a", 1, "b", "string"), ("ok-a", 2, "a", "int"),
        ("ok-b", 0, "id", "int"), ("ok-b", 1, "page.section", "double"),
    ]
    labels = sorted((r["package_name"], r["key_value"], r["label"]) for r in label_tables(pkgs).collect())
    assert labels == [("ok-a", 0.0, "x"), ("ok-a", 1.0, "y")]
    assert [r["package_name"] for r in active_packages(pkgs).collect()] == ["ok-b"]
    assert active_spec(pkgs, "t1").contract.feature_names == ["page.section"]
