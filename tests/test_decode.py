"""Decoding by contract, reject reasons and the single-parse plan."""

from __future__ import annotations

import contextlib
import io
import math
from datetime import datetime

from pyspark.sql import functions as F

from scorewire.functions.contract import Contract, ContractError
from scorewire.functions.decode import decode_messages, with_route
from scorewire.operators.routing import topic_reason

CONTRACT = Contract.from_pairs([("t", "STRING"), ("x", "DOUBLE")])

# Payloads made up for the test, one per decoding rule; expected (id, t, x, reason).
CASES = [
    ('{"id":1,"t":"a","x":1.5}', (1, "a", 1.5, None)),
    ("{'id':2,'t':'b','x':2}", (2, "b", 2.0, None)),
    ('{"id":3,"t":"","x":"NaN"}', (3, "", "nan", None)),
    ('{"id":4,"t":12,"x":"Infinity"}', (4, "12", math.inf, None)),
    ('{"id":5,"t":{"a": 1},"x":-1}', (5, '{"a":1}', -1.0, None)),
    ('{"id":1,"id":6,"t":"a","x":1} trailing', (6, "a", 1.0, None)),
    ('{"id":7,"t":"a","x":1,"extra":[1,2]}', (7, "a", 1.0, None)),
    ('{"ID":8,"t":"a","x":1}', (None, "a", 1.0, "null_field")),
    ('{"id":"9","t":"a","x":1}', (None, "a", 1.0, "corrupt_record")),
    ('{"id":10.0,"t":"a","x":1}', (None, "a", 1.0, "corrupt_record")),
    ('{"id":2147483648,"t":"a","x":1}', (None, "a", 1.0, "corrupt_record")),
    ('{"id":11,"t":"a","x":"1.5"}', (11, "a", None, "corrupt_record")),
    ('{"id":12,"t":null,"x":1}', (12, None, 1.0, "null_field")),
    ('{"id":13,"t":"a"', (None, None, None, "corrupt_record")),
    ("{qwrtz}", (None, None, None, "corrupt_record")),
    ("[1, 2]", (None, None, None, "corrupt_record")),
    ("42", (None, None, None, "corrupt_record")),
    ("null", (None, None, None, "corrupt_record")),
    ("   ", (None, None, None, "corrupt_record")),
    ("{}", (None, None, None, "null_field")),
    ("", (None, None, None, "empty_payload")),
    (None, (None, None, None, "empty_payload")),
]


def _frame(spark, as_binary=True):
    rows = [(i, None if p is None else p.encode() if as_binary else p) for i, (p, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, f"n int, value {'binary' if as_binary else 'string'}")
    return df.withColumn("timestamp", F.lit("2026-03-07 14:22:05").cast("timestamp"))


def physical_plan(df, mode: str = "simple") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def test_decode_and_reasons_follow_the_rules(spark):
    for binary in (True, False):
        out = with_route(decode_messages(_frame(spark, binary), CONTRACT), CONTRACT).orderBy("n").collect()
        assert len(out) == len(CASES)
        for row, (payload, expected) in zip(out, CASES):
            got = (row["id"], row["t"], _norm(row["x"]), row["reason"])
            assert got == expected, payload


def test_single_pass_reason_matches_flattened_route(spark):
    df = _frame(spark).withColumn("topic", F.lit("t1"))
    one_pass = df.select("n", topic_reason({"t1": CONTRACT}).alias("reason")).orderBy("n").collect()
    assert [r["reason"] for r in one_pass] == [e[3] for _, e in CASES]


def test_null_timestamp_rejects(spark):
    df = spark.createDataFrame([(b'{"id":1,"t":"a","x":1}', None)], "value binary, timestamp timestamp")
    row = with_route(decode_messages(df, CONTRACT), CONTRACT).first()
    assert row["reason"] == "null_field"


def test_invalid_utf8_is_replaced_not_rejected(spark):
    payload = b'{"id":1,"t":"caf\xff","x":1}'
    df = spark.createDataFrame([(payload,)], "value binary").withColumn("timestamp", F.current_timestamp())
    row = with_route(decode_messages(df, CONTRACT), CONTRACT).first()
    assert row["reason"] is None and row["t"] == "caf�"


def test_plan_parses_once_and_never_shuffles(spark):
    df = _frame(spark)
    routed = with_route(decode_messages(df, CONTRACT), CONTRACT).where(F.col("reason").isNull())
    plan = physical_plan(routed)
    assert plan.count("from_json(StructField(id,IntegerType") == 1  # others read a doubtful field again
    assert "Exchange" not in plan


def test_contract_refuses_bad_types_and_reserved_names():
    for pairs, reason in [
        ([("a", "LONG")], "bad_type"),
        ([("a", "string")], "bad_type"),
        ([("a", " STRING")], "bad_type"),
        ([("Value", "STRING")], "reserved_name"),
        ([("ID", "INTEGER")], "reserved_name"),
    ]:
        try:
            Contract.from_pairs(pairs)
        except ContractError as err:
            assert err.reason == reason
        else:
            raise AssertionError(f"{pairs} accepted")
    assert Contract.from_pairs([("page.section", "STRING")]).field_names == ["id", "page.section"]


def test_null_field_names_for_well_formed_payloads(spark):
    from scorewire.operators.routing import null_fields_expr

    df = _frame(spark)
    got = [r[0] for r in df.select(null_fields_expr(CONTRACT, F.col("value"), F.col("timestamp"))).orderBy(F.col("n")).collect()]
    want = {7: ["id"], 12: ["t"], 19: ["id", "t", "x"]}
    for i, names in enumerate(got):
        assert names == want.get(i, []), CASES[i][0]


def test_unknown_fields_count_rows_once_per_field(spark):
    from scorewire.operators.routing import unknown_fields

    # Payloads made up for the test.
    payloads = [
        '{"id":1,"t":"a","x":1,"note":"n","note":"again"}',
        "{'id':2,'t':'b','ID':2,'clean_Text':'c'}",
        '{"id":3,"t":"a","x":1} {"later": 1}',
        '{"note": {"nested": 1}}',
        '[{"note": 1}]',
        '{"id":4,"t":"a"',
        None,
    ]
    df = spark.createDataFrame([(p.encode() if p else None,) for p in payloads], "value binary").withColumn("topic", F.lit("t1"))
    got = {(r["topic"], r["field"]): r["messages"] for r in unknown_fields(df, {"t1": CONTRACT}).collect()}
    assert got == {("t1", "note"): 2, ("t1", "ID"): 1, ("t1", "clean_Text"): 1}


def test_a_repeated_field_keeps_its_last_value_or_none(spark):
    from scorewire.operators.routing import reason_expr, unknown_fields

    # Payloads made up for the test.
    cases = {
        '{"id":5,"id":"x","w":1}': (None, 1.0), '{"id":"x","id":5,"w":1}': (5, 1.0), '{"id":5,"id":"5","w":1}': (None, 1.0), '{"id":5,"id":5.5,"w":1}': (None, 1.0),
        '{"id":5,"id":3000000000,"w":1}': (None, 1.0), '{"id":1,"w":2,"w":"x"}': (1, None), '{"id":1,"w":"x","w":"+INF"}': (1, float("inf")),
        '{"id":1,"w":"x","w":3} junk': (1, 3.0), '{"id":1,"w":2}': (1, 2.0), "[1]": (None, None),
    }
    contract = Contract((("w", "DOUBLE"),))
    table = spark.createDataFrame([(text, datetime(2026, 3, 2)) for text in cases], "value string, timestamp timestamp")
    rows = decode_messages(table, contract).collect()
    assert {row.value: (row.id, row.w) for row in rows} == cases
    reasons = table.select("value", reason_expr(contract, F.col("value"), F.col("timestamp")).alias("reason")).collect()
    assert {row.value: row.reason is None for row in reasons} == {text: None not in found for text, found in cases.items()}
    odd = spark.createDataFrame([("t", '{"id":1,"a":NaN}'), ("t", '{"id":1,"b":"x\ty"}'), ("t", '{"c":1,"c":2} junk'), ("t", "[1]")], "topic string, value string")
    assert {(row.field, row.messages) for row in unknown_fields(odd, {"t": contract}).collect()} == {("a", 1), ("c", 1)}
