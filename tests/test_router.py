"""The micro-batch router: order of writes, quarantine, failing sinks and replays."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from scorewire.functions.contract import Contract
from scorewire.functions.labels import DictionaryLabels
from scorewire.models.catalog import PackageSpec
from scorewire.models.package import Package, load_package, save_package
from scorewire.models.rules import bucket_rule_model
from scorewire.operators.scoring import score_messages
from scorewire.session import run_dir
from scorewire.streaming.router import ScoringRouter
from scorewire.streaming.sinks import BatchFolderSink

CONTRACT = Contract.from_pairs([("amount", "DOUBLE"), ("k", "INTEGER")])
CONFIG = '{"input_schema": {"amount": "DOUBLE", "k": "INTEGER"}, "output_labels": {"0": "small", "1": "medium"}}'
TS = dt.datetime(2026, 3, 2, 12)


def _package(spark, strict_vector=False) -> Package:
    if strict_vector:
        stages = [
            VectorAssembler(inputCols=["amount"], outputCol="__v", handleInvalid="error"),
            DecisionTreeClassifier(featuresCol="__v", labelCol="band", maxDepth=2),
        ]
        train = spark.createDataFrame([(1.0, 0.0), (2.0, 0.0), (60.0, 1.0), (70.0, 1.0)], "amount double, band double")
        model = Pipeline(stages=stages).fit(train)
    else:
        model = bucket_rule_model(spark, "amount + k", [50, 120], "id int, amount double, k int")
    spec = PackageSpec("bands", None, 1, CONTRACT, DictionaryLabels.from_table({"0": "small", "1": "medium"}), CONFIG, ())
    return Package(spec, model)


def _batch(spark, payloads):
    rows = [(i, None if p is None else p.encode(), TS) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "n int, value binary, timestamp timestamp")


# Payloads made up for the test.
PAYLOADS = ['{"id":1,"amount":10,"k":1}', '{"id":2,"amount":60,"k":1}', '{"id":3,"amount":500,"k":1}', "{oops", None]


def test_each_row_lands_once(spark):
    predictions, rejects = score_messages(_batch(spark, PAYLOADS), _package(spark), passthrough=["n"])
    got_p = {r["n"]: r["prediction_label"] for r in predictions.collect()}
    got_r = {r["n"]: r["reason"] for r in rejects.collect()}
    assert got_p == {0: "small", 1: "medium"}
    assert got_r == {2: "unmapped_prediction", 3: "corrupt_record", 4: "empty_payload"}
    assert [r["value"] for r in rejects.where("n = 3").collect()] == [bytearray(b"{oops")]


def test_router_writes_rejects_first_and_only_when_present(spark):
    calls = []
    router = ScoringRouter(
        _package(spark),
        lambda df, b: calls.append(("predictions", b, df.count())),
        lambda df, b: calls.append(("rejects", b, df.count())),
        passthrough=["n"],
    )
    router(_batch(spark, PAYLOADS), 0)
    router(_batch(spark, PAYLOADS[:2]), 1)
    assert calls == [("rejects", 0, 3), ("predictions", 0, 2), ("predictions", 1, 2)]


def test_failed_batch_is_quarantined_whole_once(spark):
    calls = []
    router = ScoringRouter(
        _package(spark, strict_vector=True),
        lambda df, b: calls.append(("predictions", b, df.count())),
        lambda df, b: calls.append(("rejects", b, sorted(r["reason"] for r in df.collect()))),
        passthrough=["n"],
    )
    router(_batch(spark, ['{"id":1,"amount":3,"k":1}']), 6)
    router(_batch(spark, ['{"id":1,"amount":"NaN","k":1}', '{"id":2,"amount":1,"k":1}', "{oops"]), 7)
    router(_batch(spark, ['{"id":1,"amount":70,"k":1}']), 8)
    assert calls == [("predictions", 6, 1), ("rejects", 7, ["batch_failed"] * 3), ("predictions", 7, 0), ("predictions", 8, 1)]


def test_failing_dead_letter_sink_fails_the_batch(spark):
    def broken(df, batch_id):
        raise OSError("dead-letter store is down")

    router = ScoringRouter(_package(spark), lambda df, b: None, broken, passthrough=["n"])
    with pytest.raises(OSError):
        router(_batch(spark, PAYLOADS), 0)


def test_batch_folder_sink_replay_replaces_its_batch(spark):
    sink = BatchFolderSink(run_dir(spark, "sink-test"))
    sink(spark.createDataFrame([(1,), (2,)], "x int"), 0)
    sink(spark.createDataFrame([(3,)], "x int"), 1)
    sink(spark.createDataFrame([(4,)], "x int"), 0)
    assert sorted((r["batch_id"], r["x"]) for r in sink.read(spark).collect()) == [(0, 4), (1, 3)]


def test_package_round_trip(spark):
    path = run_dir(spark, "package-test") + "/bands"
    save_package(spark, _package(spark).model, CONFIG, path)
    loaded = load_package(spark, path)
    assert loaded.contract == CONTRACT and loaded.name == "bands"
    predictions, _ = score_messages(_batch(spark, PAYLOADS[:2]), loaded)
    assert sorted(r["prediction"] for r in predictions.collect()) == [0.0, 1.0]
    assert predictions.columns == ["id", "amount", "k", "prediction", "timestamp", "prediction_label"]
    assert predictions.where(F.col("prediction_label").isNull()).count() == 0


def test_latest_by_id_ignores_batch_order_and_replays(spark):
    from scorewire.plans.service import LatestByIdTable

    cols = ["id", "timestamp", "partition", "offset", "prediction"]
    schema = "id int, timestamp timestamp, partition int, offset bigint, prediction double"
    newer = spark.createDataFrame([(1, TS, 0, 9, 1.0), (2, TS, 0, 3, 2.0)], schema)
    older = spark.createDataFrame([(1, TS - dt.timedelta(hours=1), 1, 99, 0.0), (3, TS, 0, 1, 0.0), (1, TS, 0, 8, 5.0)], schema)
    results = []
    for order in ((newer, older), (older, newer)):
        table = LatestByIdTable(run_dir(spark, "latest-test"), cols)
        for batch_id, batch in enumerate(order):
            table.merge(batch, batch_id)
        table.merge(order[-1], len(order) - 1)
        results.append(sorted((r["id"], r["offset"], r["prediction"]) for r in table.read(spark, schema).collect()))
    assert results[0] == results[1] == [(1, 9, 1.0), (2, 3, 2.0), (3, 1, 0.0)]


def test_predictions_sink_failure_can_quarantine(spark):
    calls = []

    def broken(df, batch_id):
        raise OSError("predictions topic is down")

    router = ScoringRouter(
        _package(spark), broken, lambda df, b: calls.append((b, sorted(r["reason"] for r in df.collect()))),
        passthrough=["n"], on_sink_error="quarantine",
    )
    router(_batch(spark, PAYLOADS[:2]), 3)
    assert calls == [(3, ["batch_failed", "batch_failed"])]


def test_kafka_records_carry_only_key_and_value(spark):
    from scorewire.streaming.sinks import KafkaDeadLetterSink, KafkaSink

    predictions, rejects = score_messages(_batch(spark, PAYLOADS), _package(spark))
    records = KafkaSink("unused:9092", "predictions").records(predictions.withColumn("topic", F.lit("x")))
    assert records.columns == ["key", "value"]
    first = records.orderBy("value").first()
    assert first["key"] is None and bytes(first["value"]).startswith(b'{"id":')
    dead = KafkaDeadLetterSink("unused:9092", "errors").records(rejects)
    assert dead.columns == ["key", "value", "headers"]
    values = sorted((None if r["value"] is None else bytes(r["value"])) for r in dead.collect() if r["value"] is not None)
    assert b"{oops" in values


def test_scoring_plan_stays_in_the_jvm_without_shuffles(spark):
    from tests.test_decode import physical_plan

    predictions, _ = score_messages(_batch(spark, PAYLOADS), _package(spark), passthrough=["n"])
    plan = physical_plan(predictions)
    assert "EvalPython" not in plan and "Exchange" not in plan
    assert plan.count("from_json(StructField(id,IntegerType") == 1  # others read a doubtful field again


def test_envelope_columns_may_not_shadow_decoded_fields(spark):
    from scorewire.functions.decode import decode_messages

    df = _batch(spark, PAYLOADS).withColumnRenamed("n", "id")
    with pytest.raises(ValueError):
        decode_messages(df, CONTRACT)


def test_replay_that_quarantines_empties_the_first_attempts_predictions(spark):
    out = run_dir(spark, "replay-test")
    predictions, rejects = BatchFolderSink(f"{out}/p"), BatchFolderSink(f"{out}/r")
    ScoringRouter(_package(spark, strict_vector=True), predictions, rejects, passthrough=["n"])(
        _batch(spark, ['{"id":1,"amount":3,"k":1}', '{"id":2,"amount":4,"k":1}']), 0
    )
    assert predictions.read(spark).count() == 2

    class Broken:
        def transform(self, df):
            raise RuntimeError("model store unreachable")

    broken = Package(_package(spark).spec, Broken())
    ScoringRouter(broken, predictions, rejects, passthrough=["n"])(
        _batch(spark, ['{"id":1,"amount":3,"k":1}', '{"id":2,"amount":4,"k":1}']), 0
    )
    assert predictions.read(spark).count() == 0
    assert sorted(r["reason"] for r in rejects.read(spark).collect()) == ["batch_failed", "batch_failed"]


def test_latest_by_id_compacts_without_changing_the_result(spark):
    from scorewire.plans.service import LatestByIdTable

    cols = ["id", "timestamp", "partition", "offset", "prediction"]
    schema = "id int, timestamp timestamp, partition int, offset bigint, prediction double"
    table = LatestByIdTable(run_dir(spark, "compact-test"), cols, compact_every=2)
    batches = [
        [(1, TS, 0, 1, 0.0), (2, TS, 0, 2, 0.0)],
        [(1, TS, 0, 5, 1.0)],
        [(3, TS, 0, 6, 2.0), (2, TS - dt.timedelta(days=1), 0, 7, 9.0)],
        [(2, TS, 0, 8, 3.0)],
        [(4, TS, 1, 1, 4.0)],
    ]
    for batch_id, rows in enumerate(batches):
        table.merge(spark.createDataFrame(rows, schema), batch_id)
    got = sorted((r["id"], r["offset"], r["prediction"]) for r in table.read(spark, schema).collect())
    assert got == [(1, 5, 1.0), (2, 8, 3.0), (3, 6, 2.0), (4, 1, 4.0)]
    at_two = sorted((r["id"], r["offset"]) for r in table.read(spark, schema, upto=2).collect())
    assert at_two == [(1, 5), (2, 2), (3, 6)]


def test_package_with_a_plain_config_file_loads(spark, tmp_path):
    path = tmp_path / "bands"
    _package(spark).model.write().overwrite().save(str(path))
    (path / "config.json").write_text(CONFIG)
    loaded = load_package(spark, str(path))
    assert loaded.contract == CONTRACT


def test_spread_rows_only_shuffles_narrow_inputs(spark):
    from scorewire.session import spread_rows

    cores = spark.sparkContext.defaultParallelism
    wide = spark.range(0, 1000, numPartitions=cores)
    assert spread_rows(wide) is wide
    narrow = spark.range(0, 1000, numPartitions=1)
    assert spread_rows(narrow).rdd.getNumPartitions() == cores


def test_replay_without_rejects_clears_those_of_the_first_attempt(spark):
    out = run_dir(spark, "cleared-test")
    predictions, rejects = BatchFolderSink(f"{out}/p"), BatchFolderSink(f"{out}/r")
    router = ScoringRouter(_package(spark), predictions, rejects, passthrough=["n"])
    batch = _batch(spark, PAYLOADS[:2])
    router.quarantine_batch(batch, 0)
    assert rejects.read(spark).count() == 2
    router(batch, 0)
    assert (predictions.read(spark).count(), rejects.read(spark).count()) == (2, 0)


def test_features_keep_their_values_beside_message_columns_of_the_same_name(spark):
    contract = Contract.from_pairs([("reason", "INTEGER"), ("topic", "INTEGER"), ("offset", "INTEGER")])
    model = bucket_rule_model(spark, "reason + topic + offset", [50, 120], "id int, reason int, topic int, offset int")
    spec = PackageSpec("sums", None, 1, contract, DictionaryLabels.from_table({"0": "small", "1": "medium"}), "", ())
    # Payloads made up for the test.
    rows = [("t", 5, b'{"id":1,"reason":20,"topic":30,"offset":40}', TS), ("t", 6, b"{oops", TS)]
    batch = spark.createDataFrame(rows, "topic string, offset bigint, value binary, timestamp timestamp")
    predictions, rejects = score_messages(batch, Package(spec, model), passthrough=["topic", "offset"])
    row = predictions.first()
    assert (row.message_topic, row.message_offset, row.reason, row.topic, row.offset, row.prediction_label) == ("t", 5, 20, 30, 40, "medium")
    row = rejects.first()
    assert (row.message_topic, row.message_offset, row.reason, row.message_reason) == ("t", 6, None, "corrupt_record")
    out = run_dir(spark, "names-test")
    sinks = BatchFolderSink(f"{out}/p"), BatchFolderSink(f"{out}/r")
    ScoringRouter(Package(spec, model), *sinks, passthrough=["topic", "offset"]).quarantine_batch(batch, 0)
    assert [row.message_reason for row in sinks[1].read(spark).collect()] == ["batch_failed"] * 2


def test_model_runs_once_per_row(spark):
    from tests.test_decode import physical_plan

    predictions, _ = score_messages(_batch(spark, PAYLOADS), _package(spark, strict_vector=True), passthrough=["n"])
    plan = physical_plan(predictions)
    # The vector, the tree's raw prediction and its class; no filter repeats them.
    assert plan.count("UDF(") == 3 and not any("UDF(" in line for line in plan.splitlines() if "Filter" in line)


def test_a_failing_row_costs_only_its_own_slice(spark):
    from scorewire.sources.envelopes import KAFKA_ENVELOPE, sliced_stream
    from scorewire.streaming.router import run_available_now

    # Payloads made up for the test; the model refuses NaN.
    amounts = {n: '"NaN"' if n == 7 else "3" for n in range(25)}
    rows = [(None, f'{{"id":{n},"amount":{amount},"k":1}}'.encode(), "t", 0, n, TS, 0) for n, amount in amounts.items()]
    out = run_dir(spark, "slices-test")
    predictions, rejects = BatchFolderSink(f"{out}/p"), BatchFolderSink(f"{out}/r")
    router = ScoringRouter(_package(spark, strict_vector=True), predictions, rejects, passthrough=["offset"])
    stream = sliced_stream(spark.createDataFrame(rows, KAFKA_ENVELOPE), f"{out}/intake", offsets=5)
    run_available_now(stream, router, f"{out}/checkpoint")
    assert sorted(row.offset for row in rejects.read(spark).collect()) == [5, 6, 7, 8, 9]
    assert predictions.read(spark).where("id is not null").count() == 20


def test_kafka_options_cap_the_intake():
    from scorewire.sources.envelopes import kafka_options

    assert kafka_options("broker:9092", "reviews") == {
        "kafka.bootstrap.servers": "broker:9092", "subscribe": "reviews", "startingOffsets": "latest",
        "failOnDataLoss": "false", "maxOffsetsPerTrigger": "1000",
    }
    assert "maxOffsetsPerTrigger" not in kafka_options("broker:9092", "reviews", max_offsets_per_trigger=None)
