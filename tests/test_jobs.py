"""Jobs over the shared tables: laws between outputs and brute-force versions computed in the test."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from scorewire.plans import commits, messages, mood, service
from scorewire.session import read_table


@pytest.fixture(scope="module")
def routed_rows(spark, sf001):
    return messages.routed(spark, sf001).select("key", "value", "topic", "partition", "offset", "timestamp", "reason").collect()


def test_every_message_takes_one_route(spark, sf001, routed_rows):
    total = read_table(spark, sf001, "messages").count()
    routes = messages.route_messages(spark, sf001).groupBy("route").count().collect()
    assert sum(r["count"] for r in routes) == total == len(routed_rows)
    assert {r["route"] for r in routes} == {"prediction", "reject"}


def test_daily_counts_and_shares(spark, sf001, routed_rows):
    rows = messages.reject_reason_counts(spark, sf001).collect()
    assert sum(r["messages"] for r in rows) == len(routed_rows)
    shares = defaultdict(float)
    for r in rows:
        shares[(r["topic"], r["day"])] += r["share"]
    assert all(math.isclose(v, 1.0) for v in shares.values())


def test_sender_report_matches_brute_force(spark, sf001, routed_rows):
    want = Counter()
    rejects = Counter()
    for r in routed_rows:
        key = (r["topic"], None if r["key"] is None else bytes(r["key"]), r["timestamp"].date())
        want[key] += 1
        rejects[key] += r["reason"] is not None
    got = {(r["topic"], None if r["key"] is None else bytes(r["key"]), r["day"]): (r["messages"], r["rejects"]) for r in messages.sender_reject_report(spark, sf001).collect()}
    assert got == {k: (v, rejects[k]) for k, v in want.items()}


def test_samples_take_min_of_n_and_distinct_positions(spark, sf001, routed_rows):
    distinct = defaultdict(set)
    for r in routed_rows:
        if r["reason"] is not None:
            distinct[(r["topic"], r["reason"])].add((r["partition"], r["offset"]))
    picked = defaultdict(list)
    for r in messages.reject_samples_by_reason(spark, sf001, 20).collect():
        picked[(r["topic"], r["reason"])].append((r["partition"], r["offset"]))
        assert (r["partition"], r["offset"]) in distinct[(r["topic"], r["reason"])]
    assert {k: len(v) for k, v in picked.items()} == {k: min(20, len(v)) for k, v in distinct.items()}
    assert all(len(v) == len(set(v)) for v in picked.values())


def test_distinct_sender_estimates_are_close(spark, sf001):
    exact = {
        (r["topic"], r["w"]): r["n"]
        for r in read_table(spark, sf001, "messages")
        .groupBy("topic", F.date_trunc("hour", "timestamp").alias("w"))
        .agg(F.countDistinct("key").alias("n"))
        .collect()
    }
    got = messages.approx_distinct_senders_hourly(spark, sf001).collect()
    assert len(got) == len(exact)
    errors = [abs(r["distinct_keys"] - exact[(r["topic"], r["window_start"])]) / max(exact[(r["topic"], r["window_start"])], 1) for r in got]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_size_quantiles_are_within_rank_bounds(spark, sf001):
    sizes = defaultdict(list)
    for r in read_table(spark, sf001, "messages").where("value IS NOT NULL").select("topic", F.octet_length("value").alias("s")).collect():
        sizes[r["topic"]].append(r["s"])
    for r in messages.approx_payload_size_quantiles(spark, sf001).collect():
        ordered = sorted(sizes[r["topic"]])
        n = len(ordered)
        assert r["rows"] == n and r["max_bytes"] == ordered[-1]
        for q, value in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, s in enumerate(ordered) if s == value]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_repeated_ids_match_brute_force(spark, sf001):
    valid = messages.valid_topic_rows(spark, sf001).select("topic", "partition", "offset", "id", "value", "timestamp").collect()
    positions = {}
    for r in valid:
        positions[(r["topic"], r["partition"], r["offset"])] = r
    by_id = defaultdict(list)
    for (topic, _, _), r in positions.items():
        by_id[(topic, r["id"])].append(r)
    want = {
        k: (len(v), len({bytes(x["value"]) for x in v}), min(x["timestamp"] for x in v), max(x["timestamp"] for x in v))
        for k, v in by_id.items() if len(v) >= 2
    }
    got = {(r["topic"], r["id"]): (r["occurrences"], r["distinct_payloads"], r["first_ts"], r["last_ts"]) for r in messages.repeated_payload_ids(spark, sf001).collect()}
    assert got == want and want


def test_resume_positions_match_brute_force(spark, sf001):
    msgs = read_table(spark, sf001, "messages").where("topic = 'reviews'").select("partition", "offset").collect()
    cms = read_table(spark, sf001, "offset_commits").where("query_name = 'mood-scorer' AND topic = 'reviews'").collect()
    earliest = defaultdict(lambda: math.inf)
    for r in msgs:
        earliest[r["partition"]] = min(earliest[r["partition"]], r["offset"])
    committed = defaultdict(int)
    for r in cms:
        committed[r["partition"]] = max(committed[r["partition"]], r["next_offset"])
    want = {(r["partition"], r["offset"]) for r in msgs if r["partition"] in committed and r["offset"] >= max(committed[r["partition"]], earliest[r["partition"]])}
    got = [(r["partition"], r["offset"]) for r in commits.stream_resume_from_commits(spark, sf001).collect()]
    assert len(got) == len(set(got)) and set(got) == want


@pytest.fixture(scope="module")
def mood_scores(spark, sf001):
    return mood.score_reviews_mood(spark, sf001).collect()


def test_mood_scores_follow_the_model_table(spark, sf001, mood_scores):
    table = mood.train_mood_model(spark, sf001).collect()
    prior = {r["class"]: r["prior"] for r in table}
    weight = {(r["class"], r["token"]): r["weight"] for r in table}
    import re

    for r in mood_scores:
        tokens = re.findall("[a-z]+", r["clean_text"].lower())
        scores = [prior[c] + sum(weight.get((c, t), 0.0) for t in tokens) for c in range(3)]
        best = max(scores)
        winners = [c for c, s in enumerate(scores) if best - s < 1e-9]
        assert r["prediction"] in winners
        assert r["prediction_label"] == ("good", "neutral", "bad")[int(r["prediction"])]


def test_latest_prediction_table_matches_brute_force(spark, sf001, mood_scores):
    want = {}
    for r in mood_scores:
        order = (r["timestamp"], r["partition"], r["offset"])
        if r["id"] not in want or order > want[r["id"]][0]:
            want[r["id"]] = (order, r["prediction"])
    got = {r["id"]: ((r["timestamp"], r["partition"], r["offset"]), r["prediction"]) for r in service.upsert_latest_prediction(spark, sf001).collect()}
    assert got == want


def test_published_records_parse_back(spark, sf001, mood_scores):
    records = service.publish_prediction_records(spark, sf001).collect()
    assert len(records) == len(mood_scores) and all(r["key"] is None for r in records)
    first = json.loads(bytes(records[0]["value"]).decode())
    assert list(first) == [k for k in ("id", "clean_text", "prediction", "timestamp", "prediction_label") if k in first]
    assert first["timestamp"].endswith("Z") and len(first["timestamp"].split(".")[1]) == 4


def test_stream_and_backfill_agree_and_split_the_topic(spark, sf001):
    def key(r):
        return tuple((c, r[c]) for c in ("id", "clean_text", "timestamp", "prediction", "prediction_label"))

    streamed = sorted(map(key, service.stream_score_topic(spark, sf001).collect()), key=str)
    backfilled = sorted(map(key, service.backfill_score_archive(spark, sf001).collect()), key=str)
    assert streamed == backfilled
    errors = service.stream_error_topic(spark, sf001).count()
    assert len(streamed) + errors == read_table(spark, sf001, "messages").where("topic = 'reviews'").count()


def test_requests_split_exactly(spark, sf001):
    scored = service.batch_score_requests(spark, sf001).count()
    rejected = service.batch_reject_requests(spark, sf001).collect()
    assert scored + len(rejected) == read_table(spark, sf001, "requests").count()
    assert {r["reason"] for r in rejected} <= {"empty_payload", "corrupt_record", "null_field"}


def test_stream_dedupe_positions_keeps_one_row_per_position(spark, sf001):
    got = service.stream_dedupe_positions(spark, sf001).select("topic", "partition", "offset").collect()
    assert len(got) == len(set(got)) == read_table(spark, sf001, "messages").select("topic", "partition", "offset").distinct().count()


def _decoded_with_reasons(spark, folder, topic):
    decoded = messages.decode_topic_payloads(spark, folder, topic).collect()
    reasons = {}
    for r in messages.route_messages(spark, folder).where(F.col("topic") == topic).collect():
        reasons[(r["partition"], r["offset"])] = r["reason"]
    return [(r, reasons[(r["partition"], r["offset"])]) for r in decoded]


def test_nonfinite_rows_match_brute_force(spark, sf001):
    want = Counter()
    doubles = {"tickets": ["wait_minutes"], "meters": ["temp_c"]}
    for topic, fields in doubles.items():
        for r, reason in _decoded_with_reasons(spark, sf001, topic):
            if reason is not None:
                continue
            for f in fields:
                if math.isnan(r[f]) or math.isinf(r[f]):
                    want[(topic, r["partition"], r["offset"], r["id"], f)] += 1
                    break
    got = Counter((r["topic"], r["partition"], r["offset"], r["id"], r["feature"]) for r in messages.nonfinite_feature_rows(spark, sf001).collect())
    assert got == want and want


def test_missing_field_counts_match_brute_force(spark, sf001):
    want = Counter()
    contracts = messages.topic_contracts(spark, sf001)
    for topic, contract in contracts.items():
        for r, reason in _decoded_with_reasons(spark, sf001, topic):
            if reason == "null_field":
                for f in [*contract.field_names, "timestamp"]:
                    if r[f] is None:
                        want[(topic, f)] += 1
    got = {(r["topic"], r["field"]): r["messages"] for r in messages.missing_field_counts(spark, sf001).collect()}
    assert got == dict(want) and want


def test_streamed_hourly_counts_equal_batch_counts(spark, sf001, mood_scores, routed_rows):
    labels = Counter()
    for r in mood_scores:
        labels[(r["timestamp"].replace(minute=0, second=0, microsecond=0), r["prediction_label"])] += 1
    got = {(r["window_start"], r["prediction_label"]): r["messages"] for r in service.stream_label_counts_hourly(spark, sf001).collect()}
    assert got == dict(labels)
    rates = defaultdict(lambda: [0, 0])
    for r in routed_rows:
        key = (r["topic"], r["timestamp"].replace(minute=0, second=0, microsecond=0))
        rates[key][0] += 1
        rates[key][1] += r["reason"] is not None
    got = {(r["topic"], r["window_start"]): [r["messages"], r["rejects"]] for r in service.stream_reject_rate_hourly(spark, sf001).collect()}
    assert got == dict(rates)


def test_logistic_package_is_accurate_and_loads_back(spark, data_root):
    from scorewire.models.package import load_package
    from scorewire.session import run_dir

    root = run_dir(spark, "logistic-test")
    held = mood.train_mood_logistic(spark, str(data_root / "sf0.1"), model_root=root).collect()
    assert len(held) >= 500
    assert sum(r["label"] == r["prediction_label"] for r in held) / len(held) >= 0.65
    package = load_package(spark, f"{root}/mood-text-v2")
    assert package.contract.field_names == ["id", "clean_text"]


def test_service_publishes_one_record_per_prediction(spark, sf001):
    run = service.ServiceRun(spark, sf001, "reviews").run()
    predictions = run.prediction_rows().collect()
    records = run.published_records().collect()
    assert len(records) == len(predictions) and all(r["key"] is None for r in records)
    decoded = sorted((json.loads(bytes(r["value"]))["id"], json.loads(bytes(r["value"]))["prediction_label"]) for r in records)
    assert decoded == sorted((r["id"], r["prediction_label"]) for r in predictions)


def test_resume_from_earliest_and_kafka_offsets(spark, sf001):
    msgs = read_table(spark, sf001, "messages")
    cms = read_table(spark, sf001, "offset_commits")
    resume = commits.resume_offsets(cms, msgs, "mood-scorer", "reviews", start="earliest")
    offsets = json.loads(commits.kafka_starting_offsets(resume))
    bounds = {r["partition"]: (r["lo"], r["hi"]) for r in msgs.where("topic = 'reviews'").groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).collect()}
    assert set(offsets) == {"reviews"} and {int(p) for p in offsets["reviews"]} == set(bounds)
    for p, off in offsets["reviews"].items():
        lo, hi = bounds[int(p)]
        assert lo <= off <= hi + 1
    every = commits.stream_resume_from_commits(spark, sf001, start="earliest").count()
    latest = commits.stream_resume_from_commits(spark, sf001, start="latest").count()
    assert every >= latest


def test_evaluation_counts_and_ratios_are_consistent(spark, sf001):
    from scorewire.models.training import mood_holdout_rows

    held = mood_holdout_rows(mood.labeled_texts(spark, sf001)).count()
    rows = {r["class"]: r for r in mood.evaluate_mood_model(spark, sf001).collect()}
    assert sorted(rows) == [0, 1, 2] and [rows[c]["label"] for c in range(3)] == ["good", "neutral", "bad"]
    assert sum(r["support"] for r in rows.values()) == held == sum(r["predicted"] for r in rows.values())
    for r in rows.values():
        assert r["correct"] <= min(r["support"], r["predicted"])
        if r["predicted"]:
            assert math.isclose(r["precision"], r["correct"] / r["predicted"])
        if r["support"]:
            assert math.isclose(r["recall"], r["correct"] / r["support"])
        if r["precision"] and r["recall"]:
            assert math.isclose(r["f1"], 2 * r["precision"] * r["recall"] / (r["precision"] + r["recall"]))


def test_resuming_shuffles_no_payloads(spark, sf001):
    from tests.test_decode import physical_plan

    plan = physical_plan(commits.stream_resume_from_commits(spark, sf001, start="earliest"), "formatted")
    shuffled = [part.split("\n\n")[0] for part in plan.split(") Exchange\n")[1:]]
    assert shuffled and not any("value#" in rows for rows in shuffled)


def test_a_topic_without_messages_has_empty_outputs(spark, sf001):
    run = service.ServiceRun(spark, sf001, "reviews")
    assert run.error_rows().isEmpty() and run.prediction_rows().isEmpty() and run.published_records().isEmpty()


def test_package_comparison_keeps_exactly_the_disagreements(spark, sf001, mood_scores):
    from scorewire.operators.scoring import score_valid_rows

    package = service.resolve_package(spark, sf001, mood.LOGISTIC_PACKAGE)
    current = score_valid_rows(mood.valid_reviews(spark, sf001, package), package, passthrough=["partition", "offset"])
    before = {(r.partition, r.offset): r.prediction for r in current.collect()}
    both = [(r.partition, r.offset, before[r.partition, r.offset], r.prediction) for r in mood_scores]
    got = service.compare_package_versions(spark, sf001).collect()
    found = Counter((r.partition, r.offset, r.current_prediction, r.candidate_prediction) for r in got)
    assert found and found == Counter(row for row in both if row[2] != row[3])


def test_folder_sink_holds_each_prediction_in_one_bounded_batch(spark, sf001):
    package = service.resolve_package(spark, sf001, mood.LOGISTIC_PACKAGE)
    valid = Counter(r.id for r in mood.valid_reviews(spark, sf001, package).select("id").collect())
    rows = service.file_sink_predictions(spark, sf001).select("id", "batch_id").collect()
    assert Counter(r.id for r in rows) == valid
    assert len({r.batch_id for r in rows}) >= len(rows) / 1000
