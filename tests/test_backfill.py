"""Backfills around refused rows, intake over several partitions, and figures per micro-batch."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from scorewire.operators import refusals
from scorewire.operators.refusals import score_around_refusals
from scorewire.operators.scoring import route_for_scoring
from scorewire.plans import service
from scorewire.session import run_dir
from scorewire.sources.envelopes import KAFKA_ENVELOPE, sliced_stream
from tests.test_router import _package

TS = datetime(2026, 3, 2)


def _messages(spark, sizes, first=100):
    rows = [(None, b"{}", "t", partition, first * partition + n, TS, 0) for partition, size in enumerate(sizes) for n in range(size)]
    return spark.createDataFrame(rows, KAFKA_ENVELOPE)


@pytest.mark.parametrize("sizes, cap", [([50, 7, 1, 93], 20), ([1] * 9, 4), ([5], 1), ([], 10)])
def test_batches_take_from_all_partitions_up_to_the_cap(spark, sizes, cap):
    path = run_dir(spark, "intake-test")
    sliced_stream(_messages(spark, sizes), path, cap)
    rows = spark.read.parquet(path).select("partition", "offset", F.input_file_name().alias("file")).collect()
    batches = Counter(row.file for row in rows)
    assert len({(row.partition, row.offset) for row in rows}) == len(rows) == sum(sizes)
    assert max(batches.values(), default=0) <= cap
    if len(sizes) == 4:
        assert len(batches) <= 11 and max(len({r.partition for r in rows if r.file == file}) for file in batches) >= 3


@pytest.mark.parametrize("bad", [[], [3, 4, 150]])
def test_only_refused_rows_are_set_apart(spark, bad):
    # Payloads made up for the test; the model refuses NaN.
    rows = [(f'{{"id":{n},"amount":{chr(34) + "NaN" + chr(34) if n in bad else 3},"k":1}}'.encode(), TS, n) for n in range(200)]
    rows += [row for row in rows if row[2] in (3, 5)]
    package = _package(spark, strict_vector=True)
    routed = route_for_scoring(spark.createDataFrame(rows, "value binary, timestamp timestamp, n int"), package, ["n"])
    scored, refused = score_around_refusals(routed.where("reason is null"), package, run_dir(spark, "refused-test"), ["n"])
    wanted = Counter(row[2] for row in rows)
    assert Counter(row.n for row in refused.collect()) == {n: wanted[n] for n in bad}
    assert Counter(row.n for row in scored.collect()) == {n: wanted[n] for n in wanted if n not in bad}


def test_refused_rows_with_equal_features_are_tried_once(spark, monkeypatch):
    # Payloads made up for the test: 300 refused rows that differ only in id, which the model doesn't read.
    rows = [(f'{{"id":{n},"amount":{chr(34) + "NaN" + chr(34) if n < 300 else 3},"k":1}}'.encode(), TS, n) for n in range(400)]
    package, jobs = _package(spark, strict_vector=True), []
    passes = refusals._passes
    monkeypatch.setattr(refusals, "_passes", lambda *args: jobs.append(1) or passes(*args))
    routed = route_for_scoring(spark.createDataFrame(rows, "value binary, timestamp timestamp, n int"), package, ["n"])
    scored, refused = score_around_refusals(routed.where("reason is null"), package, run_dir(spark, "refused-test"), ["n"])
    assert refused.count() == 300 and scored.count() == 100 and len(jobs) <= 4


def test_backfill_gives_the_stream_s_rows_without_a_stream(spark, sf001, monkeypatch):
    streamed = service.stream_score_topic(spark, sf001)
    wanted = Counter(map(tuple, streamed.collect()))
    monkeypatch.setattr(service, "run_available_now", None)
    monkeypatch.setattr(service, "sliced_stream", None)
    monkeypatch.setattr(service, "run_lanes", None)
    assert Counter(map(tuple, service.backfill_score_archive(spark, sf001).collect())) == wanted


def test_figures_per_batch_add_up(spark, sf001):
    rows = service.score_latency_by_batch(spark, sf001, cap=900).collect()
    total = spark.read.parquet(f"{sf001}/messages.parquet").where("topic = 'reviews'").count()
    assert all(row.rows_in == row.rows_scored + row.rows_rejected and row.duration_ms >= 0 for row in rows)
    assert sum(row.rows_in for row in rows) == total and len(rows) == len({row.batch_id for row in rows}) > total / 1000


def test_the_search_takes_little_more_than_one_job_per_refused_row(spark, monkeypatch):
    # Made up for the test: 60 different rows with NaN among 200.
    amount = F.when(F.col("id") < 60, float("nan")).otherwise(1.0).alias("amount")
    rows, jobs = spark.range(200).select("id", amount, F.xxhash64("id").alias("__row_hash")), []
    monkeypatch.setattr(refusals, "_passes", lambda part, package: jobs.append(1) or part.where("isnan(amount)").isEmpty())
    found = refusals.refused_hashes(rows.drop("id"), _package(spark), run_dir(spark, "search-test"))
    assert sorted(found) == sorted(row["__row_hash"] for row in rows.where("id < 60").collect())
    assert len(jobs) <= 75
