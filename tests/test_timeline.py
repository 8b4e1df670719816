"""Operators along offsets and times against plain versions."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from math import ceil

from pyspark.sql import functions as F

from scorewire.operators.timeline import count_followers, exact_quantiles, next_value, running_total
from scorewire.plans import messages, mood, upkeep


def test_next_values_and_totals_cross_blocks(spark):
    rng = random.Random(1)
    rows = [(rng.choice("aab"), rng.randrange(-40, 200), rng.choice([None, None, 1, 2, 5])) for _ in range(300)]
    # The value names its place, so that equal places agree.
    frame = spark.createDataFrame([(g, at, n, None if n is None else at) for g, at, n in rows], "g string, at bigint, amount int, value bigint")
    got = sorted((r.g, r.at, r.next) for r in next_value(frame, ["g"], 16).collect())
    want = sorted((g, at, min((b for h, b, n in rows if h == g and b >= at and n is not None), default=None)) for g, at, _ in rows)
    assert got == want
    got = sorted((r.g, r.at, r.total) for r in running_total(frame, ["g"], 16).collect())
    assert got == sorted((g, at, sum(n or 0 for h, b, n in rows if h == g and b <= at)) for g, at, _ in rows)


def test_quantiles_have_exact_ranks(spark):
    rng = random.Random(2)
    values = {"a": [rng.randrange(-4000, 9000) / 1000 for _ in range(199)], "b": [0.5], "c": [2.0] * 20 + [2.25]}
    frame = spark.createDataFrame([(g, v) for g, own in values.items() for v in own], "g string, value double")
    got = {r.g: (r.p50, r.p95) for r in exact_quantiles(frame.groupBy("g", "value").agg(F.count("*").alias("n")), ["g"], [50, 95]).collect()}
    rank = lambda own, p: sorted(own)[ceil(p * len(own) / 100) - 1]
    assert got == {g: (rank(own, 50), rank(own, 95)) for g, own in values.items()}


def test_followers_at_both_ends_of_the_window(spark):
    noon = datetime(2026, 3, 1, 12)
    starts = [(1, "a", noon), (2, "a", noon + timedelta(hours=5)), (3, "b", noon), (4, None, noon), (5, "c", noon)]
    step = timedelta(microseconds=1)
    events = [("a", noon - step), ("a", noon), ("a", noon), ("a", noon + timedelta(hours=24)), ("a", noon + timedelta(hours=24) + step), ("c", noon + timedelta(days=2)), (None, noon)]
    found = count_followers(
        spark.createDataFrame(starts, "n int, k string, timestamp timestamp"), spark.createDataFrame(events, "k string, timestamp timestamp"), "k", ["n"], 86400
    )
    got = {r.n: (r.followers, r.first_follower_at) for r in found.collect()}
    assert got == {1: (3, noon), 2: (2, noon + timedelta(hours=24)), 3: (0, None), 5: (0, None)}


def test_tickets_after_bad_reviews_match_all_pairs(spark, odd):
    scored = mood.score_reviews_mood(spark, odd).where("prediction_label = 'bad'").collect()
    bad = {(r.partition, r.offset): r for r in scored}
    raw = spark.read.parquet(f"{odd}/messages.parquet").where("key is not null").select("topic", "partition", "offset", "key").collect()
    keys = {(r.topic, r.partition, r.offset): bytes(r.key) for r in raw}
    routed = messages.route_messages(spark, odd).where("topic = 'tickets' and reason is null").collect()
    times = {(r.partition, r.offset): r.timestamp for r in spark.read.parquet(f"{odd}/messages.parquet").where("topic = 'tickets'").collect()}
    opened: dict[bytes, list] = {}
    for place in {(r.partition, r.offset) for r in routed}:
        if ("tickets", *place) in keys:
            opened.setdefault(keys["tickets", *place], []).append(times[place])
    want = {}
    for place, row in bad.items():
        if ("reviews", *place) in keys:
            own = [t for t in opened.get(keys["reviews", *place], []) if row.timestamp <= t <= row.timestamp + timedelta(days=1)]
            want[place] = (row.id, len(own), min(own, default=None))
    got = upkeep.tickets_after_bad_reviews(spark, odd).collect()
    assert {(r.partition, r.offset): (r.id, r.tickets, r.first_ticket_at) for r in got} == want and len(got) == len(want)
    assert any(n for _, n, _ in want.values())
