"""Skew-aware operators against brute-force versions on small built rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from scorewire.operators.positions import late_rows, sample_per_group
from scorewire.operators.retries import retry_flags

BASE = dt.datetime(2026, 3, 2)


def _messages(n=400, seed=3):
    rng = random.Random(seed)
    rows = []
    for p in range(3):
        t = BASE
        for off in range(100 * p, 100 * p + n):
            t = t + dt.timedelta(minutes=rng.randint(0, 30))
            ts = t - dt.timedelta(hours=rng.choice([0, 0, 0, 2, 5])) if rng.random() < 0.2 else t
            rows.append(("t", p, off, ts))
            if rng.random() < 0.05:
                rows.append(("t", p, off, ts))  # the same record again at its position
    return rows


def test_late_rows_match_brute_force_across_blocks(spark):
    rows = _messages()
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp")
    got = {(r["partition"], r["offset"]): round(r["lateness_s"], 6) for r in late_rows(df, 3600, block=16).collect()}
    want = {}
    seen = {}
    for _, p, off, ts in sorted(set(rows), key=lambda r: (r[1], r[2])):
        best = seen.get(p)
        if best is not None and (best - ts).total_seconds() > 3600:
            want[(p, off)] = round((best - ts).total_seconds(), 6)
        seen[p] = ts if best is None else max(best, ts)
    assert got == want and want


def test_sample_per_group_is_exact_and_distinct(spark):
    rows = [("hot", 0, i) for i in range(500)] + [("hot", 0, i) for i in range(50)] + [("cold", 1, i) for i in range(7)]
    df = spark.createDataFrame(rows, "reason string, partition int, offset bigint").withColumn("topic", F.lit("t"))
    picked = sample_per_group(df, ["topic", "reason"], 20, salts=8).collect()
    by_group = {}
    for r in picked:
        by_group.setdefault(r["reason"], []).append((r["partition"], r["offset"]))
    assert len(by_group["hot"]) == 20 and len(set(by_group["hot"])) == 20
    assert sorted(by_group["cold"]) == [(1, i) for i in range(7)]


def test_retry_flags_match_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for off in range(600):
        key = rng.choice([None, b"k1", b"k2"])
        value = rng.choice([None, b"a", b"b", b"c"])
        ts = BASE + dt.timedelta(minutes=rng.randint(0, 240), seconds=rng.choice([0, 0, 30]))
        rows.append(("t", off % 3, off, key, value, ts))
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp")
    got = {(r["partition"], r["offset"]): r["is_retry"] for r in retry_flags(df, 900).collect()}
    assert {(r["partition"], r["offset"]): r["is_retry"] for r in retry_flags(df, 900, bucket_s=900).collect()} == got
    ordered = sorted(rows, key=lambda r: (r[5], r[1], r[2]))
    want = {}
    for i, r in enumerate(ordered):
        earlier = [o for o in ordered[:i] if o[3] == r[3] and o[4] == r[4]]
        want[(r[1], r[2])] = any((r[5] - o[5]).total_seconds() <= 900 for o in earlier)
    assert got == want
    assert any(want.values()) and not all(want.values())
