"""Repaired rejects, drift of moods, and retries across micro-batches, against plain versions."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from scorewire.functions.contract import Contract
from scorewire.operators.repair import repair_fields
from scorewire.plans import messages, mood, service, upkeep
from scorewire.session import run_dir
from scorewire.sources.envelopes import KAFKA_ENVELOPE, sliced_stream


def test_fields_are_repaired_by_presence(spark):
    # Payloads made up for the test.
    cases = {
        '{"ID":5,"body":"a"}': (5, "a"), '{"id":null,"ID":5,"text":"b","clean_Text":"c"}': (5, "b"),
        '{"id":"x","ID":5,"clean_text":"a"}': (None, "a"), '{"id":1,"body":null,"clean_Text":7}': (1, "7"),
        '{"id":1,"clean_text":"","body":"b"}': (1, ""), '[1]': (None, None), '{oops': (None, None), '{"ID":"5","body":"b"}': (None, "b"),
    }
    rows = spark.createDataFrame([(text.encode(),) for text in cases], "value binary")
    fixed = repair_fields(rows, Contract((("clean_text", "STRING"),)), upkeep.REVIEW_ALIASES)
    assert {bytes(row.value).decode(): (row.id, row.clean_text) for row in fixed.collect()} == cases


def test_each_review_is_scored_repaired_or_rejected(spark, sf001):
    rows = upkeep.rescore_repaired_rejects(spark, sf001).collect()
    rejected = messages.route_messages(spark, sf001).where("topic = 'reviews' and reason is not null")
    positions = Counter((row.partition, row.offset) for row in rejected.collect())
    raw = spark.read.parquet(f"{sf001}/messages.parquet").where("topic = 'reviews'").select("partition", "offset", "value").collect()
    wanted = Counter()
    for row in raw:
        try:
            own = json.loads(bytes(row.value).decode())
        except (TypeError, ValueError):
            continue
        if (row.partition, row.offset) in positions and isinstance(own, dict):
            number = own["id"] if own.get("id") is not None else own.get("ID")
            text = next((own[name] for name in ("clean_text", "body", "text", "clean_Text") if own.get(name) is not None), None)
            if type(number) is int and abs(number) < 2**31 and text is not None:
                wanted[row.partition, row.offset, number, str(text)] += 1
    found = Counter((row.partition, row.offset, row.id, row.clean_text) for row in rows)
    assert wanted and not wanted - found and all(row.prediction_label in ("good", "neutral", "bad") for row in rows)
    assert not Counter((row.partition, row.offset) for row in rows) - positions


def test_drift_matches_a_plain_version(spark, sf001):
    got = {row.day: row for row in upkeep.mood_drift_daily(spark, sf001).collect()}
    training = mood.mood_rows(mood.labeled_texts(spark, sf001)).collect()
    split = lambda text: re.findall("[a-z]+", text.lower())
    vocabulary, labels = {token for row in training for token in split(row.text)}, Counter(row.label for row in training)
    days = defaultdict(list)
    for row in mood.score_reviews_mood(spark, sf001).collect():
        days[row.timestamp.date()].append(row)
    assert got.keys() == days.keys()
    for day, rows in days.items():
        words, own = [token for row in rows for token in split(row.clean_text)], Counter(row.prediction_label for row in rows)
        unknown = sum(word not in vocabulary for word in words) / len(words) if words else None
        drift = 0
        for name in ("good", "neutral", "bad"):
            p, share = (own[name] + 1) / (len(rows) + 3), (labels[name] + 1) / (len(training) + 3)
            drift += (p - share) * math.log(p / share)
        assert got[day].messages == len(rows) and math.isclose(got[day].label_drift, drift, abs_tol=1e-12) and drift >= 0
        assert got[day].unknown_token_share == unknown or math.isclose(got[day].unknown_token_share, unknown, abs_tol=1e-9)


def _sends(rows):
    """Positions of each send, by a plain version."""
    groups = defaultdict(dict)
    for row in rows:
        groups[row.topic, row.key and bytes(row.key), row.value and bytes(row.value)][row.partition, row.offset] = row.timestamp
    for (topic, *_), positions in groups.items():
        own, before = [], None
        for place, at in sorted(positions.items(), key=lambda item: item[1]):
            if own and at - before > timedelta(minutes=15):
                yield own
                own = []
            own.append((topic, *place))
            before = at
        yield own


@pytest.mark.parametrize("offsets", [1500, 100_000])
def test_retries_are_found_across_batches(spark, sf001, offsets):
    kept = Counter((row.topic, row.partition, row.offset) for row in service.stream_dedupe_retries_incremental(spark, sf001, offsets).collect())
    sends = list(_sends(spark.read.parquet(f"{sf001}/messages.parquet").collect()))
    passed = [sum(kept[place] for place in own) for own in sends]
    several = [n for n, own in zip(passed, sends) if len(own) > 1]
    assert min(passed) >= 1 and sum(passed) == sum(kept.values()) and max(kept.values()) == 1
    assert len(several) > 20 and sum(n > 1 for n in several) <= max(2, 0.05 * len(several))


def test_slices_in_order_leave_out_empty_batches(spark):
    # Made-up records with a long gap in their offsets.
    rows = [(None, b"{}", "t", 0, n, datetime(2026, 3, 2), 0) for n in (*range(5), *range(95, 100))]
    path = run_dir(spark, "gap-test")
    sliced_stream(spark.createDataFrame(rows, KAFKA_ENVELOPE), path, 10, in_order=True)
    files = spark.read.format("binaryFile").load(f"{path}/in-order").orderBy("modificationTime").collect()
    assert [sorted(r.offset for r in spark.read.parquet(file.path).collect()) for file in files] == [list(range(5)), list(range(95, 100))]
