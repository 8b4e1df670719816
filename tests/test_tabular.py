"""Ticket and meter packages: held-out accuracy, exact least squares, and refused messages."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from scorewire.models.group_effects import fit_group_effects
from scorewire.models.package import load_package, save_package
from scorewire.plans import messages, tabular
from scorewire.session import read_table, run_dir


def test_group_effects_equal_a_full_solution(spark):
    # Made-up readings: a frequent site, a few others and two with a single reading.
    random = np.random.default_rng(3)
    sites = np.array(["hot"] * 60 + ["b"] * 9 + ["B"] * 7 + ["one", "two"])
    temp, hour = random.normal(15, 8, len(sites)), random.integers(0, 24, len(sites))
    load = random.normal(0, 1, len(sites)) + 3 * temp - hour + (sites == "hot") * 40
    rows = spark.createDataFrame(list(zip(sites.tolist(), temp.tolist(), hour.tolist(), load.tolist())), "site string, temp_c double, hour int, load_kw double")
    model = fit_group_effects(rows, "site", ["temp_c", "hour"], "load_kw", run_dir(spark, "effects-test"))
    names = sorted(set(sites))
    matrix = np.column_stack([*(sites == name for name in names), temp, hour]).astype(float)
    wanted = matrix @ np.linalg.lstsq(matrix, load, rcond=None)[0]
    path = run_dir(spark, "effects-package")
    save_package(spark, model, '{"input_schema": {"site": "STRING", "temp_c": "DOUBLE", "hour": "INTEGER"}, "output_labels": {}}', path)
    loaded = load_package(spark, path)
    found = {(row.site, row.temp_c): row.prediction for row in loaded.model.transform(rows).collect()}
    assert all(math.isclose(found[site, t], w, rel_tol=1e-9, abs_tol=1e-9) for site, t, w in zip(sites, temp, wanted))
    unseen = loaded.model.transform(rows.limit(1).withColumn("site", F.lit("new"))).first()
    assert math.isfinite(unseen.prediction)


def test_every_valid_meter_message_gets_a_load(spark, sf001):
    rows = tabular.score_meter_load(spark, sf001).collect()
    valid = messages.decode_meter_payloads(spark, sf001).dropna(subset=["id", "site", "temp_c", "hour"]).where(tabular.is_finite(F.col("temp_c")))
    assert Counter((r.partition, r.offset) for r in rows) == Counter((r.partition, r.offset) for r in valid.collect())
    assert all(math.isfinite(r.prediction) and float(r.prediction_label) == r.prediction for r in rows)


def test_ticket_priorities_on_held_out_tickets(spark, data_root):
    folder, root = str(data_root / "sf0.1"), run_dir(spark, "ticket-test")
    package = tabular.ticket_package(spark, folder, root)
    assert load_package(spark, f"{root}/ticket-priority-v1").contract == package.contract
    held = tabular.ticket_rows(read_table(spark, folder, "labeled_tickets")).where("ticket_id % 5 = 0")
    rows = package.model.transform(held.withColumn("channel", F.when(F.col("ticket_id") % 2 == 0, F.upper("channel")).otherwise(F.col("channel")))).collect()
    assert len(rows) >= 500 and sum(row["class"] == row.prediction for row in rows) >= 0.65 * len(rows)
    unseen = held.limit(3).withColumn("channel", F.lit("carrier pigeon"))
    assert package.model.transform(unseen).where("prediction is not null").count() == 3


def test_refused_tickets_take_no_other_row_along(spark, sf001):
    rows = tabular.backfill_reject_refused(spark, sf001).collect()
    decoded = messages.route_messages(spark, sf001).where("topic = 'tickets'").select("partition", "offset", "reason").collect()
    waits = {(r.partition, r.offset): r.wait_minutes for r in messages.decode_ticket_payloads(spark, sf001).collect()}
    refused = lambda r: r.reason is None and not math.isfinite(waits[r.partition, r.offset])
    wanted = Counter((r.partition, r.offset, "model_refused" if refused(r) else r.reason) for r in decoded)
    assert Counter((r.partition, r.offset, r.reason) for r in rows) == wanted and any(key[2] == "model_refused" for key in wanted)
    assert all((r.prediction is None) == (r.route == "reject") == (r.prediction_label is None) for r in rows)
