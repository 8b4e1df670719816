"""Watermarks: the rows reported as dropped are those that a streaming count leaves out."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from scorewire.session import run_dir
from scorewire.sources.envelopes import envelope_file_stream
from scorewire.streaming import windows
from scorewire.streaming.sinks import BatchFolderSink

NOON = dt.datetime(2026, 3, 2, 12)
# Minutes after noon of each micro-batch's rows; the last row of one batch has no time.
BATCHES = [[0, 10], [-600, 300], [-30, 5, 299], [-30, 119, 120, 181, None], [600], [301, 420], [360, 479, 480, 601], [-5]]


def _rows(spark, number):
    times = [None if m is None else NOON + dt.timedelta(minutes=m) for m in BATCHES[number]]
    return spark.createDataFrame([(number, t, "good") for t in times], "batch long, timestamp timestamp, prediction_label string")


def test_reported_rows_are_those_the_stream_drops(spark, monkeypatch):
    monkeypatch.setattr(windows, "BATCHES_PER_GROUP", 3)
    out = run_dir(spark, "watermark-test")
    sink = BatchFolderSink(f"{out}/updates")
    rows = _rows(spark, 0)
    for number in range(len(BATCHES)):
        batch = _rows(spark, number)
        batch.coalesce(1).write.parquet(f"{out}/in/f{number}")
        rows = rows if number == 0 else rows.unionByName(batch)
    stream = envelope_file_stream(spark, f"{out}/in/*", rows.schema, 1)
    counts = windows.hourly_label_counts(stream, "2 hours")
    writer = counts.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", f"{out}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()

    counted = sink.read(spark).groupBy("window_start").agg(F.max("messages").alias("messages"))
    kept = Counter({r.window_start: r.messages for r in counted.where("window_start is not null").collect()})
    hours = Counter(NOON.replace(hour=0) + dt.timedelta(hours=(m + 720) // 60) for b in BATCHES for m in b if m is not None)
    dropped = windows.rows_behind_watermark(rows, 7200).collect()
    assert Counter(r.timestamp.replace(minute=0) for r in dropped) == hours - kept
    assert dropped


def test_batches_without_rows_change_nothing(spark):
    rows = [(0, NOON), (5, NOON - dt.timedelta(hours=4)), (6, NOON)]
    table = spark.createDataFrame(rows, "batch long, timestamp timestamp")
    found = windows.rows_behind_watermark(table, 7200).collect()
    assert [(r.batch, r.watermark) for r in found] == [(5, NOON - dt.timedelta(hours=2))]
