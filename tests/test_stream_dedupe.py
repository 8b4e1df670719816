"""Streaming removal of re-delivered positions: interval state and micro-batches."""

from __future__ import annotations

import datetime as dt

import numpy as np

from scorewire.session import run_dir
from scorewire.sources.envelopes import KAFKA_ENVELOPE, envelope_file_stream
from scorewire.streaming.dedupe import add_offsets, covered, drop_redelivered
from scorewire.streaming.router import run_available_now
from scorewire.streaming.sinks import BatchFolderSink


def test_interval_state_merges_and_covers():
    starts, ends = add_offsets(np.array([], dtype=np.int64), np.array([], dtype=np.int64), np.array([5, 3, 4, 9, 10, 20]))
    assert starts.tolist() == [3, 9, 20] and ends.tolist() == [5, 10, 20]
    starts, ends = add_offsets(starts, ends, np.array([6, 7, 8, 19]))
    assert starts.tolist() == [3, 19] and ends.tolist() == [10, 20]
    assert covered(np.array([2, 3, 20, 21]), starts, ends).tolist() == [False, True, True, False]


def test_copies_across_batches_and_restarts_are_dropped(spark):
    ts = dt.datetime(2026, 3, 2)

    def rows(offsets, partition=0):
        return [(b"k", b"v%d" % o, "t", partition, o, ts, 0) for o in offsets]

    batches = [rows([1, 2, 3, 3]) + rows([7], 1), rows([2, 4, 5]) + rows([7, 8], 1), rows([1, 6, 1 << 21])]
    base = run_dir(spark, "dedupe-test")
    sink = BatchFolderSink(f"{base}/out")
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, KAFKA_ENVELOPE).coalesce(1).write.parquet(f"{base}/in/f{i}")
        stream = envelope_file_stream(spark, f"{base}/in/*", KAFKA_ENVELOPE, 1)
        run_available_now(drop_redelivered(stream), sink, f"{base}/checkpoint")
    got = sorted((r["partition"], r["offset"]) for r in sink.read(spark).collect())
    assert got == [(0, 1), (0, 2), (0, 3), (0, 4), (0, 5), (0, 6), (0, 1 << 21), (1, 7), (1, 8)]
