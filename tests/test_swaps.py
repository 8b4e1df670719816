"""Packages swapped in a running stream, and writes that are visible whole or not at all."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from scorewire.plans import messages
from scorewire.plans.service import resolve_package
from scorewire.session import run_dir
from scorewire.streaming.publish import PublishedTable


def test_writes_are_visible_whole_or_not_at_all(spark):
    table = PublishedTable(run_dir(spark, "published-test"))
    rows = spark.range(100, numPartitions=4)
    assert table.write(rows, "a")
    broken = rows.union(spark.range(1).select(F.raise_error(F.lit("made to fail")).cast("long")))
    with pytest.raises(Exception, match="made to fail"):
        table.write(broken, "b")
    assert table.read(spark).count() == 100
    # Rows of a write that stopped before it was finished.
    rows.write.parquet(f"{table.rows}/write_id=123")
    assert table.read(spark).count() == 100
    assert table.write(rows, "b", attempt=2) and not table.write(rows, "a", attempt=2)
    assert Counter(r.attempt for r in table.read(spark).collect()) == {1: 100, 2: 100}
