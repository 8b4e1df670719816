"""Tables stored as one file or as a folder of files give the same rows, and odd label keys collide."""

from __future__ import annotations

from pyspark.sql import functions as F

from scorewire.models.catalog import refusal_reason
from scorewire.plans import service


def test_streams_read_a_folder_of_files(spark, data_root, tmp_path):
    single = str(data_root / "sf0.001")
    for table, parts in (("messages", 3), ("packages", 1)):
        spark.read.parquet(f"{single}/{table}.parquet").repartition(parts).write.parquet(str(tmp_path / f"{table}.parquet"))
    rows = lambda folder: sorted(map(str, service.stream_reject_rate_hourly(spark, folder).collect()))
    expected = rows(single)
    assert expected and rows(str(tmp_path)) == expected


def test_minus_zero_collides_with_zero(spark):
    sidecar = '{"input_schema": {"x": "STRING"}, "output_labels": {"0": "a", "-0": "b"}}'
    reason = refusal_reason(F.col("config"))[0]
    assert spark.createDataFrame([(sidecar,)], "config string").select(reason.alias("r")).first().r == "label_collision"
