"""Choosing a penalty by cross-validation."""

from __future__ import annotations

from pyspark.sql import functions as F

from scorewire.models import training
from scorewire.models.training import cross_validate_logistic, fit_logistic
from scorewire.plans import mood
from scorewire.session import run_dir


def test_each_row_is_predicted_by_the_other_folds(spark, sf001):
    rows = mood.mood_rows(mood.labeled_texts(spark, sf001)).select(F.col("text").alias("clean_text"), "class")
    count, correct = cross_validate_logistic(rows, [0.01, 1.0], folds=2)
    dealt = rows.withColumn("fold", F.pmod(F.xxhash64("clean_text"), F.lit(2)))
    want = 0
    for fold in (0, 1):
        model = fit_logistic(dealt.where(F.col("fold") != fold), reg_param=0.01, max_iter=100)
        want += model.transform(dealt.where(F.col("fold") == fold)).where("prediction = class").count()
    assert count == rows.count() and abs(correct[0.01] - want) <= 1


def test_the_best_penalty_is_chosen_and_its_package_saved(spark, odd):
    root = run_dir(spark, "tuned")
    rows = mood.tune_mood_logistic(spark, odd, [0.01, 0.1], root).collect()
    best = max(rows, key=lambda row: (row.correct, row.penalty))
    assert [row.penalty for row in rows if row.chosen] == [best.penalty] and all(row.accuracy == row.correct / row.rows for row in rows)
    saved = mood.load_saved_package(spark, mood.catalog_spec(spark, odd, mood.LOGISTIC_PACKAGE), root)
    assert saved.model.stages[-1].getRegParam() == best.penalty


def test_tuning_without_texts_or_with_one_text(spark):
    assert cross_validate_logistic(spark.createDataFrame([], "clean_text string, class int"), [1.0]) == (0, {1.0: 0})
    assert cross_validate_logistic(spark.createDataFrame([("good day", 0)] * 3, "clean_text string, class int"), [1.0]) == (3, {1.0: 0})


def test_fits_read_no_more_partitions_than_cores(spark, monkeypatch):
    cores, seen, fit = spark.sparkContext.defaultParallelism, [], training.LogisticRegression.fit
    monkeypatch.setattr(training.LogisticRegression, "fit", lambda self, rows: (seen.append(rows.rdd.getNumPartitions()), fit(self, rows))[1])
    settings = {"spark.sql.shuffle.partitions": str(5 * cores), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    texts = spark.range(400).selectExpr("concat('word', char(97 + id % 20), char(97 + id div 20)) AS clean_text", "int(id % 2) AS class")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert cross_validate_logistic(texts, [1.0], folds=2, max_iter=2)[0] == 400
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(seen) == 2 and max(seen) <= cores
