"""Mood models for the reviews topic: fit, save as packages, score and evaluate.

Two packages serve the reviews topic:

* ``mood-text-v1``: multinomial naive Bayes fitted on every usable labeled text;
* ``mood-text-v2``: multinomial logistic regression (L2 0.01, at most 20 iterations) fitted on the
  training split (``example_id % 5 <> 0``).

Labels in ``labeled_texts`` are trimmed and lower-cased; ``good``, ``neutral`` and ``bad`` are classes
0, 1 and 2, and every other label (null, ``skip``, ``unknown``, ...) is left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewire.functions.labels import DictionaryLabels
from scorewire.models.catalog import catalog_spec
from scorewire.models.package import Package, load_saved_package, package_path, save_package
from scorewire.models.training import MOOD_LABELS, cross_validate_logistic, fit_logistic, fit_naive_bayes, mood_holdout_rows, mood_rows, naive_bayes_table
from scorewire.operators.scoring import route, score_valid_rows
from scorewire.session import read_table, run_dir

NAIVE_BAYES_PACKAGE = "mood-text-v1"
LOGISTIC_PACKAGE = "mood-text-v2"

# Fitted packages of this Python process, by (application id, input folder, package name).
_FITTED: dict[tuple[str, str, str], Package] = {}


def labeled_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labeled_texts", spread=True)


def _training_frame(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("text").alias("clean_text"), "class")


def fit_mood_naive_bayes(spark: SparkSession, folder: str, holdout: bool = False):
    return fit_naive_bayes(_training_frame(mood_rows(labeled_texts(spark, folder), holdout)))


def fit_mood_logistic(spark: SparkSession, folder: str):
    return fit_logistic(_training_frame(mood_rows(labeled_texts(spark, folder), holdout=True)))


def mood_package(spark: SparkSession, folder: str, name: str = LOGISTIC_PACKAGE, model_root: str | None = None) -> Package:
    """Fit one of the mood packages, save it with its sidecar from the packages table, and load it.

    The package is checked against its model on load, exactly as a package saved elsewhere would be.
    """
    key = (spark.sparkContext.applicationId, folder, name)
    if key in _FITTED and model_root is None:
        return _FITTED[key]
    spec = catalog_spec(spark, folder, name)
    if name == NAIVE_BAYES_PACKAGE:
        model = fit_mood_naive_bayes(spark, folder, holdout=False)
    elif name == LOGISTIC_PACKAGE:
        model = fit_mood_logistic(spark, folder)
    else:
        raise KeyError(f"no training recipe for package {name!r}")
    root = model_root or run_dir(spark, "packages")
    save_package(spark, model, spec.config_json, package_path(root, name))
    package = load_saved_package(spark, spec, root)
    if model_root is None:
        _FITTED[key] = package
    return package


def train_mood_model(spark: SparkSession, folder: str, holdout: bool = False, model_root: str | None = None) -> DataFrame:
    """Naive Bayes mood model as a table: class, label, token, prior, weight.

    The same model is fitted with MLlib and saved as a package under ``model_root`` (a fresh folder
    under the shared folder by default) so that scoring jobs can load it.
    """
    rows = mood_rows(labeled_texts(spark, folder), holdout)
    root = model_root or run_dir(spark, "packages")
    spec = catalog_spec(spark, folder, NAIVE_BAYES_PACKAGE)
    save_package(spark, fit_naive_bayes(_training_frame(rows)), spec.config_json, package_path(root, NAIVE_BAYES_PACKAGE))
    return naive_bayes_table(rows, MOOD_LABELS)


def valid_reviews(spark: SparkSession, folder: str, package: Package) -> DataFrame:
    """Valid review messages decoded by the package contract, with partition and offset."""
    reviews = read_table(spark, folder, "messages", spread=True).where(F.col("topic") == "reviews")
    routed = route(reviews.select("partition", "offset", "value", "timestamp"), package, keep=["partition", "offset", "timestamp", "value"])
    return routed.where(F.col("reason").isNull())


def score_reviews_mood(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid review message scored by the naive Bayes mood model and labeled good/neutral/bad."""
    package = mood_package(spark, folder, NAIVE_BAYES_PACKAGE)
    scored = score_valid_rows(valid_reviews(spark, folder, package), package, passthrough=["partition", "offset"])
    return scored.select("partition", "offset", "id", "clean_text", "timestamp", "prediction", "prediction_label")


def evaluate_mood_model(spark: SparkSession, folder: str) -> DataFrame:
    """Support, precision, recall and F1 per class of the naive Bayes model on held-out texts."""
    model = fit_mood_naive_bayes(spark, folder, holdout=True)
    held = mood_holdout_rows(labeled_texts(spark, folder)).select(F.col("text").alias("clean_text"), "class")
    scored = model.transform(held).select(F.col("class").alias("truth"), F.col("prediction").cast("int").alias("pred"))
    votes = scored.select(
        F.inline(
            F.array(
                F.struct(F.col("truth").alias("class"), F.lit(1).alias("s"), F.lit(0).alias("p"), (F.col("truth") == F.col("pred")).cast("int").alias("c")),
                F.struct(F.col("pred").alias("class"), F.lit(0).alias("s"), F.lit(1).alias("p"), F.lit(0).alias("c")),
            )
        )
    )
    totals = votes.groupBy("class").agg(
        F.sum("s").cast("long").alias("support"), F.sum("p").cast("long").alias("predicted"), F.sum("c").cast("long").alias("correct")
    )
    classes = spark.createDataFrame(list(enumerate(MOOD_LABELS)), "class int, label string")
    joined = classes.join(totals, "class", "left").na.fill(0, ["support", "predicted", "correct"])
    precision = F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted"))
    recall = F.when(F.col("support") > 0, F.col("correct") / F.col("support"))
    return joined.select(
        "class", "label", "support", "predicted", "correct",
        precision.alias("precision"), recall.alias("recall"),
    ).withColumn(
        "f1",
        F.when((F.col("precision") + F.col("recall")) > 0, 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))),
    )


def train_mood_logistic(spark: SparkSession, folder: str, model_root: str | None = None) -> DataFrame:
    """Fit and save the logistic mood package; return its predictions on the held-out texts."""
    package = mood_package(spark, folder, LOGISTIC_PACKAGE, model_root)
    held = mood_holdout_rows(labeled_texts(spark, folder))
    scored = package.model.transform(held.select("example_id", "label", F.col("text").alias("clean_text")))
    labels = package.labels if isinstance(package.labels, DictionaryLabels) else DictionaryLabels.from_table(dict(enumerate(MOOD_LABELS)))
    return scored.select(
        "example_id", "label", F.col("prediction").cast("double").alias("prediction"),
        labels.label(F.col("prediction")).alias("prediction_label"),
    )


def tune_mood_logistic(
    spark: SparkSession, folder: str, penalties: Sequence[float] = (0.001, 0.01, 0.1, 1.0), model_root: str | None = None
) -> DataFrame:
    """Choose the logistic model's penalty by cross-validation, then fit it on all labeled texts and save the package.

    One row per penalty with its accuracy; the one with the most correct rows is chosen, the greatest on a tie.
    The package goes below ``model_root``.  Without labeled texts nothing is saved.
    """
    rows = _training_frame(mood_rows(labeled_texts(spark, folder)))
    count, correct = cross_validate_logistic(rows, penalties)
    chosen = max(penalties, key=lambda penalty: (correct[penalty], penalty))
    if count:
        spec, root = catalog_spec(spark, folder, LOGISTIC_PACKAGE), model_root or run_dir(spark, "packages")
        save_package(spark, fit_logistic(rows, reg_param=chosen, max_iter=100), spec.config_json, package_path(root, spec.name))
        load_saved_package(spark, spec, root)
    found = [(p, count, correct[p], correct[p] / count if count else None, p == chosen) for p in penalties]
    return spark.createDataFrame(found, "penalty double, rows bigint, correct bigint, accuracy double, chosen boolean")


# Reference SQL (DuckDB, tables as views under their names): the naive Bayes table on all labeled texts.
TRAIN_MOOD_MODEL_SQL = """
WITH r AS (
  SELECT text, CASE lower(trim(label)) WHEN 'good' THEN 0 WHEN 'neutral' THEN 1 WHEN 'bad' THEN 2 END AS class
  FROM labeled_texts
), rows AS (SELECT * FROM r WHERE class IS NOT NULL),
t AS (SELECT class, unnest(regexp_extract_all(lower(text), '[a-z]+')) AS token FROM rows),
v AS (SELECT DISTINCT token FROM t),
nv AS (SELECT count(*) AS vocab FROM v),
docs AS (SELECT class, count(*) AS n FROM rows GROUP BY class),
toks AS (SELECT class, count(*) AS n FROM t GROUP BY class),
total AS (SELECT count(*) AS n FROM rows),
wc AS (SELECT class, token, count(*) AS n FROM t GROUP BY class, token),
cls AS (SELECT * FROM (VALUES (0, 'good'), (1, 'neutral'), (2, 'bad')) AS x(class, label))
SELECT cls.class, cls.label, v.token,
       ln(coalesce(docs.n, 0) + 1) - ln(total.n + 3) AS prior,
       ln(coalesce(wc.n, 0) + 1) - ln(coalesce(toks.n, 0) + nv.vocab) AS weight
FROM cls CROSS JOIN v CROSS JOIN total CROSS JOIN nv
LEFT JOIN docs ON docs.class = cls.class
LEFT JOIN toks ON toks.class = cls.class
LEFT JOIN wc ON wc.class = cls.class AND wc.token = v.token
"""
