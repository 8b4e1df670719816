"""Training jobs for the text packages: naive Bayes and logistic regression over word counts.

Tokens are the maximal runs of ``a`` to ``z`` in the lower-cased text, both when fitting and when
scoring, so a package scores text exactly as it was trained.

Naive Bayes (multinomial, add-one smoothing), for classes c and vocabulary V:

* ``prior(c)     = ln(rows of c + 1) - ln(all rows + number of classes)``
* ``weight(w, c) = ln(count of w in rows of c + 1) - ln(count of all tokens in rows of c + |V|)``
* prediction: the class with the highest ``prior(c) + sum_w count(w) * weight(w, c)``; the lowest class
  wins an exact tie.

MLlib's ``NaiveBayes`` with ``smoothing=1`` computes exactly these numbers, so the fitted
``PipelineModel`` is what packages save and load.  :func:`naive_bayes_table` computes the same numbers
as a distributed table (one row per class and token) for inspection, without passing the model's
matrices through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, RegexTokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN_PATTERN = "[a-z]+"

# Mood classes in class-number order.
MOOD_LABELS = ("good", "neutral", "bad")


def tokens(text: Column) -> Column:
    """Maximal runs of a-z in the lower-cased text."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"({TOKEN_PATTERN})"), 1)


def class_of(label: Column, labels: Sequence[str]) -> Column:
    """Class number of a trimmed, lower-cased label; null for any other label."""
    norm = F.lower(F.trim(label))
    expr = F.when(F.lit(False), F.lit(None).cast("int"))
    for i, name in enumerate(labels):
        expr = expr.when(norm == F.lit(name), F.lit(i))
    return expr.otherwise(F.lit(None).cast("int"))


def mood_rows(labeled_texts: DataFrame, holdout: bool = False) -> DataFrame:
    """Usable mood training rows: example_id, text, label (normalized), class.

    With ``holdout`` the rows with ``example_id % 5 = 0`` are left out for evaluation.
    """
    rows = labeled_texts.select(
        "example_id", "text", class_of(F.col("label"), MOOD_LABELS).alias("class")
    ).where(F.col("class").isNotNull())
    if holdout:
        rows = rows.where(F.pmod("example_id", F.lit(5)) != 0)
    names = F.array(*[F.lit(n) for n in MOOD_LABELS])
    return rows.select("example_id", "text", F.element_at(names, F.col("class") + 1).alias("label"), "class")


def mood_holdout_rows(labeled_texts: DataFrame) -> DataFrame:
    rows = mood_rows(labeled_texts)
    return rows.where(F.pmod("example_id", F.lit(5)) == 0)


def vocabulary_size(rows: DataFrame, text_col: str) -> int:
    """Exact number of distinct training tokens (a distributed distinct count; one number returns)."""
    return rows.select(F.explode(tokens(F.col(text_col))).alias("t")).distinct().count()


def _tokenizer(text_col: str) -> RegexTokenizer:
    return RegexTokenizer(
        inputCol=text_col, outputCol="__tokens", pattern=TOKEN_PATTERN, gaps=False, toLowercase=True, minTokenLength=1
    )


def fit_naive_bayes(
    rows: DataFrame,
    text_col: str = "clean_text",
    label_col: str = "class",
    vocabulary: Sequence[str] | None = None,
) -> PipelineModel:
    """Fit tokenizer, word counts and multinomial naive Bayes (smoothing 1) as one pipeline.

    Without a ``vocabulary`` every training token is a feature.  The fitted model reads ``text_col``.
    """
    tokenizer = _tokenizer(text_col)
    if vocabulary is None:
        size = max(vocabulary_size(rows, text_col), 1)
        counter = CountVectorizer(inputCol="__tokens", outputCol="__counts", vocabSize=size, minDF=1.0)
    else:
        counter = CountVectorizerModel.from_vocabulary(list(vocabulary), inputCol="__tokens", outputCol="__counts")
    bayes = NaiveBayes(featuresCol="__counts", labelCol=label_col, smoothing=1.0, modelType="multinomial")
    train = rows.select(F.col(text_col), F.col(label_col).cast("double").alias(label_col))
    return Pipeline(stages=[tokenizer, counter, bayes]).fit(train)


def fit_logistic(
    rows: DataFrame,
    text_col: str = "clean_text",
    label_col: str = "class",
    reg_param: float = 0.01,
    max_iter: int = 20,
) -> PipelineModel:
    """Fit tokenizer, word counts over the training vocabulary and multinomial logistic regression.

    L2 penalty ``reg_param`` on the coefficients of the raw word counts, at most ``max_iter`` L-BFGS
    iterations.
    """
    tokenizer = _tokenizer(text_col)
    size = max(vocabulary_size(rows, text_col), 1)
    counter = CountVectorizer(inputCol="__tokens", outputCol="__counts", vocabSize=size, minDF=1.0)
    train = rows.select(F.col(text_col), F.col(label_col).cast("double").alias(label_col))
    return Pipeline(stages=[tokenizer, counter, _logistic(label_col, reg_param, max_iter)]).fit(train)


def _logistic(label_col: str, reg_param: float, max_iter: int) -> LogisticRegression:
    # The penalty applies to the coefficients of the raw counts: standardizing would scale every rare
    # word up to unit variance and turn the same penalty into a much weaker one on those words.
    return LogisticRegression(
        featuresCol="__counts", labelCol=label_col, family="multinomial", regParam=reg_param,
        elasticNetParam=0.0, maxIter=max_iter, standardization=False,
    )


def cross_validate_logistic(rows: DataFrame, penalties: Sequence[float], folds: int = 5, max_iter: int = 100) -> tuple[int, dict[float, int]]:
    """How many rows there are, and how many each penalty's models predict right.

    ``rows`` has ``clean_text`` and ``class``.  Each row is predicted by a model fitted on the other folds, vocabulary
    included; equal texts share a fold.  A fold that holds all rows counts as predicted wrong.
    """
    dealt = rows.withColumn("fold", F.pmod(F.xxhash64("clean_text"), F.lit(folds))).persist(StorageLevel.MEMORY_AND_DISK)
    sizes = {row["fold"]: row["count"] for row in dealt.groupBy("fold").count().collect()}
    correct = dict.fromkeys(penalties, 0)
    for fold in sizes if len(sizes) > 1 else ():
        own = F.col("fold") == fold
        train = dealt.where(~own)
        counter = CountVectorizer(inputCol="__tokens", outputCol="__counts", vocabSize=max(vocabulary_size(train, "clean_text"), 1))
        counted = Pipeline(stages=[_tokenizer("clean_text"), counter]).fit(train).transform(dealt)
        # Each step of a fit is a job over these rows that sends on a gradient as long as the vocabulary for each
        # partition, so there are no more partitions than cores.
        counted = counted.select("fold", F.col("class").cast("double").alias("class"), "__counts").hint("rebalance")
        counted = counted.coalesce(rows.sparkSession.sparkContext.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK)

        def hits(penalty: float) -> int:
            model = _logistic("class", penalty, max_iter).fit(counted.where(~own))
            return model.transform(counted.where(own)).where("prediction = class").count()

        with ThreadPoolExecutor(len(penalties)) as pool:
            for penalty, found in zip(penalties, pool.map(inheritable_thread_target(dealt.sparkSession)(hits), penalties)):
                correct[penalty] += found
        counted.unpersist()
    dealt.unpersist()
    return sum(sizes.values()), correct


def naive_bayes_table(rows: DataFrame, labels: Sequence[str], text_col: str = "text", class_col: str = "class") -> DataFrame:
    """The fitted naive Bayes numbers as a table: class, label, token, prior, weight.

    One row per (class, vocabulary token), for every class in ``labels``.  Word counts are one
    aggregation keyed by token (map-side combined), so the job scales with the corpus; the only values
    that reach the driver are the per-class row and token totals and the vocabulary size.
    """
    k = len(labels)
    token_rows = rows.select(F.col(class_col).alias("class"), F.explode(tokens(F.col(text_col))).alias("token"))
    per_token = token_rows.groupBy("token").agg(
        *[F.count(F.when(F.col("class") == c, 1)).alias(f"n{c}") for c in range(k)]
    )
    class_stats = {
        r["class"]: (r["docs"], r["tokens"])
        for r in rows.groupBy(F.col(class_col).alias("class"))
        .agg(F.count("*").alias("docs"), F.sum(F.size(tokens(F.col(text_col)))).alias("tokens"))
        .collect()
    }
    vocab_size = per_token.count()
    total_docs = sum(d for d, _ in class_stats.values())
    entries = []
    for c, name in enumerate(labels):
        docs, toks = class_stats.get(c, (0, 0))
        prior = F.log(F.lit(float(docs + 1))) - F.log(F.lit(float(total_docs + k)))
        denom = F.log(F.lit(float((toks or 0) + vocab_size)))
        entries.append(
            F.struct(
                F.lit(c).alias("class"), F.lit(name).alias("label"), prior.alias("prior"),
                (F.log(F.col(f"n{c}") + F.lit(1.0)) - denom).alias("weight"),
            )
        )
    return per_token.select("token", F.inline(F.array(*entries))).select("class", "label", "token", "prior", "weight")
