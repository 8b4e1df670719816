"""Rule models: pipelines that compute a prediction from features by a fixed formula, with no fitting.

``bucket_rule_model("amount + k", [50, 120])`` gives a ``PipelineModel`` whose prediction is the
bucket of ``amount + k``: 0 below 50, 1 from 50 up to 120, 2 from 120 up.  It saves and loads like
any fitted package model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Bucketizer, SQLTransformer
from pyspark.sql import SparkSession


def bucket_rule_model(spark: SparkSession, expression: str, cuts: Sequence[float], input_schema: str) -> PipelineModel:
    """Compute ``expression`` over the features and cut it into ``len(cuts) + 1`` numbered buckets.

    ``input_schema`` is the DDL of the columns the expression reads; it is only used to assemble the
    pipeline on an empty table.
    """
    compute = SQLTransformer(statement=f"SELECT *, CAST({expression} AS DOUBLE) AS __rule_value FROM __THIS__")
    splits = [float("-inf"), *[float(c) for c in cuts], float("inf")]
    bucket = Bucketizer(splits=splits, inputCol="__rule_value", outputCol="prediction")
    return Pipeline(stages=[compute, bucket]).fit(spark.createDataFrame([], input_schema))
