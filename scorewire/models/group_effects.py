"""Least squares with one constant per group, for any number of groups.

``label = effect(group) + slope_1 * feature_1 + ...``.  The slopes follow from covariances within the groups,
added up, and each group's effect from its means.  So fitting is one aggregation by group, and no column or
matrix row per group is needed.  The effects are a table, saved with the model and joined when it predicts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewire.functions.columns import q

_GROUP, _EFFECT = "__effect_group", "__effect"


class GroupEffectsModel(Transformer, MLReadable, MLWritable):
    """Adds ``prediction``; a group that was never seen gets the mean effect of all training rows."""

    def __init__(self, group: str = "", slopes: dict[str, float] | None = None, mean_effect: float = 0.0, effects: DataFrame | None = None):
        super().__init__()
        self.group, self.slopes, self.mean_effect, self.effects = group, slopes or {}, mean_effect, effects

    def _transform(self, dataset: DataFrame) -> DataFrame:
        joined = dataset.join(self.effects, q(self.group) == F.col(_GROUP), "left")
        total = F.coalesce(F.col(_EFFECT), F.lit(self.mean_effect))
        for name, slope in self.slopes.items():
            total += F.lit(slope) * q(name)
        return joined.withColumn("prediction", total).drop(_GROUP, _EFFECT)

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class _Writer(MLWriter):
    def __init__(self, model: GroupEffectsModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        own = {"group": self.model.group, "slopes": self.model.slopes, "mean_effect": self.model.mean_effect}
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, extraMetadata={"effects_model": own})
        self.model.effects.write.parquet(f"{path}/effects")


class _Reader(MLReader):
    def load(self, path: str) -> GroupEffectsModel:
        own = DefaultParamsReader.loadMetadata(path, self.sparkSession)["effects_model"]
        return GroupEffectsModel(own["group"], own["slopes"], own["mean_effect"], self.sparkSession.read.parquet(f"{path}/effects"))


def fit_group_effects(rows: DataFrame, group: str, features: Sequence[str], label: str, path: str) -> PipelineModel:
    """Fit on all ``rows``, which hold no nulls; statistics of the groups are saved in ``path``, a new folder.

    If the features don't determine the slopes, such as with one row per group, the smallest slopes are taken.
    """
    spark: SparkSession = rows.sparkSession
    names = [*features, label]
    pairs = [(a, b) for a in range(len(features)) for b in range(a, len(names))]
    columns = [q(name).cast("double") for name in names]
    rows.groupBy(q(group).alias(_GROUP)).agg(
        F.count("*").alias("n"),
        *(F.avg(column).alias(f"mean_{at}") for at, column in enumerate(columns)),
        *((F.covar_pop(columns[a], columns[b]) * F.count("*")).alias(f"within_{a}_{b}") for a, b in pairs),
    ).write.parquet(path)
    groups = spark.read.parquet(path)
    sums = groups.agg(*(F.sum(f"within_{a}_{b}").alias(f"{a}_{b}") for a, b in pairs)).first()
    value = lambda a, b: sums[f"{min(a, b)}_{max(a, b)}"] or 0.0
    inner = np.array([[value(a, b) for b in range(len(features))] for a in range(len(features))])
    slopes = np.linalg.lstsq(inner, np.array([value(a, len(features)) for a in range(len(features))]), rcond=None)[0]
    effect = F.col(f"mean_{len(features)}")
    for at, slope in enumerate(slopes):
        effect -= F.lit(float(slope)) * F.col(f"mean_{at}")
    effects = groups.select(_GROUP, effect.alias(_EFFECT), "n")
    mean = effects.agg(F.sum(F.col(_EFFECT) * F.col("n")) / F.sum("n")).first()[0]
    model = GroupEffectsModel(group, dict(zip(features, map(float, slopes))), float(mean or 0.0), effects.drop("n"))
    return PipelineModel([model])
