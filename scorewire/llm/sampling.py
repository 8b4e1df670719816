"""Bounded samples of labelled texts for models that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(doc_id: str | Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> list[tuple[str, object]]:
    """Up to ``per_label`` whole texts for each value of ``label``, chosen by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``label``.  The ranking never moves texts, and Spark keeps only the
    best rows of each task before it shuffles them, so a frequent label does no harm.
    """
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = labels.select("doc_id", F.col(label).alias("label")).dropna()
    chosen = known.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_label)
    picked = {row.doc_id: row.label for row in chosen.collect()}
    if not picked:
        return []
    ids = docs.sparkSession.createDataFrame([(key,) for key in picked], "doc_id long")
    texts = docs.select("doc_id", "text").dropna().join(F.broadcast(ids), "doc_id", "left_semi")
    return [(row.text, picked[row.doc_id]) for row in sorted(texts.collect(), key=lambda row: (row.doc_id, row.text))]
