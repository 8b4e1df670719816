"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewire.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node in ``links``, which has ``a`` and ``b``.

    Each round takes the smallest component among the neighbours and then that component's own one, so
    long chains shrink quickly.  Rounds are saved in the checkpoint folder.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ways = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    found = ways.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")).checkpoint()
    while True:
        near = ways.join(found.select(F.col("node").alias("b"), "component"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        own = found.join(near, "node").select("node", F.col("component").alias("was"), F.least("component", "near").alias("component"))
        above = found.select(F.col("node").alias("component"), F.col("component").alias("above"))
        moved = own.join(above, "component", "left").select("node", "was", F.least("component", "above").alias("component")).checkpoint()
        found = moved.select("node", "component")
        if moved.where("was != component").isEmpty():
            return found
