"""Mix sources to target weights by entropy balancing.

Every document gets a rate, the copies it should have on average.  Of all rates that give each source
its target, those nearest to one copy each (by relative entropy, weighted by size) are exponential
tilts exp(dual value of the source).  Newton steps find the dual values, on one row per source and
spread over the cluster.  Rates are then rounded to whole copies, evenly along the documents' sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Newton steps; each doubles the exact digits once near the solution, and shrinks a far one by e.
STEPS = 60
#: Documents of a source that are rounded together, about.
GROUP = 4096
MOST_COPIES = 2


def capped_targets(sizes: DataFrame, weight: Column, share: float, most: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to a table of sources with ``source`` and ``source_size``.

    All targets together are ``share`` of all sizes and proportional to ``weight``, but none is above
    ``most`` times its source's size; what that takes away goes to the others by weight.
    """
    weighed = sizes.withColumns({"__weight": weight.cast("double"), "__most": (most * F.col("source_size")).cast("double")})
    everything = Window.partitionBy()
    # Sources reach their limit in the order of limit per weight, so running sums tell where that ends.
    order = Window.orderBy(F.col("__most") / F.col("__weight"), F.col("source").asc_nulls_last())
    before = lambda column: F.coalesce(F.sum(column).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = share * F.sum("source_size").over(everything) - before("__most")
    level = rest / (F.sum("__weight").over(everything) - before("__weight"))
    fits = F.col("__level") * F.col("__weight") <= F.col("__most")
    found = weighed.withColumn("__level", level).withColumn("__level", F.max(F.when(fits, F.col("__level"))).over(everything))
    target = F.coalesce(F.least(F.col("__most"), F.col("__level") * F.col("__weight")), F.col("__most"))
    return found.withColumn("target", target).drop("__weight", "__most", "__level")


def balancing_rate(size: Column, target: Column) -> Column:
    """Solve size * exp(x) = target for x by Newton's method on the convex dual, and return exp(x)."""
    step = lambda x, _: x + target / (size * F.exp(x)) - 1
    x = F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), F.lit(0.0), step)
    return F.when((size > 0) & (target > 0), F.exp(x)).otherwise(0.0)


def _groups(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Rows with their source's rate and a group number, so that no task gets a whole hot source."""
    rate = F.least(balancing_rate(F.col("source_size"), F.col("target")), F.lit(float(MOST_COPIES)))
    own = sources.select(F.struct("source").alias("__source"), "source_size", "target", rate.alias("__rate"), F.ceil(F.col("n_docs") / GROUP).alias("__n"))
    # Broadcast, as Spark can't tell that there are few sources and would first shuffle all texts for the join.
    rows = sized.withColumn("__source", F.struct("source")).join(F.broadcast(own), "__source")
    # Without this, Spark would keep each source in the one partition that the join put it in.
    return rows.withColumn("__group", F.pmod(F.xxhash64("doc_id"), F.col("__n"))).repartition("__source", "__group")


def source_sizes(sized: DataFrame) -> DataFrame:
    """One row per ``source`` of a table with ``size``: ``source_size`` and ``n_docs``."""
    return sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))


def mix_sources(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Decide how often the mix takes each document.

    ``sized`` has ``doc_id``, ``source`` and ``size``.  ``sources`` has ``source``, ``source_size``,
    ``n_docs`` and ``target``, which is at most twice the size.  Adds ``source_size``, ``target`` and
    ``copies`` (0, 1 or 2).  A null source is a source of its own, and rows of sources that are
    missing from ``sources`` are left out.  Repeated rows are decided one by one.  Reruns agree.

    In a group of documents sorted by size, extra copies are dealt at even distances, so they have the
    right number and the right sizes.  Then the one document is switched that best closes the gap left.
    """
    group = Window.partitionBy("__source", "__group")
    place = F.row_number().over(group.orderBy("size", "doc_id"))
    base = F.floor(F.col("__rate") + 1e-9)
    part = F.greatest(F.col("__rate") - base, F.lit(0.0))
    extra = F.floor(place * part + 0.5) - F.floor((place - 1) * part + 0.5)
    rows = _groups(sized, sources).withColumn("__place", place).withColumn("__extra", extra)
    gap = F.sum((part - F.col("__extra")) * F.col("size")).over(group)
    rows = rows.withColumn("__gap", gap)
    # Switching a document changes the gap by its size, towards 0 if it is not taken and words are missing.
    turned = F.when(F.col("__extra") == 0, F.col("__gap") - F.col("size")).otherwise(F.col("__gap") + F.col("size"))
    rows = rows.withColumn("__best", F.min(F.struct(F.abs(turned), "__place")).over(group))
    better = (F.col("__best.__place") == F.col("__place")) & (F.abs(turned) < F.abs("__gap")) & (part > 0)
    copies = base + F.when(better, 1 - F.col("__extra")).otherwise(F.col("__extra"))
    return rows.withColumn("copies", copies.cast("int")).drop("__source", "__rate", "__n", "__group", "__place", "__extra", "__gap", "__best")
