"""Operators on rows placed along a line, such as offsets or times, within groups of any size.

Each group is cut into blocks of places.  Rows are sorted inside a block only, and one row per block carries
what the others need to know, so neither a hot group nor a long one has to fit a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000
# Places per block when following events in time: one hour, in half microseconds.
TIME_BLOCK = 3600 * MICROS * 2


def _in_blocks(rows: DataFrame, group: Sequence[str], block: int) -> DataFrame:
    return rows.withColumn("__block", F.expr(f"floor(at / {block})")).repartition(*group, "__block")


def next_value(rows: DataFrame, group: Sequence[str], block: int) -> DataFrame:
    """Add ``next``: the ``value`` of the nearest row of the group at the same place or later that has one.

    ``at`` (a whole number) is a row's place.  Null if no such row follows.  Group columns must not be null.
    """
    placed = _in_blocks(rows, group, block)
    onward = Window.partitionBy(*group, "__block").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    later = Window.partitionBy(*group).orderBy(F.desc("__block")).rowsBetween(Window.unboundedPreceding, -1)
    firsts = placed.groupBy(*group, "__block").agg(F.min_by("value", F.when(F.col("value").isNotNull(), F.col("at"))).alias("first"))
    carried = firsts.select(*group, "__block", F.last("first", ignorenulls=True).over(later).alias("__carried"))
    inside = placed.withColumn("next", F.last("value", ignorenulls=True).over(onward))
    joined = inside.join(carried, [*group, "__block"])
    return joined.select(*rows.columns, F.coalesce("next", "__carried").alias("next"))


def running_total(rows: DataFrame, group: Sequence[str], block: int) -> DataFrame:
    """Add ``total``: the sum of ``amount`` over the group's rows at the same place or earlier, nulls as 0."""
    placed = _in_blocks(rows, group, block)
    so_far = Window.partitionBy(*group, "__block").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*group).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy(*group, "__block").agg(F.sum("amount").alias("sum"))
    carried = sums.select(*group, "__block", F.sum("sum").over(earlier).alias("__carried"))
    joined = placed.withColumn("total", F.sum("amount").over(so_far)).join(carried, [*group, "__block"])
    zero = F.lit(0)
    return joined.select(*rows.columns, (F.coalesce("total", zero) + F.coalesce("__carried", zero)).alias("total"))


def count_followers(starts: DataFrame, events: DataFrame, key: str, row_id: Sequence[str], within_s: int) -> DataFrame:
    """Count the ``events`` with the same ``key`` from each start's ``timestamp`` to ``within_s`` seconds later.

    Both ends are included, and an event counts for every start it follows.  ``row_id`` names the columns that
    tell starts apart.  Adds ``followers`` and ``first_follower_at``, null without one.  Starts are not paired
    with events: a count is the difference of two running totals, so a busy key costs no more than its rows.
    Rows without a key or timestamp follow nothing and are left out.
    """
    # Places are doubled, so that a window opens just before the events of its microsecond and closes just after them.
    micros = F.unix_micros("timestamp")
    own = F.struct(*starts.columns).alias("start")
    usable = F.col(key).isNotNull() & F.col("timestamp").isNotNull()
    ends = F.array(micros * 2 - 1, (micros + within_s * MICROS) * 2 + 1)
    marks = starts.where(usable).select(F.col(key).alias("key"), own, F.posexplode(ends).alias("end", "at"))
    happened = events.where(usable).select(
        F.col(key).alias("key"), (micros * 2).alias("at"), F.lit(1).alias("amount"), F.col("timestamp").alias("value")
    )
    placed = running_total(marks.unionByName(happened, allowMissingColumns=True), ["key"], TIME_BLOCK)
    marked = next_value(placed, ["key"], TIME_BLOCK).where("start is not null")
    opening = F.col("end") == 0
    found = marked.groupBy(*(F.col("start")[name].alias(name) for name in row_id)).agg(
        F.any_value("start").alias("start"), (F.max("total") - F.min("total")).alias("followers"), F.max(F.when(opening, F.col("next"))).alias("next")
    )
    in_time = F.when(F.col("followers") > 0, F.col("next")).alias("first_follower_at")
    return found.select("start.*", "followers", in_time)


def exact_quantiles(counts: DataFrame, group: Sequence[str], percents: Sequence[int]) -> DataFrame:
    """The ``value`` at rank ceil(percent * n / 100) of each group, as ``p<percent>``, for each percent.

    ``counts`` has ``value`` (a number, not null) and ``n``, how often the group has it.  Ranks are found among whole
    numbers first, and then only among the values that share the right one, so no task sorts a whole group.
    """
    counts = counts.withColumn("whole", F.floor("value"))
    wholes = counts.groupBy(*group, "whole").agg(F.sum("n").alias("n"))
    before = Window.partitionBy(*group).orderBy("whole").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(*group)
    ranked = wholes.select(*group, "whole", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(every).alias("all"))
    ranks = F.explode(F.array(*(F.struct(F.lit(p).alias("percent"), F.expr(f"(`all` * {p} + 99) div 100 - before").alias("rank")) for p in percents)))
    wanted = ranked.select(*group, "whole", "n", ranks.alias("r")).where("r.rank between 1 and n").select(*group, "whole", "r.*")
    up_to = Window.partitionBy(*group, "percent").orderBy("value").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    reached = counts.join(wanted, [*group, "whole"]).withColumn("reached", F.sum("n").over(up_to)).where("reached >= rank")
    return reached.groupBy(*group).agg(*(F.min(F.when(F.col("percent") == p, F.col("value"))).alias(f"p{p}") for p in percents))
