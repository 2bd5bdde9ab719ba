"""Where a running total inside a group reaches a share of the group's whole.

Quartiles and "how few items hold 80 percent" both ask for the value at which
a running total, in order of the values, passes a share.  A plain window would
sort a group in one task.  Here values first fall into ranges, of which a group
has a few thousand at most; the running total over these tells the one range
that holds the answer, and only its values are sorted.  Everything is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Leading bits of a value that tell its range.
RANGE_BITS = 10


def value_range(value: Column) -> Column:
    """The least value with the same length and leading bits; ranges keep the order of non-negative values."""
    spare = F.greatest(F.length(F.bin(value)) - F.lit(RANGE_BITS), F.lit(0))
    return value - F.pmod(value, F.call_function("shiftleft", F.lit(1).cast("bigint"), spare))


def reach_shares(counts: DataFrame, percents: Sequence[int], weight: Column, descending: bool = False) -> DataFrame:
    """Per group and percentage, the first value at which the running total of ``weight`` reaches it.

    ``counts`` has columns ``group``, ``value`` (non-negative) and ``n``, the
    number of items with that value.  ``weight`` is what all of them add to the
    total; groups with a total of 0 are left out.  Returns ``(group, percent,
    value, items_before, weight_before, weight_all)``, the totals being
    those of the values before.
    """
    wide = "decimal(38,0)"
    rows = counts.withColumns({"range": value_range(F.col("value")), "weight": weight.cast(wide)})
    order = (lambda c: F.desc(c)) if descending else (lambda c: F.asc(c))
    up_to = lambda keys, by: Window.partitionBy(*keys).orderBy(order(by)).rowsBetween(Window.unboundedPreceding, 0)

    ranges = rows.groupBy("group", "range").agg(F.sum("weight").cast(wide).alias("weight"), F.sum("n").alias("n"))
    running = up_to(["group"], "range")
    ranges = ranges.select(
        "group",
        "range",
        "weight",
        "n",
        F.sum("weight").over(running).cast(wide).alias("reached"),
        F.sum("n").over(running).alias("items"),
        F.sum("weight").over(Window.partitionBy("group")).cast(wide).alias("weight_all"),
    ).withColumn("percent", F.explode(F.array(*map(F.lit, percents))))
    goal = F.col("percent") * F.col("weight_all")
    chosen = ranges.where((100 * F.col("reached") >= goal) & (100 * (F.col("reached") - F.col("weight")) < goal)).select(
        F.col("group").alias("chosen_group"),
        F.col("range").alias("chosen_range"),
        "percent",
        "weight_all",
        (F.col("reached") - F.col("weight")).alias("weight_below"),
        (F.col("items") - F.col("n")).alias("items_below"),
    )
    near = rows.join(chosen, F.col("group").eqNullSafe(F.col("chosen_group")) & (F.col("range") == F.col("chosen_range")))
    inside = up_to(["group", "percent"], "value")
    near = near.withColumns(
        {
            "reached": F.col("weight_below") + F.sum("weight").over(inside),
            "items": F.col("items_below") + F.sum("n").over(inside),
        }
    )
    before = F.col("reached") - F.col("weight")
    return near.where((100 * F.col("reached") >= goal) & (100 * before < goal)).select(
        "group", "percent", "value", (F.col("items") - F.col("n")).alias("items_before"), before.alias("weight_before"), "weight_all"
    )
