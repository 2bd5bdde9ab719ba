"""Column-agnostic building blocks for ranked and per-group reports.

* ``top_k``: order by a measure with a deterministic tie-break, then limit.
  Spark plans ``orderBy().limit()`` as ``TakeOrderedAndProject``: every task
  keeps only its own top rows, so no full sort happens.
* ``group_leaders``: the item(s) with the largest total inside each group.
  Totals are computed with partial (map-side) aggregation, so a hot group is
  pre-aggregated before any shuffle.  All-ties leaders are ``dense_rank() == 1``,
  which Spark plans with a partial group limit before the shuffle by group;
  single leaders are an aggregate ``min`` over a struct, so they need no
  window at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


def top_k(df: DataFrame, order: Sequence[Column], limit: int | None) -> DataFrame:
    """Sort by ``order`` and keep the first ``limit`` rows (all rows when None)."""
    ordered = df.orderBy(*order)
    return ordered if limit is None else ordered.limit(limit)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def exact_mean(c: Column | str) -> Column:
    """Mean as a double from the exact (decimal or integer) sum and the count."""
    c = F.col(c) if isinstance(c, str) else c
    return ratio(F.sum(c), F.count(c))


def group_totals(df: DataFrame, group: str, item: str, measure: str, total: str) -> DataFrame:
    """Sum ``measure`` per (group, item); NULL group and NULL item are their own keys."""
    return df.groupBy(group, item).agg(F.sum(measure).alias(total))


def leaders_with_ties(totals: DataFrame, group: str, item: str, total: str) -> DataFrame:
    """Rows of ``totals`` whose total equals the largest total of their group.

    Written as ``dense_rank() == 1`` so Spark plans a group limit: each task
    keeps only its rank-1 rows per group before the shuffle by group, so a
    group with many items never moves more than its leaders.
    """
    window = Window.partitionBy(group).orderBy(F.desc(total))
    ranked = totals.withColumn("_rank", F.dense_rank().over(window))
    return ranked.where(F.col("_rank") == 1).select(group, item, total)


def single_leaders(totals: DataFrame, group: str, item: str, total: str) -> DataFrame:
    """One row per group: the largest total, ties to the smallest item, NULL item last."""
    pick = F.min(
        F.struct(
            (-F.col(total)).alias("neg_total"),
            F.col(item).isNull().alias("item_is_null"),
            F.col(item).alias("item"),
            F.col(total).alias("total"),
        )
    ).alias("_pick")
    return totals.groupBy(group).agg(pick).select(
        F.col(group), F.col("_pick.item").alias(item), F.col("_pick.total").alias(total)
    )


def group_leaders(
    df: DataFrame,
    group: str,
    item: str,
    measure: str,
    total: str = "total",
    ties: bool = True,
) -> DataFrame:
    """Per group, the item(s) with the largest summed measure.

    With ``ties`` every tied item is kept (dense rank 1); otherwise one item
    per group, the smallest by code point order among the tied ones.
    """
    totals = group_totals(df, group, item, measure, total)
    if ties:
        return leaders_with_ties(totals, group, item, total)
    return single_leaders(totals, group, item, total)


def ranked_totals(
    df: DataFrame,
    key: str,
    measure: Column,
    name: str,
    limit: int | None,
    nulls_last_measure: bool = True,
) -> DataFrame:
    """One row per ``key`` with the aggregate ``measure`` as ``name``, largest first.

    Ties are broken by the key (ascending, NULL last), so a limit always cuts
    at the same rows.
    """
    totals = df.groupBy(key).agg(measure.alias(name))
    first = F.desc_nulls_last(name) if nulls_last_measure else F.desc(name)
    return top_k(totals, [first, F.asc_nulls_last(key)], limit)


def summary_stats(df: DataFrame, value: str, stats: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Named statistics of ``value`` overall or per ``by`` group, in one pass.

    ``stats`` names any of: count, sum, avg, min, max, stddev_pop,
    stddev_samp.  Means are exact sums divided by counts, as doubles.
    """
    exprs = {
        "count": F.count(F.lit(1)),
        "sum": F.sum(value),
        "avg": exact_mean(value),
        "min": F.min(value),
        "max": F.max(value),
        "stddev_pop": F.stddev_pop(F.col(value).cast("double")),
        "stddev_samp": F.stddev_samp(F.col(value).cast("double")),
    }
    aggs = [exprs[s].alias(f"{s}_{value}") for s in stats]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def _range_tagged(df: DataFrame, value: str, descending: bool) -> DataFrame:
    """Number rows by value range in ``_part``: later parts hold later values, equal values share a part.

    The bounds are computed once, so every use of the result sees the same
    parts.  ``value`` is numeric; NULLs come last in descending order and
    first in ascending order.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / parts for k in range(1, parts)]
    found = df.agg(F.percentile_approx(F.col(value), shares, 10 * parts)).first()[0] if shares else None
    kind = df.schema[value].dataType
    bounds = F.array(*[F.lit(x).cast(kind) for x in sorted(set(found or ()))]).cast(ArrayType(kind))
    if descending:
        part = F.when(F.col(value).isNull(), parts).otherwise(F.size(F.filter(bounds, lambda x: x > F.col(value))))
    else:
        part = F.when(F.col(value).isNull(), -1).otherwise(F.size(F.filter(bounds, lambda x: x < F.col(value))))
    return df.withColumn("_part", part)


def _partition_offsets(tagged: DataFrame, value: Column) -> DataFrame:
    """Per partition, the total of ``value`` over all earlier partitions (one row per partition)."""
    totals = tagged.groupBy("_part").agg(F.sum(value).alias("_part_total"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("_part", F.coalesce(F.sum("_part_total").over(earlier), F.lit(0)).alias("_offset"))


def with_global_rank(df: DataFrame, value: str, name: str = "rank") -> DataFrame:
    """Rank rows by ``value`` descending (ties share a rank) without a single-task window.

    Rows are split into ranges of the value, so equal values share a
    part; each part ranks its own rows and adds the number of rows
    in earlier parts, read from a table with one row per part.
    """
    tagged = _range_tagged(df, value, descending=True)
    offsets = _partition_offsets(tagged, F.lit(1))
    local = F.rank().over(Window.partitionBy("_part").orderBy(F.desc(value)))
    ranked = tagged.withColumn("_local", local).join(F.broadcast(offsets), "_part")
    return ranked.withColumn(name, (F.col("_local") + F.col("_offset")).cast("int")).drop(
        "_part", "_local", "_offset"
    )


def with_running_total(df: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """Running sum of ``value`` in ascending ``order`` (unique keys) without a single-task window."""
    tagged = _range_tagged(df, order, descending=False)
    offsets = _partition_offsets(tagged, F.col(value))
    local = F.sum(value).over(
        Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = tagged.withColumn("_local", local).join(F.broadcast(offsets), "_part")
    return running.withColumn(name, (F.col("_local") + F.col("_offset")).cast("bigint")).drop(
        "_part", "_local", "_offset"
    )
