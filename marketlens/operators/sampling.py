"""Exact stratified sampling without sorting a whole stratum in one task.

Every row gets a random key, hashed from the seed, its values and the number
of its copy, so the sample does not depend on how the rows are stored.  A stratum of ``n`` rows keeps the
``k`` rows with the smallest keys, which is a uniform sample without
replacement.  Finding the ``k``-th smallest key exactly would need a sort of
the stratum; instead the keys are bucketed into ``2^20`` ranges and counted
per (stratum, bucket) with partial aggregation.  A running sum over the
buckets of each stratum (at most ``2^20`` rows, whatever the data size)
finds the bucket holding the ``k``-th key: rows in lower buckets are taken,
and only the rows of that one boundary bucket are ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1 << 20
# Equal rows spelled out at once.
RUN = 1 << 16


def _numbered_copies(df: DataFrame) -> DataFrame:
    """The rows of ``df`` with ``_copy``, which numbers equal rows from 0.

    Equal rows are counted and then spelled out again in runs, so that no task
    gathers them.
    """
    runs = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    runs = runs.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_n") - 1, F.lit(RUN).cast("bigint"))))
    last = F.least(F.col("_n"), F.col("_from") + RUN) - 1
    return runs.select(*df.columns, F.explode(F.sequence("_from", last)).alias("_copy"))


def stratified_sample(
    df: DataFrame,
    stratum: str,
    fraction: float = 0.1,
    seed: int = 42,
    minimum: int = 1,
) -> DataFrame:
    """Exactly ``max(minimum, round_half_up(fraction * n))`` rows of every stratum.

    The stratum column may hold NULL (its own stratum).  The same seed and
    the same rows give the same sample.
    """
    keyed = _numbered_copies(df).withColumn("_u", F.xxhash64(F.lit(seed), "_copy", *df.columns))
    keyed = keyed.withColumn("_b", F.pmod("_u", F.lit(BUCKETS)).cast("int"))
    histogram = keyed.groupBy(stratum, "_b").agg(F.count(F.lit(1)).alias("_m"))
    sizes = histogram.groupBy(stratum).agg(F.sum("_m").alias("_n"))
    target = F.greatest(F.lit(minimum), F.round(F.lit(fraction) * F.col("_n"), 0).cast("bigint"))
    sizes = sizes.withColumn("_k", F.least(target, F.col("_n")))
    running = Window.partitionBy(stratum).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = histogram.withColumn("_cum", F.sum("_m").over(running))
    joined = cumulative.join(
        sizes.withColumnRenamed(stratum, "_s"), cumulative[stratum].eqNullSafe(F.col("_s")), "inner"
    )
    boundary = (
        joined.where(F.col("_cum") >= F.col("_k"))
        .groupBy(stratum)
        .agg(F.min(F.struct("_b", "_cum", "_m", "_k")).alias("_t"))
        .select(
            F.col(stratum).alias("_s"),
            F.col("_t._b").alias("_cut"),
            (F.col("_t._k") - (F.col("_t._cum") - F.col("_t._m"))).alias("_need"),
        )
    )
    placed = keyed.join(boundary, keyed[stratum].eqNullSafe(boundary["_s"]), "inner")
    below = placed.where(F.col("_b") < F.col("_cut"))
    edge = placed.where(F.col("_b") == F.col("_cut"))
    ranked = edge.withColumn(
        "_r", F.row_number().over(Window.partitionBy(stratum).orderBy("_u", "_copy", *df.columns))
    ).where(F.col("_r") <= F.col("_need"))
    return below.select(*df.columns).unionByName(ranked.select(*df.columns))
