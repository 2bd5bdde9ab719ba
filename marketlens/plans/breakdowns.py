"""Further breakdowns of the cleaned listings: genres, years, shares and sketches.

All of them group on the cleaned table with partial aggregation.  Ranks
and running totals over whole tables are computed per range partition
plus offsets of earlier partitions, never in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.ranking import exact_mean, ratio, with_global_rank, with_running_total

# Content ratings that get their own column in the year pivot, with column names.
CONTENT_RATING_COLUMNS = [
    ("Everyone 10+", "everyone_10_plus"),
    ("Teen", "teen"),
    ("Mature 17+", "mature_17_plus"),
    ("Adults only 18+", "adults_only_18_plus"),
    ("Unrated", "unrated"),
]


def genres_of(category: str = "category") -> F.Column:
    """Distinct non-empty parts of a category split at semicolons (exact text)."""
    parts = F.split(F.col(category), ";", -1)
    return F.array_distinct(F.filter(parts, lambda g: g != F.lit("")))


def genre_split_counts(apps: DataFrame) -> DataFrame:
    """Listings and installs per single genre; a two-genre listing counts for both."""
    exploded = apps.where(F.col("category").isNotNull()).select(
        F.explode(genres_of()).alias("genre"), "installs"
    )
    return exploded.groupBy("genre").agg(
        F.count(F.lit(1)).alias("app_count"), F.sum("installs").alias("total_installs")
    )


def genre_cooccurrence(apps: DataFrame) -> DataFrame:
    """Pairs of genres listed together in one category value, with rows and installs.

    The pairs of a row are formed from that row's own genres (a handful), so
    the work is linear in the rows; identical category values are first
    aggregated so the pairs are built once per distinct category.
    """
    per_category = (
        apps.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("installs").alias("inst"))
        .withColumn("genres", F.array_sort(genres_of()))
    )
    pairs = per_category.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.col("genres"),
                    lambda a, i: F.transform(
                        F.slice(F.col("genres"), i + 2, F.greatest(F.size("genres") - i - 1, F.lit(0))),
                        lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")),
                    ),
                )
            )
        ).alias("pair"),
        "n",
        "inst",
    )
    return pairs.groupBy(F.col("pair.genre_a").alias("genre_a"), F.col("pair.genre_b").alias("genre_b")).agg(
        F.sum("n").cast("bigint").alias("rows"), F.sum("inst").cast("bigint").alias("total_installs")
    )


def installs_rollup_year_category(apps: DataFrame) -> DataFrame:
    """Listings and installs per (year, category), per year and overall, in one result."""
    rolled = apps.rollup("year", "category").agg(
        F.count(F.lit(1)).alias("app_count"),
        F.sum("installs").alias("total_installs"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("year_category"))
        .when(F.col("_gid") == 1, F.lit("year"))
        .otherwise(F.lit("all"))
    )
    levels = rolled.select(level.alias("level"), "year", "category", "app_count", "total_installs")
    # A rollup of no rows gives no rows; the overall row is there all the same.
    nothing = apps.sparkSession.range(1).select(
        F.lit("all").alias("level"),
        *[F.lit(None).cast(apps.schema[c].dataType).alias(c) for c in ("year", "category")],
        F.lit(0).cast("bigint").alias("app_count"),
        F.lit(None).cast(levels.schema["total_installs"].dataType).alias("total_installs"),
    )
    return (
        levels.unionByName(nothing)
        .groupBy("level", "year", "category")
        .agg(F.sum("app_count").alias("app_count"), F.sum("total_installs").alias("total_installs"))
    )


def content_rating_by_year_pivot(apps: DataFrame) -> DataFrame:
    """One row per year, one count column per merged content rating (0 when absent)."""
    known = [value for value, _ in CONTENT_RATING_COLUMNS]
    counts = [
        F.count_if(F.col("content_rating") == F.lit(value)).alias(name)
        for value, name in CONTENT_RATING_COLUMNS
    ]
    other = F.count_if(
        F.col("content_rating").isNull() | ~F.col("content_rating").isin(known)
    ).alias("other")
    return apps.groupBy("year").agg(*counts, other).orderBy("year")


def category_dashboard(apps: DataFrame) -> DataFrame:
    """Per category: listings, installs, reviews, size statistics and the leading app.

    One scan: rows are first reduced per (category, app) with partial
    aggregation, and both the category statistics and the leading app are
    computed from that reduced table.
    """
    per_app = apps.groupBy("category", "app").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("installs").alias("_installs"),
        F.sum("reviews").alias("_reviews"),
        F.sum("size_kb").alias("_size_sum"),
        F.count("size_kb").alias("_size_n"),
        F.min("size_kb").alias("_size_min"),
        F.max("size_kb").alias("_size_max"),
    )
    leader = F.min(
        F.struct(
            (-F.col("_installs")).alias("neg_total"),
            F.col("app").isNull().alias("app_is_null"),
            F.col("app").alias("app"),
            F.col("_installs").alias("total"),
        )
    )
    stats = per_app.groupBy("category").agg(
        F.sum("_n").alias("app_count"),
        F.sum("_installs").alias("total_installs"),
        F.sum("_reviews").alias("total_reviews"),
        ratio(F.sum("_size_sum"), F.sum("_size_n")).alias("avg_size_kb"),
        F.min("_size_min").alias("min_size_kb"),
        F.max("_size_max").alias("max_size_kb"),
        leader.alias("_lead"),
    )
    return stats.select(
        "category",
        F.col("app_count").cast("bigint").alias("app_count"),
        "total_installs",
        "total_reviews",
        "avg_size_kb",
        "min_size_kb",
        "max_size_kb",
        F.col("_lead.app").alias("top_app"),
        F.col("_lead.total").alias("top_app_installs"),
    )


def app_summary(apps: DataFrame) -> DataFrame:
    """Per app name: listings, installs, reviews, largest size, categories and years."""
    return apps.groupBy("app").agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum("installs").alias("total_installs"),
        F.sum("reviews").alias("total_reviews"),
        F.max("size_kb").alias("max_size_kb"),
        F.count_distinct("category").alias("categories"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def installs_share_per_category(apps: DataFrame) -> DataFrame:
    """Per category: summed installs, share of all installs and rank (ties share).

    The grand total is a scalar subquery over the per-category totals; the
    rank is computed per range partition plus the counts of earlier
    partitions, so no single task sorts all categories.
    """
    totals = apps.groupBy("category").agg(F.sum("installs").alias("total_installs"))
    grand = totals.select(F.sum("total_installs")).scalar()
    shares = totals.withColumn("install_share", ratio(F.col("total_installs"), grand))
    return with_global_rank(shares, "total_installs", "install_rank").select(
        "category", "total_installs", "install_share", "install_rank"
    )


def cumulative_apps_by_year(apps: DataFrame) -> DataFrame:
    """Listings per year with a running total from the oldest year."""
    counts = apps.groupBy("year").agg(F.count(F.lit(1)).alias("app_count"))
    running = with_running_total(counts, "year", "app_count", "cumulative_count")
    return running.select("year", "app_count", "cumulative_count").orderBy("year")


def category_installs_year_over_year(apps: DataFrame) -> DataFrame:
    """Installs per (category, year) next to the same category's total a year earlier."""
    totals = apps.groupBy("category", "year").agg(F.sum("installs").alias("total_installs"))
    previous = totals.select(
        F.col("category").alias("_pc"),
        (F.col("year").cast("bigint") + 1).alias("_py"),
        F.col("total_installs").alias("prev_year_installs"),
    )
    joined = totals.join(
        previous,
        totals["category"].eqNullSafe(previous["_pc"]) & (totals["year"] == previous["_py"]),
        "left",
    )
    return joined.select(
        "category",
        "year",
        "total_installs",
        "prev_year_installs",
        (F.col("total_installs") - F.col("prev_year_installs")).alias("change"),
    )


def avg_rating_per_category(apps: DataFrame) -> DataFrame:
    """Rating count, mean, lowest and highest per category over rated listings."""
    rated = apps.where(F.col("rating").isNotNull() & ~F.isnan("rating"))
    return rated.groupBy("category").agg(
        F.count(F.lit(1)).alias("rated_count"),
        F.avg("rating").alias("avg_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def paid_price_stats_per_category(apps: DataFrame) -> DataFrame:
    """Price statistics of paid listings per category, population deviation."""
    paid = apps.where(F.col("type") == F.lit("Paid"))
    return paid.groupBy("category").agg(
        F.count(F.lit(1)).alias("app_count"),
        F.sum("price").alias("total_price"),
        exact_mean("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.stddev_pop(F.col("price").cast("double")).alias("stddev_price"),
    )


def approx_distinct_apps_per_category(apps: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Listings and an estimate of distinct app names per category (HyperLogLog++).

    The sketch is merged across tasks, so a category of any size costs a
    fixed amount of memory; ``relative_sd`` 0.01 keeps the estimate well
    inside 5% of the true count.
    """
    return apps.groupBy("category").agg(
        F.count(F.lit(1)).alias("app_count"),
        F.approx_count_distinct("app", rsd=relative_sd).cast("double").alias("distinct_apps"),
    )


def approx_size_quantiles_per_category(apps: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile size per category from a mergeable quantile sketch.

    ``accuracy`` 10,000 bounds the rank error by 1/10,000 of the rows.
    """
    q = F.percentile_approx(F.col("size_kb").cast("double"), [0.5, 0.9], accuracy)
    return apps.groupBy("category").agg(F.count(F.lit(1)).alias("row_count"), q.alias("_q")).select(
        "category",
        "row_count",
        F.col("_q")[0].alias("p50_size_kb"),
        F.col("_q")[1].alias("p90_size_kb"),
    )


def latest_listing_per_app(strict_apps: DataFrame) -> DataFrame:
    """Each app's most recently updated listing(s), without repeated rows.

    The latest date per app is a partial aggregate; rows are then semi-joined
    on (app, date), so a hot app is spread over its dates in the join.
    """
    latest = strict_apps.groupBy("app").agg(F.max("updated_on").alias("updated_on"))
    return strict_apps.join(latest, ["app", "updated_on"], "left_semi").distinct().select(
        *strict_apps.columns
    )


def category_rating_drift(apps: DataFrame) -> DataFrame:
    """Mean rating per (category, update year) next to the category's mean a year earlier.

    Over rated listings (not NULL or NaN); ``change`` is NULL when the
    category has no rated listing in the previous calendar year.
    """
    rated = apps.where(F.col("rating").isNotNull() & ~F.isnan("rating"))
    means = rated.groupBy("category", "year").agg(
        F.count(F.lit(1)).alias("rated_count"), F.avg("rating").alias("avg_rating")
    )
    previous = means.select(
        F.col("category").alias("_pc"),
        (F.col("year").cast("bigint") + 1).alias("_py"),
        F.col("avg_rating").alias("prev_avg_rating"),
    )
    joined = means.join(
        previous,
        means["category"].eqNullSafe(previous["_pc"]) & (means["year"] == previous["_py"]),
        "left",
    )
    return joined.select(
        "category",
        "year",
        "rated_count",
        "avg_rating",
        "prev_avg_rating",
        (F.col("avg_rating") - F.col("prev_avg_rating")).alias("change"),
    )
