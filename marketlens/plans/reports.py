"""The listing reports, each a lazy DataFrame over a cleaned listing table.

Default limits are those of the standard report set; ``limit=None`` returns
the full result.  Every limited report breaks ties on its key, so the rows at
the cut are always the same.  ``apps`` is the output of ``clean_listings``
(or ``clean_listings_strict`` for the reports that say so).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.ranking import exact_mean, group_leaders, top_k


def most_installed_apps(apps: DataFrame, limit: int | None = 10) -> DataFrame:
    """App names with the most installs summed over all their listings."""
    totals = apps.groupBy("app").agg(F.sum("installs").alias("total_installs"))
    return top_k(totals, [F.desc("total_installs"), F.asc_nulls_last("app")], limit)


def apps_per_category(apps: DataFrame, limit: int | None = 20) -> DataFrame:
    """Categories (raw genres text) with the most listings."""
    counts = apps.groupBy("category").agg(F.count(F.lit(1)).alias("app_count"))
    return top_k(counts, [F.desc("app_count"), F.asc_nulls_last("category")], limit)


def installs_per_category(apps: DataFrame, limit: int | None = 20) -> DataFrame:
    """Categories with the most installs summed over their listings."""
    totals = apps.groupBy("category").agg(F.sum("installs").alias("total_installs"))
    return top_k(totals, [F.desc("total_installs"), F.asc_nulls_last("category")], limit)


def apps_per_content_rating(apps: DataFrame, limit: int | None = 20) -> DataFrame:
    """Listings per merged content rating."""
    counts = apps.groupBy("content_rating").agg(F.count(F.lit(1)).alias("app_count"))
    return top_k(counts, [F.desc("app_count"), F.asc_nulls_last("content_rating")], limit)


def largest_apps(apps: DataFrame, limit: int | None = 20) -> DataFrame:
    """App names with the largest download size in any of their listings."""
    sizes = apps.groupBy("app").agg(F.max("size_kb").alias("max_size_kb"))
    return top_k(sizes, [F.desc_nulls_last("max_size_kb"), F.asc_nulls_last("app")], limit)


def free_vs_paid(apps: DataFrame, by: str = "type", limit: int | None = 20) -> DataFrame:
    """Listings per pricing type text (or per ``is_free`` flag on strict listings)."""
    counts = apps.groupBy(by).agg(F.count(F.lit(1)).alias("app_count"))
    return top_k(counts, [F.desc("app_count"), F.asc_nulls_last(by)], limit)


def free_vs_paid_strict(strict_apps: DataFrame) -> DataFrame:
    """Strictly cleaned listings that are free and that are paid."""
    return strict_apps.groupBy("is_free").agg(F.count(F.lit(1)).alias("app_count")).orderBy("is_free")


def most_reviewed_apps(apps: DataFrame, limit: int | None = 10) -> DataFrame:
    """App names with the most reviews summed over all their listings."""
    totals = apps.groupBy("app").agg(F.sum("reviews").alias("total_reviews"))
    return top_k(totals, [F.desc_nulls_last("total_reviews"), F.asc_nulls_last("app")], limit)


def size_stats_per_category(apps: DataFrame, limit: int | None = 10) -> DataFrame:
    """Average, smallest and largest size per category, largest average first."""
    stats = apps.groupBy("category").agg(
        exact_mean("size_kb").alias("avg_size_kb"),
        F.min("size_kb").alias("min_size_kb"),
        F.max("size_kb").alias("max_size_kb"),
    )
    return top_k(stats, [F.desc_nulls_last("avg_size_kb"), F.asc_nulls_last("category")], limit)


def apps_per_year(apps: DataFrame, ascending: bool = False) -> DataFrame:
    """Listings per year of last update, newest first (oldest first if ascending)."""
    counts = apps.groupBy("year").agg(F.count(F.lit(1)).alias("app_count"))
    return counts.orderBy(F.asc("year") if ascending else F.desc("year"))


def apps_per_year_strict(strict_apps: DataFrame) -> DataFrame:
    """Strictly cleaned listings per year of the parsed update date, oldest first."""
    return apps_per_year(strict_apps, ascending=True)


def top_apps_per_category(apps: DataFrame) -> DataFrame:
    """In each category, every app with the most summed installs (ties kept)."""
    return group_leaders(apps, "category", "app", "installs", "total_installs", ties=True)


def category_winners(apps: DataFrame, limit: int | None = 20) -> DataFrame:
    """One winning app per category, then the categories whose winners lead."""
    winners = group_leaders(apps, "category", "app", "installs", "total_installs", ties=False)
    return top_k(winners, [F.desc("total_installs"), F.asc_nulls_last("category")], limit)


def top_categories_per_year(apps: DataFrame) -> DataFrame:
    """In each year, every category with the most summed installs, oldest year first."""
    leaders = group_leaders(apps, "year", "category", "installs", "total_installs", ties=True)
    return leaders.orderBy(F.asc("year"), F.asc_nulls_last("category"))


def year_winners(apps: DataFrame) -> DataFrame:
    """One winning category per year, years ordered by the winner's installs."""
    winners = group_leaders(apps, "year", "category", "installs", "total_installs", ties=False)
    return winners.orderBy(F.desc("total_installs"), F.asc("year"))


def _price_stats() -> list:
    return [
        exact_mean("price").alias("avg_price"),
        F.sum("price").alias("total_price"),
        F.count(F.lit(1)).alias("app_count"),
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
    ]


def paid_price_stats(apps: DataFrame) -> DataFrame:
    """One row of price statistics over paid listings, population deviation."""
    paid = apps.where(F.col("type") == F.lit("Paid"))
    return paid.agg(
        *_price_stats(),
        exact_mean("price").alias("mean_price"),
        F.stddev_pop(F.col("price").cast("double")).alias("stddev_price"),
    )


def paid_price_sample_stats(apps: DataFrame) -> DataFrame:
    """Price statistics of paid listings grouped by type, sample deviation."""
    paid = apps.where(F.col("type") == F.lit("Paid"))
    return paid.groupBy("type").agg(
        *_price_stats(),
        F.stddev_samp(F.col("price").cast("double")).alias("stddev_price"),
    )


def paid_price_stats_strict(strict_apps: DataFrame) -> DataFrame:
    """Sum, count, largest, smallest and mean price of paid strict listings."""
    paid = strict_apps.where(F.col("is_free") == F.lit(False))
    return paid.agg(
        F.sum("price").alias("total_price"),
        F.count(F.lit(1)).alias("app_count"),
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
        exact_mean("price").alias("avg_price"),
    )


__all__ = [
    "apps_per_category",
    "apps_per_content_rating",
    "apps_per_year",
    "apps_per_year_strict",
    "category_winners",
    "free_vs_paid",
    "free_vs_paid_strict",
    "installs_per_category",
    "largest_apps",
    "most_installed_apps",
    "most_reviewed_apps",
    "paid_price_sample_stats",
    "paid_price_stats",
    "paid_price_stats_strict",
    "size_stats_per_category",
    "top_apps_per_category",
    "top_categories_per_year",
    "year_winners",
]
