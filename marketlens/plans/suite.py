"""End-to-end report programs: clean once, answer every standard report.

The default program reduces the cleaned listings once to a report grain:
one row per (category, app, year, content rating, type) with the counts,
sums, extremes and price variance the reports need.  It is built in one scan
with map-side partial aggregation, is far smaller than the listings when
apps repeat, and is the only thing kept in memory; each of the twelve
reports is an aggregate of it.  The strict program does the same with the
free flag as one more grain key; the SQL program publishes the cleaned table
as view ``apps``.
``report_table`` folds a set of reports into one DataFrame with a JSON row
per report row, for callers that want the whole program as a single result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.cleaning import clean_listings, clean_listings_strict, materialize
from marketlens.operators.ranking import leaders_with_ties, ranked_totals, ratio, single_leaders, top_k
from marketlens.plans import reports
from marketlens.plans.sql_reports import REPORT_SQL, clean_listings_sql, publish_views, sql_report


GRAIN_KEYS = ["category", "app", "year", "content_rating", "type"]


def report_grain(apps: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Reduce cleaned listings to the grain every standard report aggregates from."""
    price = F.col("price").cast("double")
    return apps.groupBy(*GRAIN_KEYS, *extra_keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("installs").alias("installs"),
        F.sum("reviews").alias("reviews"),
        F.sum("size_kb").alias("size_sum"),
        F.count("size_kb").alias("size_n"),
        F.min("size_kb").alias("size_min"),
        F.max("size_kb").alias("size_max"),
        F.sum("price").alias("price_sum"),
        F.min("price").alias("price_min"),
        F.max("price").alias("price_max"),
        F.var_pop(price).alias("price_var"),
    )


def _paid_price_stats(grain: DataFrame) -> DataFrame:
    """One row of paid price statistics from grain rows.

    The deviation combines group variances: for groups of sizes n_i, means
    m_i and population variances v_i the sum of squared deviations is
    sum(n_i v_i + n_i (m_i - m)^2), m the overall mean (a scalar subquery).
    """
    paid = grain.where(F.col("type") == F.lit("Paid"))
    n = F.col("n").cast("double")
    mean = paid.select(ratio(F.sum("price_sum"), F.sum("n"))).scalar()
    spread = F.sum(n * F.col("price_var") + n * F.pow(F.col("price_sum").cast("double") / n - mean, 2))
    stats = paid.agg(
        ratio(F.sum("price_sum"), F.sum("n")).alias("avg_price"),
        F.sum("price_sum").cast("decimal(22,2)").alias("total_price"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("app_count"),
        F.max("price_max").alias("max_price"),
        F.min("price_min").alias("min_price"),
        spread.alias("_spread"),
    )
    return stats.select(
        "avg_price",
        "total_price",
        "app_count",
        "max_price",
        "min_price",
        F.col("avg_price").alias("mean_price"),
        F.sqrt(ratio(F.col("_spread"), F.col("app_count"))).alias("stddev_price"),
    )


def reports_from_grain(grain: DataFrame) -> dict[str, DataFrame]:
    """The twelve standard reports, each an aggregate of the report grain."""
    n = F.sum("n").cast("bigint")
    installs = F.sum("installs").cast("bigint")
    return {
        "most_installed_apps": ranked_totals(grain, "app", installs, "total_installs", 10),
        "apps_per_category": ranked_totals(grain, "category", n, "app_count", 20),
        "installs_per_category": ranked_totals(grain, "category", installs, "total_installs", 20),
        "apps_per_content_rating": ranked_totals(grain, "content_rating", n, "app_count", 20),
        "largest_apps": ranked_totals(grain, "app", F.max("size_max"), "max_size_kb", 20),
        "free_vs_paid": ranked_totals(grain, "type", n, "app_count", 20),
        "most_reviewed_apps": ranked_totals(grain, "app", F.sum("reviews").cast("bigint"), "total_reviews", 10),
        "size_stats_per_category": top_k(
            grain.groupBy("category").agg(
                ratio(F.sum("size_sum"), F.sum("size_n")).alias("avg_size_kb"),
                F.min("size_min").alias("min_size_kb"),
                F.max("size_max").alias("max_size_kb"),
            ),
            [F.desc_nulls_last("avg_size_kb"), F.asc_nulls_last("category")],
            10,
        ),
        "top_apps_per_category": leaders_with_ties(
            grain.groupBy("category", "app").agg(installs.alias("total_installs")),
            "category",
            "app",
            "total_installs",
        ),
        "apps_per_year": grain.groupBy("year").agg(n.alias("app_count")).orderBy(F.desc("year")),
        "paid_price_stats": _paid_price_stats(grain),
        "top_categories_per_year": leaders_with_ties(
            grain.groupBy("year", "category").agg(installs.alias("total_installs")),
            "year",
            "category",
            "total_installs",
        ).orderBy(F.asc("year"), F.asc_nulls_last("category")),
    }


def strict_reports_from_grain(grain: DataFrame) -> dict[str, DataFrame]:
    """The strict program's reports from a report grain that also carries ``is_free``."""
    n = F.sum("n").cast("bigint")
    installs = F.sum("installs").cast("bigint")
    paid = grain.where(F.col("is_free") == F.lit(False))
    return {
        "most_installed_apps": ranked_totals(grain, "app", installs, "total_installs", 20),
        "apps_per_category": ranked_totals(grain, "category", n, "app_count", 20),
        "installs_per_category": ranked_totals(grain, "category", installs, "total_installs", 20),
        "apps_per_content_rating": ranked_totals(grain, "content_rating", n, "app_count", 20),
        "largest_apps": ranked_totals(grain, "app", F.max("size_max"), "max_size_kb", 20),
        "free_vs_paid_strict": grain.groupBy("is_free").agg(n.alias("app_count")).orderBy("is_free"),
        "most_reviewed_apps": ranked_totals(grain, "app", F.sum("reviews").cast("bigint"), "total_reviews", 20),
        "size_stats_per_category": top_k(
            grain.groupBy("category").agg(
                ratio(F.sum("size_sum"), F.sum("size_n")).alias("avg_size_kb"),
                F.min("size_min").alias("min_size_kb"),
                F.max("size_max").alias("max_size_kb"),
            ),
            [F.desc_nulls_last("avg_size_kb"), F.asc_nulls_last("category")],
            20,
        ),
        "category_winners": top_k(
            single_leaders(
                grain.groupBy("category", "app").agg(installs.alias("total_installs")),
                "category",
                "app",
                "total_installs",
            ),
            [F.desc("total_installs"), F.asc_nulls_last("category")],
            20,
        ),
        "apps_per_year_strict": grain.groupBy("year").agg(n.alias("app_count")).orderBy(F.asc("year")),
        "paid_price_stats_strict": paid.agg(
            F.sum("price_sum").cast("decimal(22,2)").alias("total_price"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("app_count"),
            F.max("price_max").alias("max_price"),
            F.min("price_min").alias("min_price"),
            ratio(F.sum("price_sum"), F.sum("n")).alias("avg_price"),
        ),
        "year_winners": single_leaders(
            grain.groupBy("year", "category").agg(installs.alias("total_installs")),
            "year",
            "category",
            "total_installs",
        ).orderBy(F.desc("total_installs"), F.asc("year")),
    }


def report_suite(apps: DataFrame) -> dict[str, DataFrame]:
    """The twelve standard reports over one cleaned table."""
    return {
        "most_installed_apps": reports.most_installed_apps(apps),
        "apps_per_category": reports.apps_per_category(apps),
        "installs_per_category": reports.installs_per_category(apps),
        "apps_per_content_rating": reports.apps_per_content_rating(apps),
        "largest_apps": reports.largest_apps(apps),
        "free_vs_paid": reports.free_vs_paid(apps),
        "most_reviewed_apps": reports.most_reviewed_apps(apps),
        "size_stats_per_category": reports.size_stats_per_category(apps),
        "top_apps_per_category": reports.top_apps_per_category(apps),
        "apps_per_year": reports.apps_per_year(apps),
        "paid_price_stats": reports.paid_price_stats(apps),
        "top_categories_per_year": reports.top_categories_per_year(apps),
    }


def strict_report_suite(strict_apps: DataFrame) -> dict[str, DataFrame]:
    """The strict program: single winners, flag-based pricing, reduced price statistics."""
    return {
        "most_installed_apps": reports.most_installed_apps(strict_apps, limit=20),
        "apps_per_category": reports.apps_per_category(strict_apps),
        "installs_per_category": reports.installs_per_category(strict_apps),
        "apps_per_content_rating": reports.apps_per_content_rating(strict_apps),
        "largest_apps": reports.largest_apps(strict_apps),
        "free_vs_paid_strict": reports.free_vs_paid_strict(strict_apps),
        "most_reviewed_apps": reports.most_reviewed_apps(strict_apps, limit=20),
        "size_stats_per_category": reports.size_stats_per_category(strict_apps, limit=20),
        "category_winners": reports.category_winners(strict_apps),
        "apps_per_year_strict": reports.apps_per_year_strict(strict_apps),
        "paid_price_stats_strict": reports.paid_price_stats_strict(strict_apps),
        "year_winners": reports.year_winners(strict_apps),
    }


def sql_report_suite(spark: SparkSession) -> dict[str, DataFrame]:
    """The twelve reports as SQL over the published ``apps`` view."""
    return {name: sql_report(spark, name) for name in REPORT_SQL}


def report_table(results: dict[str, DataFrame]) -> DataFrame:
    """All reports in one DataFrame: ``report`` name and the row as JSON text."""
    parts = [
        df.select(F.lit(name).alias("report"), F.to_json(F.struct(*df.columns)).alias("row"))
        for name, df in results.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def run_report_suite(raw: DataFrame, junk) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Clean ``raw`` once, reduce it to the report grain (persisted), build the twelve reports.

    Returns the persisted grain, which the caller unpersists, and the reports.
    """
    grain = materialize(report_grain(clean_listings(raw, junk)))
    return grain, reports_from_grain(grain)


def run_strict_report_suite(raw: DataFrame, junk) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Clean ``raw`` strictly once, reduce it to the report grain (persisted), build its reports."""
    grain = materialize(report_grain(clean_listings_strict(raw, junk), extra_keys=("is_free",)))
    return grain, strict_reports_from_grain(grain)


def run_sql_report_suite(raw: DataFrame, junk: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Publish views ``df`` and ``apps`` (persisted) and answer the reports in SQL."""
    spark = raw.sparkSession
    publish_views(raw, junk)
    apps = materialize(clean_listings_sql(spark))
    apps.createOrReplaceTempView("apps")
    return apps, sql_report_suite(spark)
