"""The listing program in SQL: published views, SQL cleaning and SQL reports.

``publish_views`` registers the filtered raw rows as view ``df`` and the
parsers as SQL functions; ``clean_listings_sql`` selects the cleaned table
from ``df`` and publishes it as view ``apps``.  The reports read ``apps`` and
carry no row limits; the per-group leader reports return every tied leader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.sql_functions import register_functions
from marketlens.operators.cleaning import drop_sentinels

# The cleaning as one SELECT over the filtered raw view ``df``.
CLEAN_LISTINGS_SQL = """
SELECT app,
       parse_rating(rating)                AS rating,
       parse_reviews(reviews)              AS reviews,
       parse_size(size)                    AS size_kb,
       parse_installs(installs)            AS installs,
       type,
       parse_price(price)                  AS price,
       merge_content_rating(content_rating) AS content_rating,
       genres                              AS category,
       update_year(last_updated)           AS year,
       current_ver                         AS version
FROM df
WHERE parse_size(size) IS NOT NULL
  AND parse_installs(installs) IS NOT NULL
  AND parse_price(price) IS NOT NULL
  AND update_year(last_updated) IS NOT NULL
"""

# The twelve reports over the view ``apps``, without row limits.
REPORT_SQL = {
    "most_installed_apps": """
        SELECT app, sum(installs) AS total_installs FROM apps
        GROUP BY app ORDER BY total_installs DESC, app ASC NULLS LAST""",
    "apps_per_category": """
        SELECT category, count(*) AS app_count FROM apps
        GROUP BY category ORDER BY app_count DESC, category ASC NULLS LAST""",
    "installs_per_category": """
        SELECT category, sum(installs) AS total_installs FROM apps
        GROUP BY category ORDER BY total_installs DESC, category ASC NULLS LAST""",
    "apps_per_content_rating": """
        SELECT content_rating, count(*) AS app_count FROM apps
        GROUP BY content_rating ORDER BY app_count DESC, content_rating ASC NULLS LAST""",
    "largest_apps": """
        SELECT app, max(size_kb) AS max_size_kb FROM apps
        GROUP BY app ORDER BY max_size_kb DESC NULLS LAST, app ASC NULLS LAST""",
    "free_vs_paid": """
        SELECT type, count(*) AS app_count FROM apps
        GROUP BY type ORDER BY app_count DESC, type ASC NULLS LAST""",
    "most_reviewed_apps": """
        SELECT app, sum(reviews) AS total_reviews FROM apps
        GROUP BY app ORDER BY total_reviews DESC NULLS LAST, app ASC NULLS LAST""",
    "size_stats_per_category": """
        SELECT category,
               try_divide(CAST(sum(size_kb) AS DOUBLE), CAST(count(size_kb) AS DOUBLE)) AS avg_size_kb,
               min(size_kb) AS min_size_kb, max(size_kb) AS max_size_kb
        FROM apps GROUP BY category
        ORDER BY avg_size_kb DESC NULLS LAST, category ASC NULLS LAST""",
    "top_apps_per_category_ranked": """
        WITH app_totals AS (SELECT category, app, sum(installs) AS total_installs FROM apps GROUP BY ALL),
             leads AS (SELECT category, max(total_installs) AS lead FROM app_totals GROUP BY category)
        SELECT t.category, t.app, t.total_installs, 1 AS rank
        FROM app_totals t JOIN leads l ON t.category <=> l.category AND t.total_installs = l.lead""",
    "apps_per_year": """
        SELECT year, count(*) AS app_count FROM apps GROUP BY year ORDER BY year DESC""",
    "paid_price_sample_stats": """
        SELECT type,
               try_divide(CAST(sum(price) AS DOUBLE), CAST(count(price) AS DOUBLE)) AS avg_price,
               sum(price) AS total_price, count(*) AS app_count,
               max(price) AS max_price, min(price) AS min_price,
               stddev_samp(CAST(price AS DOUBLE)) AS stddev_price
        FROM apps WHERE type = 'Paid' GROUP BY type""",
    "top_categories_per_year_ranked": """
        WITH category_totals AS (SELECT year, category, sum(installs) AS total_installs FROM apps GROUP BY ALL),
             leads AS (SELECT year, max(total_installs) AS lead FROM category_totals GROUP BY year)
        SELECT t.year, t.category, t.total_installs, 1 AS rank
        FROM category_totals t JOIN leads l ON t.year = l.year AND t.total_installs = l.lead
        ORDER BY t.year, t.category NULLS LAST""",
}


def publish_views(raw: DataFrame, junk) -> DataFrame:
    """Register the parsers and publish the filtered raw rows as view ``df``."""
    spark = raw.sparkSession
    register_functions(spark)
    filtered = drop_sentinels(raw, junk)
    filtered.createOrReplaceTempView("df")
    return filtered


def clean_listings_sql(spark: SparkSession, view: str = "df", publish_as: str = "apps") -> DataFrame:
    """The default cleaning as SQL over ``view``, published as ``publish_as``."""
    apps = spark.sql(CLEAN_LISTINGS_SQL.replace("FROM df", f"FROM {view}"))
    apps.createOrReplaceTempView(publish_as)
    return apps


def sql_report(spark: SparkSession, name: str) -> DataFrame:
    """One report of the SQL program, over the published ``apps`` view."""
    return spark.sql(REPORT_SQL[name])
