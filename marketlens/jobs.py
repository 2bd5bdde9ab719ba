"""Runnable jobs: each reads a listing data folder and returns one result.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the
tables as ``<name>.parquet`` (``app_listings``, ``junk_values``,
``listing_lines``, ``listing_feed``), and returns a lazy DataFrame.  The
functions only wire sources to the library's operators and reports; all
logic lives in those modules.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import parsers as P
from marketlens.operators import cleaning
from marketlens.plans import reports
from marketlens.session import shared_dir
from marketlens.sources.tables import junk_values, raw_listings


_CLEANED: dict[tuple[str, str, int, str], str] = {}


def _cleaned(spark: SparkSession, data_dir: str, clean: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """The table that ``clean`` makes of the raw listings of ``data_dir``.

    The first job of an application that needs it writes it to the shared
    folder, and all others read it there.  It is written anew when a file of the
    raw tables has changed.
    """
    paths = [f"{data_dir}/{name}.parque[t]" for name in ("app_listings", "junk_values")]
    # The listing only: contents are not read.
    files = spark.read.format("binaryFile").load(paths).select("path", "modificationTime", "length")
    version = files.agg(F.bit_xor(F.xxhash64(*files.columns))).first()[0]
    key = (spark.sparkContext.applicationId, data_dir, version, clean.__name__)
    if key not in _CLEANED:
        path = f"{shared_dir(spark, clean.__name__)}/{clean.__name__}"
        clean(raw_listings(spark, data_dir), junk_values(spark, data_dir)).write.parquet(path)
        _CLEANED[key] = path
    return spark.read.parquet(_CLEANED[key])


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaned(spark, data_dir, cleaning.clean_listings)


def _strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaned(spark, data_dir, cleaning.clean_listings_strict)


# Cleaning and column jobs -------------------------------------------------


def _land(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and return the written table."""
    path = f"{shared_dir(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw listings into the table that every default report reads."""
    return _clean(spark, data_dir)


def clean_listings_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean strictly into the table that every strict report reads, with a free flag and a real date."""
    return _strict(spark, data_dir)


def drop_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose checked columns are present and hold no junk value."""
    return cleaning.drop_sentinels(raw_listings(spark, data_dir), junk_values(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with a value in all thirteen columns."""
    return cleaning.drop_incomplete(raw_listings(spark, data_dir))


def trim_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with control and space characters trimmed from every field."""
    return cleaning.trim_strings(raw_listings(spark, data_dir))


def repair_shifted_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows, with those that lost their category field moved back into place."""
    return cleaning.repair_shifted_listings(raw_listings(spark, data_dir))


def quarantine_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw rows the default cleaning drops, with the first failed check, as a table."""
    rows = cleaning.quarantine_listings(raw_listings(spark, data_dir), junk_values(spark, data_dir))
    return _land(rows, "quarantine_listings")


def _column_job(spark: SparkSession, data_dir: str, source: str, name: str, expr) -> DataFrame:
    raw = raw_listings(spark, data_dir)
    return raw.select(F.col(source), expr(source).alias(name))


def normalize_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw rating next to its numeric value."""
    return _column_job(spark, data_dir, "rating", "rating_value", P.parse_rating)


def normalize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw review count next to its integer value."""
    return _column_job(spark, data_dir, "reviews", "review_count", P.parse_reviews)


def normalize_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw size next to its value in kilobytes."""
    return _column_job(spark, data_dir, "size", "size_kb", P.parse_size)


def normalize_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw install bucket next to its lower bound."""
    return _column_job(spark, data_dir, "installs", "install_count", P.parse_installs)


def normalize_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw price next to its amount."""
    return _column_job(spark, data_dir, "price", "price_value", P.parse_price)


def merge_content_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw content rating next to its merged form."""
    return _column_job(spark, data_dir, "content_rating", "merged_rating", P.merge_content_rating)


def with_update_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw update text next to its year."""
    return _column_job(spark, data_dir, "last_updated", "year", P.update_year)


def with_update_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw update text next to its calendar date."""
    return _column_job(spark, data_dir, "last_updated", "updated_on", P.update_date)


def with_free_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw pricing type next to its free flag."""
    return _column_job(spark, data_dir, "type", "is_free", P.free_flag)


# Standard reports ----------------------------------------------------------


def most_installed_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten app names with the most installs over their cleaned listings."""
    return reports.most_installed_apps(_clean(spark, data_dir))


def apps_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty categories (raw genres text) with the most cleaned listings."""
    return reports.apps_per_category(_clean(spark, data_dir))


def installs_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty categories with the most installs."""
    return reports.installs_per_category(_clean(spark, data_dir))


def apps_per_content_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings per merged content rating."""
    return reports.apps_per_content_rating(_clean(spark, data_dir))


def largest_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty app names with the largest download size in any listing."""
    return reports.largest_apps(_clean(spark, data_dir))


def free_vs_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings per pricing type text."""
    return reports.free_vs_paid(_clean(spark, data_dir))


def free_vs_paid_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly cleaned listings that are free and that are paid."""
    return reports.free_vs_paid_strict(_strict(spark, data_dir))


def most_reviewed_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten app names with the most reviews over their cleaned listings."""
    return reports.most_reviewed_apps(_clean(spark, data_dir))


def size_stats_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, smallest and largest size for the ten categories with the largest mean."""
    return reports.size_stats_per_category(_clean(spark, data_dir))


def apps_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings per update year, newest first."""
    return reports.apps_per_year(_clean(spark, data_dir))


def apps_per_year_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly cleaned listings per year of the parsed date, oldest first."""
    return reports.apps_per_year_strict(_strict(spark, data_dir))


def top_apps_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every app with the most installs in its category, ties kept."""
    return reports.top_apps_per_category(_clean(spark, data_dir))


def category_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """One winning app per category; the twenty categories whose winners lead."""
    return reports.category_winners(_clean(spark, data_dir))


def paid_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of paid price statistics with population deviation."""
    return reports.paid_price_stats(_clean(spark, data_dir))


def paid_price_sample_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid price statistics grouped by type with sample deviation."""
    return reports.paid_price_sample_stats(_clean(spark, data_dir))


def paid_price_stats_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid price statistics of the strict cleaning, without a deviation."""
    return reports.paid_price_stats_strict(_strict(spark, data_dir))


def top_categories_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category with the most installs in its year, ties kept."""
    return reports.top_categories_per_year(_clean(spark, data_dir))


def year_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """One winning category per year, ordered by the winner's installs."""
    return reports.year_winners(_clean(spark, data_dir))


# SQL forms -------------------------------------------------------------------


def clean_listings_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning in SQL: view ``df`` in, view ``apps`` out."""
    from marketlens.plans.sql_reports import clean_listings_sql as clean_sql, publish_views

    publish_views(raw_listings(spark, data_dir), junk_values(spark, data_dir))
    return clean_sql(spark)


def normalize_fields_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five registered SQL parsers applied to every raw listing in one query."""
    from marketlens.functions.sql_functions import register_functions

    register_functions(spark)
    raw_listings(spark, data_dir).createOrReplaceTempView("raw_listings")
    return spark.sql(
        """SELECT app,
                  parse_size(size) AS size_kb,
                  parse_installs(installs) AS install_count,
                  parse_price(price) AS price_value,
                  merge_content_rating(content_rating) AS merged_rating,
                  update_year(last_updated) AS year
           FROM raw_listings"""
    )


def _sql_apps(spark: SparkSession, data_dir: str) -> None:
    from marketlens.plans.sql_reports import clean_listings_sql as clean_sql, publish_views

    publish_views(raw_listings(spark, data_dir), junk_values(spark, data_dir))
    clean_sql(spark)


def top_apps_per_category_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-category leaders with their dense rank, from the SQL program."""
    from marketlens.plans.sql_reports import sql_report

    _sql_apps(spark, data_dir)
    return sql_report(spark, "top_apps_per_category_ranked")


def top_categories_per_year_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-year category leaders with their dense rank, from the SQL program."""
    from marketlens.plans.sql_reports import sql_report

    _sql_apps(spark, data_dir)
    return sql_report(spark, "top_categories_per_year_ranked")


# Programs ----------------------------------------------------------------------


def _report_program(apps: DataFrame, results: dict) -> DataFrame:
    """Compute the program's reports from the persisted cleaned table, then release it.

    The combined report table is small; it is written once as a table in the
    shared folder, so the returned DataFrame no longer depends on the cache.
    """
    from marketlens.plans.suite import report_table
    spark = apps.sparkSession
    path = f"{shared_dir(spark, 'report_program')}/reports"
    try:
        report_table(results).write.parquet(path)
    finally:
        apps.unpersist()
    return spark.read.parquet(path)


def listing_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default program: clean once, all twelve reports, as one table."""
    from marketlens.plans.suite import run_report_suite

    return _report_program(*run_report_suite(raw_listings(spark, data_dir), junk_values(spark, data_dir)))


def listing_report_suite_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SQL program: views, SQL functions and twelve unlimited SQL reports."""
    from marketlens.plans.suite import run_sql_report_suite

    return _report_program(*run_sql_report_suite(raw_listings(spark, data_dir), junk_values(spark, data_dir)))


def listing_report_suite_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict program: strict cleaning and its reports, as one table."""
    from marketlens.plans.suite import run_strict_report_suite

    return _report_program(
        *run_strict_report_suite(raw_listings(spark, data_dir), junk_values(spark, data_dir))
    )


# Profiles ----------------------------------------------------------------------


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of the seven checked raw columns."""
    from marketlens.operators.profiling import distinct_values as run

    return run(raw_listings(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality profile of every raw column."""
    from marketlens.operators.profiling import column_profile as run

    return run(raw_listings(spark, data_dir), junk_values(spark, data_dir))


def junk_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per known junk value."""
    from marketlens.operators.profiling import junk_value_counts as run

    return run(raw_listings(spark, data_dir), junk_values(spark, data_dir))


def parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw values that are not junk yet fail to parse."""
    from marketlens.operators.profiling import parse_failures as run

    return run(raw_listings(spark, data_dir), junk_values(spark, data_dir))


def exact_duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listings repeated byte for byte, with their copy counts."""
    from marketlens.operators.profiling import exact_duplicate_listings as run

    return run(raw_listings(spark, data_dir))


def app_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name keys with several raw spellings."""
    from marketlens.operators.profiling import app_name_variants as run

    return run(raw_listings(spark, data_dir))


def impute_missing_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listings with missing ratings filled from their category."""
    return cleaning.impute_missing_ratings(raw_listings(spark, data_dir))


# Breakdowns ----------------------------------------------------------------------


def _breakdown(name: str, strict: bool = False):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        from marketlens.plans import breakdowns

        apps = _strict(spark, data_dir) if strict else _clean(spark, data_dir)
        return getattr(breakdowns, name)(apps)

    job.__name__ = name
    job.__doc__ = f"Run ``breakdowns.{name}`` over the cleaned listings of ``data_dir``."
    return job


genre_split_counts = _breakdown("genre_split_counts")
genre_cooccurrence = _breakdown("genre_cooccurrence")
installs_rollup_year_category = _breakdown("installs_rollup_year_category")
content_rating_by_year_pivot = _breakdown("content_rating_by_year_pivot")
category_dashboard = _breakdown("category_dashboard")
app_summary = _breakdown("app_summary")
installs_share_per_category = _breakdown("installs_share_per_category")
cumulative_apps_by_year = _breakdown("cumulative_apps_by_year")
category_installs_year_over_year = _breakdown("category_installs_year_over_year")
avg_rating_per_category = _breakdown("avg_rating_per_category")
paid_price_stats_per_category = _breakdown("paid_price_stats_per_category")
approx_distinct_apps_per_category = _breakdown("approx_distinct_apps_per_category")
approx_size_quantiles_per_category = _breakdown("approx_size_quantiles_per_category")
latest_listing_per_app = _breakdown("latest_listing_per_app", strict=True)


# Export lines ---------------------------------------------------------------------


def read_listing_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse export lines; accepted rows land as the raw table, the rest in quarantine."""
    from marketlens.sources.csv_lines import land_listing_csv
    from marketlens.sources.tables import listing_lines

    raw_path, _ = land_listing_csv(listing_lines(spark, data_dir), shared_dir(spark, "read_listing_csv"))
    return spark.read.parquet(raw_path)


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: header validity and accepted, skipped and rejected lines."""
    from marketlens.sources.csv_lines import csv_file_validation as run
    from marketlens.sources.tables import listing_lines

    return run(listing_lines(spark, data_dir))


# Listing feed ---------------------------------------------------------------------


_FEED_RUNS: dict[tuple[str, str], object] = {}


def _feed_tables(spark: SparkSession, data_dir: str):
    """Run the streaming feed job over ``data_dir`` once per application.

    The events, quarantine, current listings, history and live report are
    all tables of that one job, so the queries reading them share its run;
    the job's checkpoint lets a rerun pick up only files that arrived since.
    """
    from marketlens.streaming.feed_stream import FeedTables, feed_stream, run_feed_ingest

    key = (spark.sparkContext.applicationId, data_dir)
    if key not in _FEED_RUNS:
        root = shared_dir(spark, "listing_feed")
        tables = FeedTables(f"{root}/tables")
        _FEED_RUNS[key] = (tables, f"{root}/checkpoint")
    tables, checkpoint = _FEED_RUNS[key]
    run_feed_ingest(feed_stream(spark, _feed_path(data_dir)), tables, checkpoint)
    return tables


def _feed_path(data_dir: str) -> str:
    """The feed table as a pattern, which a stream reads alike whether it is one file or a folder of them."""
    return f"{data_dir}/listing_feed.parque[t]"


def ingest_listing_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed, drop redeliveries and quarantine, land valid events."""
    from marketlens.streaming.feed_stream import read_events

    return read_events(spark, _feed_tables(spark, data_dir))


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed events quarantined by the streaming job for lack of a package or capture time."""
    from marketlens.streaming.feed_stream import read_quarantine

    return read_quarantine(spark, _feed_tables(spark, data_dir))


def current_listings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current listing per package, merged from the feed by the streaming job."""
    from marketlens.streaming.feed_stream import read_current_listings

    return read_current_listings(spark, _feed_tables(spark, data_dir))


def listing_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of every package observation, kept by the streaming job."""
    from marketlens.streaming.feed_stream import read_intervals

    return read_intervals(spark, _feed_tables(spark, data_dir))


def app_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each package was listed, removed or changed in any field, kept by the streaming job."""
    from marketlens.streaming.feed_stream import read_change_log

    return read_change_log(spark, _feed_tables(spark, data_dir))


def feed_live_installs_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Installs per category over the current listings, as last updated by the stream."""
    from marketlens.streaming.feed_stream import read_live_report

    return read_live_report(spark, _feed_tables(spark, data_dir))


def feed_windowed_counts_with_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly per-category counts emitted by a watermarked streaming aggregation."""
    from marketlens.streaming.feed_stream import feed_stream, windowed_counts_with_watermark

    root = shared_dir(spark, "feed_windows")
    counts = windowed_counts_with_watermark(feed_stream(spark, _feed_path(data_dir)))
    query = (
        counts.writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{root}/counts")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{root}/counts")


def _feed_batch(name: str, *columns: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        from marketlens.sources.tables import listing_feed
        from marketlens.streaming import feed

        events = feed.valid_events(listing_feed(spark, data_dir), *columns)
        return getattr(feed, name)(events)

    job.__name__ = name
    job.__doc__ = f"Run ``streaming.feed.{name}`` over the distinct valid feed events."
    return job


feed_daily_category_counts = _feed_batch("feed_daily_category_counts", "op", "genres")
feed_version_changes = _feed_batch("feed_version_changes", "op", "current_ver")
feed_late_arrivals = _feed_batch("feed_late_arrivals", "ingested_at")


def feed_duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: deliveries, distinct events and redelivered events."""
    from marketlens.sources.tables import listing_feed
    from marketlens.streaming.feed import feed_duplicate_deliveries as run

    return run(listing_feed(spark, data_dir))


# Graphs ------------------------------------------------------------------------------


def app_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of app names one edit apart, over the raw listings."""
    from marketlens.plans.graphs import app_name_clusters as run

    return run(raw_listings(spark, data_dir))


def genre_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of genres in the weighted co-occurrence graph of cleaned listings."""
    from marketlens.plans.graphs import genre_rank as run

    return run(_clean(spark, data_dir))


# Models ---------------------------------------------------------------------------


def rating_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating model test error next to the per-category mean baseline."""
    from marketlens.plans.models import rating_regression as run

    return run(_clean(spark, data_dir))


def paid_app_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid-listing classifier test log loss next to the constant-rate baseline."""
    from marketlens.plans.models import paid_app_classifier as run

    return run(_clean(spark, data_dir))


def listing_segments_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means segments of cleaned listings with their sizes and centres."""
    from marketlens.plans.models import listing_segments_kmeans as run

    return run(_clean(spark, data_dir))


# Sampling and publishing -------------------------------------------------------------


def stratified_listing_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 10% sample of cleaned listings, the same fraction of every category."""
    from marketlens.operators.sampling import stratified_sample

    return stratified_sample(_clean(spark, data_dir), "category", fraction=0.1, seed=42)


def publish_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish cleaned listings partitioned by year in the shared folder; rows per year."""
    from marketlens.plans.publish import publish_clean_listings as run
    from marketlens.session import published_path

    return run(_clean(spark, data_dir), published_path(spark, data_dir, "clean_listings"))


category_rating_drift = _breakdown("category_rating_drift")
feed_category_moves = _feed_batch("feed_category_moves", "op", "genres")


# Catalogue and market ------------------------------------------------------------------


def _market(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        from marketlens.plans import market

        return getattr(market, name)(_clean(spark, data_dir))

    job.__name__ = name
    job.__doc__ = f"Run ``market.{name}`` over the cleaned listings of ``data_dir``."
    return job


suspicious_review_counts = _market("suspicious_review_counts")
install_concentration_per_category = _market("install_concentration_per_category")
category_name_words = _market("category_name_words")
copycat_apps = _market("copycat_apps")
field_rank_correlations = _market("field_rank_correlations")


def android_version_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many listings of each category run on each Android version."""
    from marketlens.plans.market import android_version_reach as run

    return run(cleaning.kept_listings(raw_listings(spark, data_dir), junk_values(spark, data_dir)))


def _catalogue(name: str, *columns: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        from marketlens.plans import catalogue
        from marketlens.sources.tables import listing_feed
        from marketlens.streaming.feed import valid_events

        return getattr(catalogue, name)(valid_events(listing_feed(spark, data_dir), *columns))

    job.__name__ = name
    job.__doc__ = f"Run ``catalogue.{name}`` over the distinct valid feed events."
    return job


live_catalogue_by_day = _catalogue("live_catalogue_by_day", "op", "genres", "installs")
store_survival_per_category = _catalogue("store_survival_per_category", "op", "genres")
catalogue_changes_between_dates = _catalogue("catalogue_changes_between_dates")
daily_top_charts = _catalogue("daily_top_charts", "op", "genres", "installs", "reviews")
release_rating_effect = _catalogue("release_rating_effect", "op", "current_ver", "rating")


def unified_app_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """One entry per app, merged from the raw export, the export files and the feed."""
    from marketlens.plans.catalogue import unified_app_catalogue as run
    from marketlens.sources.csv_lines import read_listing_csv as parse
    from marketlens.sources.tables import listing_feed, listing_lines
    from marketlens.streaming.feed import current_listings, valid_events

    current = current_listings(valid_events(listing_feed(spark, data_dir)))
    return run(raw_listings(spark, data_dir), parse(listing_lines(spark, data_dir)), current)
