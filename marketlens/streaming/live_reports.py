"""The standard reports kept current while export files land.

Each micro-batch of the export ingest adds its accepted rows, cleaned, to one
shared table ``apps``, and their sums per (category, app, year, content rating,
type) to ``grain``.  All twelve reports are aggregates of these sums, so an
update reads the new listings once and the old ones never.  The reports of a
batch replace those before; a replayed batch writes the same folders again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.cleaning import clean_listings
from marketlens.plans.suite import report_grain, reports_from_grain
from marketlens.streaming.export_files import ExportTables, start_export_ingest

# The columns that name a report's rows, and where they stand in the common table.
KEYS = {"year": "year", "category": "category", "app": "app", "content_rating": "label", "type": "label"}


def report_measures(reports: dict[str, DataFrame]) -> DataFrame:
    """Reports in one table: ``(report, year, category, app, label, measure, value)``, a row for each figure."""
    whole = None
    for name, report in reports.items():
        keys = {KEYS[c]: F.col(c) for c in report.columns if c in KEYS}
        figures = F.array(
            *[
                F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                for c in report.columns
                if c not in KEYS
            ]
        )
        common = [
            keys.get(c, F.lit(None)).cast(kind).alias(c)
            for c, kind in (("year", "int"), ("category", "string"), ("app", "string"), ("label", "string"))
        ]
        part = report.select(F.lit(name).alias("report"), *common, F.inline(figures))
        whole = part if whole is None else whole.unionByName(part)
    return whole


def run_live_reports(files: DataFrame, junk: DataFrame, tables: ExportTables, checkpoint: str, **options) -> ExportTables:
    """Ingest every export file available now and bring the reports up to date."""

    def update(spark: SparkSession, batch_id: int) -> None:
        rows = spark.read.parquet(tables.path("raw", batch_id))
        clean_listings(rows, junk).write.mode("overwrite").parquet(tables.path("apps", batch_id))
        apps = spark.read.parquet(tables.path("apps", batch_id))
        report_grain(apps).write.mode("overwrite").parquet(tables.path("grain", batch_id))
        grain = spark.read.parquet(tables.path("grain")).where(F.col("batch") <= batch_id).drop("batch").persist()
        try:
            report_measures(reports_from_grain(grain)).write.mode("overwrite").parquet(tables.path("reports", batch_id))
        finally:
            grain.unpersist()

    start_export_ingest(files, tables, checkpoint, after=update, **options).awaitTermination()
    return tables


def read_live_reports(spark: SparkSession, tables: ExportTables) -> DataFrame:
    """The reports after the last batch."""
    reports = spark.read.parquet(tables.path("reports"))
    last = reports.select(F.max("batch")).first()[0]
    return reports.where(F.col("batch") == last).drop("batch")


def read_live_listings(spark: SparkSession, tables: ExportTables) -> DataFrame:
    """The cleaned listings of all files ingested so far."""
    return spark.read.parquet(tables.path("apps")).drop("batch")
