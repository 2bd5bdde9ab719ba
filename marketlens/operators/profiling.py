"""Data-quality profiles of the raw listing export.

Every profile reshapes the raw columns into ``(column_name, value)`` pairs
with a single scan and aggregates them with partial (map-side) aggregation,
so a value that fills a third of a column is counted locally before any
shuffle.  Results stay DataFrames; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import parsers as P
from marketlens.functions.text import name_key
from marketlens.operators.junk import junk_rows
from marketlens.schema import CHECKED_COLUMNS, RAW_COLUMNS


def _pairs(raw: DataFrame, columns: list[str]) -> DataFrame:
    """One ``(column_name, value)`` row per raw row and column."""
    return raw.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                    for c in columns
                ]
            )
        )
    )


def distinct_values(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every distinct raw value (NULL once) of each checked column."""
    return _pairs(raw, columns or CHECKED_COLUMNS).distinct()


def column_profile(raw: DataFrame, junk: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per raw column: rows, NULLs, distinct values, junk rows and text lengths.

    Values are first counted per ``(column_name, value)``; the per-column
    profile then aggregates those counts, so junk is matched once per
    distinct value rather than once per row.
    """
    columns = columns or RAW_COLUMNS
    counts = _pairs(raw, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    flagged = counts.join(junk_rows(junk).distinct().withColumn("is_junk", F.lit(True)), ["column_name", "value"], "left")
    profile = flagged.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.coalesce(F.sum(F.when(F.col("is_junk"), F.col("n"))), F.lit(0)).alias("junk_count"),
        F.min(F.length("value")).alias("min_length"),
        F.max(F.length("value")).alias("max_length"),
    )
    # Every column has its row, also when the table is empty.
    names = raw.sparkSession.createDataFrame(list(enumerate(columns)), "at int, column_name string")
    return names.join(profile, "column_name", "left").orderBy("at").select(
        "column_name",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("row_count", "null_count", "distinct_count", "junk_count")
        ],
        F.col("min_length").cast("int"),
        F.col("max_length").cast("int"),
    )


def junk_value_counts(raw: DataFrame, junk: DataFrame) -> DataFrame:
    """Raw rows holding each junk value, 0 for junk that never occurs.

    Only values that are on the junk list are aggregated: the pairs are
    semi-joined to the list before the shuffle.
    """
    listed = junk.select("column_name", "value", "strict_only")
    names = [c for c in RAW_COLUMNS]
    hits = (
        _pairs(raw, names)
        .join(listed.select("column_name", "value").distinct(), ["column_name", "value"], "left_semi")
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    return (
        listed.join(hits, ["column_name", "value"], "left")
        .select(
            "column_name",
            "value",
            "strict_only",
            F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        )
    )


# Raw columns and the parser each one is checked against.
PARSED_COLUMNS = {
    "rating": P.parse_rating,
    "reviews": P.parse_reviews,
    "size": P.parse_size,
    "installs": P.parse_installs,
    "price": P.parse_price,
    "last_updated": P.update_year,
}


def parse_failures(raw: DataFrame, junk: DataFrame) -> DataFrame:
    """Non-NULL, non-junk raw values that their parser cannot read, with counts."""
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(c).alias("value"),
            (F.col(c).isNotNull() & parse(c).isNull()).alias("failed"),
        )
        for c, parse in PARSED_COLUMNS.items()
    ]
    pairs = raw.select(F.inline(F.array(*entries))).where(F.col("failed"))
    pairs = pairs.join(junk_rows(junk), ["column_name", "value"], "left_anti")
    return pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))


def exact_duplicate_listings(raw: DataFrame) -> DataFrame:
    """Groups of raw rows equal in all thirteen columns (NULL equals NULL), with copies."""
    return (
        raw.groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def app_name_variants(raw: DataFrame) -> DataFrame:
    """Name keys (NFC, trimmed, lower-cased) that have two or more raw spellings.

    Raw rows are first reduced to distinct names with their row counts, so
    the Python key function runs once per distinct name, not once per row.
    """
    names = (
        raw.where(F.col("app").isNotNull())
        .groupBy("app")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("name_key", name_key("app"))
    )
    return (
        names.groupBy("name_key")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("row_count"))
        .where(F.col("spellings") >= 2)
        .select("name_key", "spellings", F.col("row_count").cast("bigint"))
    )
