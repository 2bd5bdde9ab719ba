"""Cleaning jobs: drop corrupt listings and turn display strings into types.

``clean_listings`` is the default cleaning that every standard report reads;
``clean_listings_strict`` is the stricter variant that also trims, drops
incomplete rows and parses a real update date.  Both keep repeated listings:
nothing is deduplicated, so counts are listing counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import parsers as P
from marketlens.operators.junk import with_junk_flags, without_junk
from marketlens.schema import CHECKED_COLUMNS, RAW_COLUMNS, STRICT_COLUMNS


def drop_sentinels(raw: DataFrame, junk: DataFrame) -> DataFrame:
    """Keep raw rows whose seven checked columns are non-NULL and not junk.

    Comparison is exact: case-sensitive and untrimmed.  Repeated rows stay.
    """
    return without_junk(raw, junk)


def drop_incomplete(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep rows with a value in every listed column (default: all thirteen)."""
    return raw.dropna(how="any", subset=columns or RAW_COLUMNS)


def trim_strings(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Trim characters U+0000 to U+0020 from both ends of every string field."""
    columns = columns or [c for c in raw.columns if c in RAW_COLUMNS]
    return raw.withColumns({c: P.trim_controls(c) for c in columns})


def parse_listing_columns(df: DataFrame) -> DataFrame:
    """Project raw text columns onto the eleven typed columns of the cleaned table."""
    return df.select(
        F.col("app"),
        P.parse_rating("rating").alias("rating"),
        P.parse_reviews("reviews").alias("reviews"),
        P.parse_size("size").alias("size_kb"),
        P.parse_installs("installs").alias("installs"),
        F.col("type"),
        P.parse_price("price").alias("price"),
        P.merge_content_rating("content_rating").alias("content_rating"),
        F.col("genres").alias("category"),
        P.update_year("last_updated").alias("year"),
        F.col("current_ver").alias("version"),
    )


def clean_listings(raw: DataFrame, junk: DataFrame) -> DataFrame:
    """Default cleaning: drop junk rows, parse fields, drop unreadable rows.

    A row is dropped when a checked column is NULL or junk, or when its size,
    installs, price or year cannot be read.  An unreadable rating or review
    count stays as NULL.  ``category`` is the raw genres text, unsplit.
    """
    kept = drop_sentinels(raw, junk)
    return parse_listing_columns(kept).dropna(how="any", subset=["size_kb", "installs", "price", "year"])


def kept_listings(raw: DataFrame, junk: DataFrame) -> DataFrame:
    """The raw rows that :func:`clean_listings` keeps, with all their raw columns."""
    read = [P.parse_size("size"), P.parse_installs("installs"), P.parse_price("price"), P.update_year("last_updated")]
    kept = drop_sentinels(raw, junk)
    for value in read:
        kept = kept.where(value.isNotNull())
    return kept


def clean_listings_strict(raw: DataFrame, junk: DataFrame) -> DataFrame:
    """Strict cleaning: complete rows only, trimmed, junk-free, with a real date.

    Every junk value counts here, including those marked ``strict_only``.
    Adds ``is_free`` (false only for ``Paid``) and ``updated_on``; ``year`` is
    the year of that date.
    """
    kept = without_junk(trim_strings(drop_incomplete(raw)), junk, strict=True)
    parsed = kept.select(
        F.col("app"),
        P.parse_rating("rating").alias("rating"),
        P.parse_reviews("reviews").alias("reviews"),
        P.parse_size("size").alias("size_kb"),
        P.parse_installs("installs").alias("installs"),
        F.col("type"),
        P.parse_price("price").alias("price"),
        P.merge_content_rating("content_rating").alias("content_rating"),
        F.col("genres").alias("category"),
        P.update_date("last_updated").alias("updated_on"),
        F.col("current_ver").alias("version"),
        P.free_flag("type").alias("is_free"),
    )
    parsed = parsed.withColumn("year", F.year("updated_on")).select(*STRICT_COLUMNS)
    return parsed.dropna(how="any", subset=["size_kb", "installs", "price", "updated_on"])


# Reasons for dropping a row, in the order the checks run.
def _reason_expr() -> F.Column:
    branches = None
    for c in CHECKED_COLUMNS:
        for cond, reason in ((F.col(c).isNull(), f"null:{c}"), (F.col("_junk_" + c), f"junk:{c}")):
            branches = (
                F.when(cond, F.lit(reason)) if branches is None else branches.when(cond, F.lit(reason))
            )
    for raw_col, parsed in (
        ("size", P.parse_size("size")),
        ("installs", P.parse_installs("installs")),
        ("price", P.parse_price("price")),
        ("last_updated", P.update_year("last_updated")),
    ):
        branches = branches.when(parsed.isNull(), F.lit(f"unreadable:{raw_col}"))
    return branches


def quarantine_listings(raw: DataFrame, junk: DataFrame) -> DataFrame:
    """Every raw row the default cleaning drops, with the first check it fails.

    The reason is ``null:<column>`` or ``junk:<column>`` for the seven checked
    columns in turn, then ``unreadable:<column>`` for size, installs, price and
    last_updated.  Rows and clean rows together make up the raw table.
    """
    flagged = with_junk_flags(raw, junk).withColumn("reason", _reason_expr())
    return flagged.where(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")


def clean_with_quarantine(raw: DataFrame, junk: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cleaned table and the quarantine of dropped rows, from one junk list."""
    return clean_listings(raw, junk), quarantine_listings(raw, junk)


def materialize(apps: DataFrame) -> DataFrame:
    """Keep the cleaned table so every report shares one scan; the caller unpersists."""
    return apps.persist()


__all__ = [
    "clean_listings",
    "clean_listings_strict",
    "clean_with_quarantine",
    "drop_incomplete",
    "drop_sentinels",
    "kept_listings",
    "materialize",
    "parse_listing_columns",
    "quarantine_listings",
    "trim_strings",
]


def impute_missing_ratings(raw: DataFrame) -> DataFrame:
    """Fill missing or invalid ratings with the mean valid rating of the category.

    A rating is valid when it reads as a number from 1 to 5.  Invalid ones
    take the mean of valid ratings with the same genres text, else the mean
    of all valid ratings, else NULL.  Both means come from one aggregation
    per category; the overall mean is a scalar subquery over those sums.
    """
    rated = raw.select(
        "app", F.col("genres").alias("category"), P.parse_rating("rating").alias("_value")
    ).withColumn(
        "_valid",
        F.col("_value").isNotNull() & ~F.isnan("_value") & F.col("_value").between(1.0, 5.0),
    )
    valid = F.when(F.col("_valid"), F.col("_value"))
    sums = rated.groupBy("category").agg(F.sum(valid).alias("_sum"), F.count(valid).alias("_n"))
    overall = sums.select(F.try_divide(F.sum("_sum"), F.sum("_n"))).scalar()
    means = sums.select(
        F.col("category").alias("_c"), F.try_divide(F.col("_sum"), F.col("_n")).alias("_category_mean")
    )
    joined = rated.join(means, rated["category"].eqNullSafe(means["_c"]), "left")
    return joined.select(
        "app",
        "category",
        F.when(F.col("_valid"), F.col("_value"))
        .otherwise(F.coalesce(F.col("_category_mean"), overall))
        .alias("rating"),
        (~F.col("_valid")).alias("imputed"),
    )


def repair_shifted_listings(raw: DataFrame) -> DataFrame:
    """Raw rows, with those that lost their category moved back one column to the right.

    Such a row has its update date under ``genres`` and nothing under
    ``android_ver``.  Its category stays NULL; ``repaired`` marks it.
    """
    shifted = P.update_date("genres").isNotNull() & F.col("android_ver").isNull()
    moved = dict(zip(RAW_COLUMNS[2:], RAW_COLUMNS[1:]))
    values = [F.when(~shifted, F.col(c)).otherwise(F.col(moved[c]) if c in moved else None).alias(c) for c in RAW_COLUMNS[1:]]
    return raw.select(RAW_COLUMNS[0], *values, shifted.alias("repaired"))
