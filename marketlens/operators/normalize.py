"""Column normalisation jobs: each rewrites or adds one column across a whole table.

They wrap the parsers of :mod:`marketlens.functions.parsers` for callers who
work with DataFrames rather than column expressions.  By default a parser
replaces its source column in place; ``into`` writes the result to another
column and keeps the raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlens.functions import parsers as P


def _apply(df: DataFrame, source: str, into: str | None, parser) -> DataFrame:
    return df.withColumn(into or source, parser(source))


def normalize_rating(df: DataFrame, source: str = "rating", into: str | None = None) -> DataFrame:
    """Rating text as a double (NaN stays NaN; unreadable text becomes NULL)."""
    return _apply(df, source, into, P.parse_rating)


def normalize_reviews(df: DataFrame, source: str = "reviews", into: str | None = None) -> DataFrame:
    """Review count text as a 64-bit integer."""
    return _apply(df, source, into, P.parse_reviews)


def normalize_size(df: DataFrame, source: str = "size", into: str | None = "size_kb") -> DataFrame:
    """Download size text as kilobytes, decimal(18,3)."""
    return _apply(df, source, into, P.parse_size)


def normalize_installs(df: DataFrame, source: str = "installs", into: str | None = None) -> DataFrame:
    """Install bucket text as its lower bound, a 64-bit integer."""
    return _apply(df, source, into, P.parse_installs)


def normalize_price(df: DataFrame, source: str = "price", into: str | None = None) -> DataFrame:
    """Price text as decimal(12,2), dollar signs removed."""
    return _apply(df, source, into, P.parse_price)


def merge_content_ratings(df: DataFrame, source: str = "content_rating", into: str | None = None) -> DataFrame:
    """Content rating with Everyone folded into Everyone 10+."""
    return _apply(df, source, into, P.merge_content_rating)


def with_update_year(df: DataFrame, source: str = "last_updated", into: str = "year") -> DataFrame:
    """Add the update year read from the date text, without validating the date."""
    return _apply(df, source, into, P.update_year)


def with_update_date(df: DataFrame, source: str = "last_updated", into: str = "updated_on") -> DataFrame:
    """Add the update date as a real calendar date (impossible dates are NULL)."""
    return _apply(df, source, into, P.update_date)


def with_free_flag(df: DataFrame, source: str = "type", into: str = "is_free") -> DataFrame:
    """Add the free flag: false only for Paid."""
    return _apply(df, source, into, P.free_flag)
