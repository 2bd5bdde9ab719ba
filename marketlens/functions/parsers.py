"""Parsers for listing display strings, as Spark column expressions.

Each parser maps a raw text column to a typed column and gives NULL for any
text it cannot read; none of them raises, so a single malformed value never
aborts a job.  Every expression is built from Spark built-ins, stays inside
whole-stage code generation and never sends rows to Python.

Casts are guarded by a regular expression first: Spark's own string casts
accept forms the listing formats do not (``1d``, ``Infinity``, ``0x10``), so
the guard states exactly which texts are numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An unsigned decimal number: digits with an optional decimal point.
_UNSIGNED_DECIMAL = r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)"

# Month names accepted in update dates, full and three-letter, January first.
MONTHS = [
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
]
MONTH_ABBREVIATIONS = [m[:3] for m in MONTHS]

# Characters removed by trimming: the code points U+0000 to U+0020.
CONTROL_AND_SPACE_CHARS = "".join(chr(i) for i in range(0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+\z", "")


def trim_controls(c: Column | str) -> Column:
    """Remove leading and trailing characters U+0000 to U+0020 (NULL stays NULL)."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE_CHARS))


def parse_rating(c: Column | str) -> Column:
    """Rating text to double: decimal notation with optional sign and exponent, or NaN.

    The guard admits only plain decimal notation with surrounding white
    space, which the cast itself trims.
    """
    c = _col(c)
    number = rf"^\s*[+-]?{_UNSIGNED_DECIMAL}(?:[eE][+-]?[0-9]+)?\s*\z"
    return (
        F.when(c.rlike(number), c.try_cast("double"))
        .when(_strip_ws(c) == F.lit("NaN"), F.lit(float("nan")))
        .otherwise(F.lit(None).cast("double"))
    )


def parse_reviews(c: Column | str) -> Column:
    """Review count text to bigint: an optionally signed integer that fits 64 bits."""
    c = _col(c)
    return F.when(c.rlike(r"^\s*[+-]?[0-9]+\s*\z"), c.try_cast("bigint")).otherwise(
        F.lit(None).cast("bigint")
    )


def parse_size(c: Column | str) -> Column:
    """Download size to kilobytes: ``<number>M`` times 1024, ``<number>k`` as is."""
    c = _col(c)
    number = F.regexp_extract(c, rf"^({_UNSIGNED_DECIMAL})[Mk]\z", 1)
    value = number.try_cast("decimal(32,12)")
    kb = F.when(F.endswith(c, F.lit("M")), value * F.lit(1024)).otherwise(value)
    return F.when(number != F.lit(""), kb.try_cast("decimal(18,3)"))


def parse_installs(c: Column | str) -> Column:
    """Install bucket to its lower bound: commas and plus signs removed, then a bigint."""
    digits = F.translate(_col(c), ",+", "")
    return F.when(digits.rlike(r"^-?[0-9]+\z"), digits.try_cast("bigint")).otherwise(
        F.lit(None).cast("bigint")
    )


def parse_price(c: Column | str) -> Column:
    """Price to decimal(12,2): dollar signs removed, rounded half up to cents."""
    amount = F.replace(_col(c), F.lit("$"), F.lit(""))
    return F.when(
        amount.rlike(rf"^{_UNSIGNED_DECIMAL}\z"), amount.try_cast("decimal(12,2)")
    ).otherwise(F.lit(None).cast("decimal(12,2)"))


def merge_content_rating(c: Column | str) -> Column:
    """Fold ``Everyone`` into ``Everyone 10+``; every other value passes unchanged."""
    c = _col(c)
    return F.when(c == F.lit("Everyone"), F.lit("Everyone 10+")).otherwise(c)


def update_year(c: Column | str) -> Column:
    """Year of last update: the second comma-separated part, trimmed, as an int.

    The date itself is not validated, so ``February 30, 2018`` gives 2018.
    """
    part = F.split_part(_col(c), F.lit(","), F.lit(2))
    return F.when(part.rlike(r"^\s*[+-]?[0-9]+\s*\z"), part.try_cast("int")).otherwise(
        F.lit(None).cast("int")
    )


def update_date(c: Column | str) -> Column:
    """Last-update text to a real date: ``January 7, 2018``, ``Jan 07, 2018``.

    The month is an English name, full or three letters; the day has one or
    two digits; the year four.  The guard fixes that exact shape (and case);
    the strict date parser then rejects impossible dates such as February 30
    instead of rolling them over into the next month.
    """
    c = _col(c)
    names = "|".join(MONTHS + MONTH_ABBREVIATIONS)
    pattern = rf"^(?:{names}) [0-9]{{1,2}}, [0-9]{{4}}\z"
    parsed = F.coalesce(F.try_to_date(c, "MMMM d, yyyy"), F.try_to_date(c, "MMM d, yyyy"))
    return F.when(c.rlike(pattern), parsed)


def free_flag(c: Column | str) -> Column:
    """False for exactly ``Paid``, true for any other text, NULL for NULL."""
    return _col(c) != F.lit("Paid")
