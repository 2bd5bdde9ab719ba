"""Known junk values and the per-column flags that mark them.

The junk list is joined, whatever its length: one list of values per checked
column.  Spark broadcasts short lists and sorts long ones by their measured
size, and a changed junk table takes effect with the next query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.schema import CHECKED_COLUMNS


def junk_rows(junk: DataFrame, strict: bool = False) -> DataFrame:
    """The ``(column_name, value)`` rows of a ``junk_values`` table that count.

    With ``strict`` every row counts; otherwise rows marked ``strict_only``
    are left out.  Rows without a value never match and are dropped.
    """
    rows = junk.where(F.col("value").isNotNull())
    if not strict:
        rows = rows.where(~F.coalesce(F.col("strict_only"), F.lit(False)))
    return rows.select("column_name", "value")


def _values(listed: DataFrame, column: str) -> DataFrame:
    return listed.where(F.col("column_name") == F.lit(column)).select(F.col("value").alias("_junk_value"))


def without_junk(df: DataFrame, junk: DataFrame, strict: bool = False) -> DataFrame:
    """Rows whose checked columns all hold a value that is not junk.  Repeated rows stay."""
    listed = junk_rows(junk, strict)
    kept = df
    for c in CHECKED_COLUMNS:
        kept = kept.where(F.col(c).isNotNull()).join(_values(listed, c), F.col(c) == F.col("_junk_value"), "left_anti")
    return kept


def with_junk_flags(df: DataFrame, junk: DataFrame, strict: bool = False, prefix: str = "_junk_") -> DataFrame:
    """Add one boolean column per checked column: true when its value is junk.

    A NULL value gives false; callers test NULLs separately.
    """
    listed = junk_rows(junk, strict)
    out = df
    for c in CHECKED_COLUMNS:
        found: Column = F.col("_junk_value").isNotNull()
        out = (
            out.join(_values(listed, c).distinct(), F.col(c) == F.col("_junk_value"), "left")
            .withColumn(prefix + c, found)
            .drop("_junk_value")
        )
    return out
