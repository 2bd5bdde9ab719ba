"""Scans of the listing tables.

All readers declare their schema, so no job pays for an inference pass and a
column never changes type because of the data in one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.schema import CSV_HEADER, FEED_SCHEMA, JUNK_SCHEMA, LINES_SCHEMA, RAW_COLUMNS, RAW_SCHEMA

_SCHEMAS = {
    "app_listings": RAW_SCHEMA,
    "junk_values": JUNK_SCHEMA,
    "listing_feed": FEED_SCHEMA,
    "listing_lines": LINES_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table of a listing data folder.

    Known tables are projected onto their declared columns and types, so a
    later ``select`` prunes the scan to the columns a job uses.
    """
    df = spark.read.parquet(table_path(base, name))
    schema = _SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def raw_listings(spark: SparkSession, base: str) -> DataFrame:
    """The raw listing table: thirteen nullable strings."""
    return load_table(spark, base, "app_listings")


def junk_values(spark: SparkSession, base: str) -> DataFrame:
    """The junk value list: (column_name, value, strict_only)."""
    return load_table(spark, base, "junk_values")


def listing_feed(spark: SparkSession, base: str) -> DataFrame:
    """The listing change feed as a batch table."""
    return load_table(spark, base, "listing_feed")


def listing_lines(spark: SparkSession, base: str) -> DataFrame:
    """Raw export files, one row per line."""
    return load_table(spark, base, "listing_lines")


def read_listings(
    spark: SparkSession,
    path: str,
    infer: bool = False,
    escape: str = '"',
    header_names: bool = True,
) -> DataFrame:
    """Scan a listing CSV export with a header row.

    The schema is declared (thirteen strings) unless ``infer`` is set.  The
    default escape character is the double quote, so a doubled quote inside a
    quoted field reads as one quote; pass a backslash to read files written
    with backslash escapes.  ``enforceSchema`` is off, so the header is checked
    against the declared names instead of binding columns by position blindly.
    With ``header_names`` the export's header names (``Content Rating`` ...)
    are expected in the file and renamed to the library's column names.
    """
    reader = (
        spark.read.option("header", True)
        .option("escape", escape)
        .option("multiLine", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if infer:
        df = reader.option("inferSchema", True).csv(path)
        return normalize_columns(df)
    if header_names:
        names = CSV_HEADER.split(",")
        file_schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
        df = reader.option("enforceSchema", False).schema(file_schema).csv(path)
        return normalize_columns(df)
    return reader.option("enforceSchema", False).schema(RAW_SCHEMA).csv(path)


def normalize_columns(raw: DataFrame) -> DataFrame:
    """Rename export headers (``Content Rating``, ``Last Updated`` ...) to snake case."""
    mapping = dict(zip(CSV_HEADER.split(","), RAW_COLUMNS))
    renames = {c: mapping[c] for c in raw.columns if c in mapping and mapping[c] != c}
    return raw.withColumnsRenamed(renames) if renames else raw


def write_listings_csv(raw: DataFrame, path: str, mode: str = "error") -> None:
    """Write raw listings as CSV with the export header, keeping spaces and NULLs.

    Spark's CSV writer trims white space by default; that is switched off so a
    padded name survives a round trip.  NULL is written as an empty unquoted
    field and the empty string as ``""``.
    """
    names = CSV_HEADER.split(",")
    (
        raw.select([F.col(c).alias(n) for c, n in zip(RAW_COLUMNS, names)])
        .write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
        .csv(path)
    )
