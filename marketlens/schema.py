"""Column names and schemas shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The thirteen raw listing columns, in export order.
RAW_COLUMNS = [
    "app",
    "store_category",
    "rating",
    "reviews",
    "size",
    "installs",
    "type",
    "price",
    "content_rating",
    "genres",
    "last_updated",
    "current_ver",
    "android_ver",
]

# The CSV header of a listing export, one name per raw column, in order.
CSV_HEADER = (
    "App,Category,Rating,Reviews,Size,Installs,Type,Price,"
    "Content Rating,Genres,Last Updated,Current Ver,Android Ver"
)

# The seven raw columns whose values are checked against the junk list.
CHECKED_COLUMNS = [
    "rating",
    "reviews",
    "size",
    "installs",
    "type",
    "price",
    "content_rating",
]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

# Columns of the cleaned listing table, as every default report reads it.
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("app", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("reviews", T.LongType()),
        T.StructField("size_kb", T.DecimalType(18, 3)),
        T.StructField("installs", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("price", T.DecimalType(12, 2)),
        T.StructField("content_rating", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("version", T.StringType()),
    ]
)
CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]
STRICT_COLUMNS = CLEAN_COLUMNS + ["is_free", "updated_on"]

JUNK_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType(), False),
        T.StructField("value", T.StringType(), False),
        T.StructField("strict_only", T.BooleanType(), False),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("package", T.StringType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("op", T.StringType()),
    ]
    + [T.StructField(c, T.StringType()) for c in RAW_COLUMNS]
)
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]

LINES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
