"""Publishing the cleaned listings as a table partitioned by update year."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish_clean_listings(apps: DataFrame, path: str) -> DataFrame:
    """Publish ``apps`` under ``path``, partitioned by year; return the rows written per year.

    Each run writes a folder of its own and then names it as the current one,
    so readers see the old table or the new one, and a year that the new one
    lacks is gone.  A run that fails leaves the old table in place.  Earlier
    tables stay until whoever runs the store removes them.  Rows are clustered
    by year before the write, and a large year is split over several tasks.
    """
    spark = apps.sparkSession
    location = f"{path}/tables/{uuid.uuid4().hex}"
    apps.hint("rebalance", F.col("year")).write.partitionBy("year").parquet(location)
    current = spark.range(1).select(F.current_timestamp().alias("published_at"), F.lit(location).alias("location"))
    current.write.mode("append").parquet(f"{path}/versions")
    return read_published(spark, path).groupBy("year").agg(F.count("*").alias("rows_written")).orderBy("year")


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The table published last under ``path``."""
    latest = spark.read.parquet(f"{path}/versions").agg(F.max_by("location", "published_at")).first()[0]
    return spark.read.parquet(latest)
