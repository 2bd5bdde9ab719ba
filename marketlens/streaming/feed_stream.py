"""Structured Streaming ingestion of the listing change feed.

One streaming query reads the feed with a declared schema and hands each
micro-batch to ``foreachBatch``.  Events that an earlier batch landed are
dropped, so a copy that arrives in a later micro-batch or after a restart
changes nothing; copies within a batch meet in the shuffle that the event log
is written from.  Each batch writes:

* ``events/batch=<id>``: valid events (package and capture time present);
* ``quarantine/batch=<id>``: events without one of them, with the reason;
* ``current_log/batch=<id>``: each touched package's latest event of the batch;
* ``intervals/batch=<id>``: the validity intervals that the batch's events
  begin or end, so a late event closes an older interval anew;
* ``changes/batch=<id>``: what each of the batch's events changed for its
  package, and anew for the event right after it;
* ``live_report/batch=<id>``: installs per category over the current listings,
  updated incrementally: the previous version plus, for each touched
  package, its new current state minus its state before the batch.

The event and change logs are partitioned by a hash bucket of the package,
so the per-batch reads for touched packages prune to their buckets.

Each folder is written with ``overwrite``: if a micro-batch is replayed after
a failure it rewrites the same folder with the same rows, so the sink is
exactly-once together with the checkpoint.  The readers below resolve the
tables from those folders: the current listings are the latest change per
package (an associative ``max``), intervals and changes the newest version per event.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.schema import FEED_SCHEMA, RAW_COLUMNS
from marketlens.session import adaptive_execution
from marketlens.streaming.feed import (
    event_changes,
    history_intervals,
    is_valid_event,
    latest_per_package,
    quarantine_reason,
)


def feed_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The feed as a stream of Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


@dataclass(frozen=True)
class FeedTables:
    """Folder layout of the tables the feed job maintains."""

    root: str

    def path(self, table: str, batch_id: int | None = None) -> str:
        base = f"{self.root}/{table}"
        return base if batch_id is None else f"{base}/batch={batch_id}"


# Number of hash buckets that partition the event and change logs by package.
PACKAGE_BUCKETS = 64


def package_bucket(buckets: int = PACKAGE_BUCKETS) -> F.Column:
    """Hash bucket of the package, the partition column of the logs."""
    return F.pmod(F.xxhash64("package"), F.lit(buckets)).cast("int")


def _write_buckets(rows: DataFrame, path: str, order: str, buckets: int = PACKAGE_BUCKETS) -> None:
    """Write distinct rows partitioned by package bucket, in few files.

    Ranges of (bucket, ``order``) give each task neighbouring buckets, so there are about as many
    files as buckets and tasks together, and a bucket with a hot package is split over several tasks.
    Copies of a row are in one range, so they are dropped without another shuffle.
    """
    rows = rows.withColumn("bucket", package_bucket(buckets)).repartitionByRange("bucket", order).distinct()
    rows.write.mode("overwrite").partitionBy("bucket").parquet(path)


def _read(spark: SparkSession, path: str, upto: int | None = None, before: int | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    if upto is not None:
        df = df.where(F.col("batch") <= F.lit(upto))
    if before is not None:
        df = df.where(F.col("batch") < F.lit(before))
    return df


def read_events(spark: SparkSession, tables: FeedTables, upto: int | None = None) -> DataFrame:
    """All valid, distinct events landed so far."""
    return _read(spark, tables.path("events"), upto).drop("batch", "bucket")


def read_quarantine(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Quarantined events: event id, arrival time and reason."""
    return _read(spark, tables.path("quarantine")).drop("batch")


def _newest_snapshot(spark: SparkSession, tables: FeedTables, upto: int | None) -> int | None:
    try:
        snapshots = _read(spark, tables.path("current_snapshot"), upto)
        return snapshots.select(F.max("batch")).first()[0]
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error):
            return None
        raise


def current_changes(spark: SparkSession, tables: FeedTables, upto: int | None = None) -> DataFrame:
    """Latest-change rows per package: the newest snapshot plus the log batches after it.

    Rows keep their ``batch`` (a snapshot's rows carry the batch it covers)
    and ``bucket`` columns; the latest change per package over these rows is
    the current state.
    """
    snapshot = _newest_snapshot(spark, tables, upto)
    log = _read(spark, tables.path("current_log"), upto)
    if snapshot is None:
        return log
    later = log.where(F.col("batch") > F.lit(snapshot))
    base = _read(spark, tables.path("current_snapshot")).where(F.col("batch") == F.lit(snapshot))
    return base.unionByName(later)


def compact_current_listings(spark: SparkSession, tables: FeedTables, upto: int | None = None) -> int | None:
    """Write a snapshot of the latest change per package up to batch ``upto`` (default: all).

    Later reads start from the newest snapshot and skip older log batches by
    partition pruning.  Run it while the feed job is stopped; returns the
    batch the snapshot covers, or None when nothing has landed yet.
    """
    changes = current_changes(spark, tables, upto)
    last = changes.select(F.max("batch")).first()[0]
    if last is None:
        return None
    latest = latest_per_package(changes.drop("batch", "bucket"))
    _write_buckets(latest, tables.path("current_snapshot", last), "package")
    return last


def read_current_listings(spark: SparkSession, tables: FeedTables, upto: int | None = None) -> DataFrame:
    """Current listings: each package's latest event if it is an upsert."""
    changes = current_changes(spark, tables, upto).drop("batch", "bucket")
    return _current(latest_per_package(changes))


def _current(latest: DataFrame) -> DataFrame:
    return latest.where(F.col("op") == F.lit("upsert")).select(
        "package", "event_id", "captured_at", *RAW_COLUMNS
    )


def read_intervals(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Validity intervals, each event in its most recently written version."""
    versions = _read(spark, tables.path("intervals"))
    cols = ["package", "op", "valid_from", "valid_to", "is_current"]
    newest = versions.groupBy("event_id").agg(
        F.max(F.struct(F.col("batch"), *[F.col(c) for c in cols])).alias("_v")
    )
    return newest.select("_v.package", "event_id", *[f"_v.{c}" for c in cols[1:]])


def read_change_log(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """What happened to each package: one row per event and thing that it changed."""
    cols = ["package", "changed_at", "changes"]
    newest = _read(spark, tables.path("changes")).groupBy("event_id").agg(F.max(F.struct("batch", *cols)).alias("_v"))
    return newest.select("_v.package", "event_id", "_v.changed_at", F.inline("_v.changes"))


# Running sums kept per category by the live report.
_REPORT_SCHEMA = "category string, packages bigint, installs_sum bigint, installs_known bigint"


def read_live_report(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """The latest version of the installs-per-category report."""
    report = _read(spark, tables.path("live_report"))
    last = report.select(F.max("batch")).scalar()
    latest = report.where(F.col("batch") == last)
    return latest.select(
        "category",
        "packages",
        F.when(F.col("installs_known") > 0, F.col("installs_sum")).alias("total_installs"),
    )


def _report_terms(changes: DataFrame, sign: int) -> DataFrame:
    """What each package's latest change, if an upsert, adds to the sums of its category."""
    from marketlens.functions.parsers import parse_installs

    installs = parse_installs("installs")
    latest = latest_per_package(changes, "genres", "installs")
    return latest.where(F.col("op") == F.lit("upsert")).select(
        F.col("genres").alias("category"),
        F.lit(sign).cast("bigint").alias("packages"),
        (F.coalesce(installs, F.lit(0)) * F.lit(sign)).alias("installs_sum"),
        (installs.isNotNull().cast("bigint") * F.lit(sign)).alias("installs_known"),
    )


def _previous_report(spark: SparkSession, tables: FeedTables, batch_id: int) -> DataFrame:
    try:
        versions = _read(spark, tables.path("live_report"), before=batch_id)
        last = versions.select(F.max("batch")).first()[0]
    except Exception as error:
        if "PATH_NOT_FOUND" not in str(error) and "Path does not exist" not in str(error):
            raise
        last = None
    if last is None:
        return spark.createDataFrame([], _REPORT_SCHEMA)
    return versions.where(F.col("batch") == F.lit(last)).select(
        "category", "packages", "installs_sum", "installs_known"
    )


def _landed_ids(spark: SparkSession, tables: FeedTables, before: int) -> DataFrame | None:
    """Ids of all events in the batches before ``before``, quarantined ones included; None if there is none."""
    if before == 0:
        return None
    return (
        _read(spark, tables.path("events"), before=before)
        .select("event_id")
        .unionByName(_read(spark, tables.path("quarantine"), before=before).select("event_id"))
    )


def _process_batch(tables: FeedTables, history_bucket: str, buckets: int, deduplicated: bool):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if deduplicated:
            batch = batch.persist()
        try:
            # Landed events count too: those of the batch's packages are sorted again with it.
            landed = _landed_ids(spark, tables, batch_id)
            rows = batch.count() + (landed.count() if landed is not None else 0)
            if landed is not None and not deduplicated:
                batch = batch.join(landed, "event_id", "left_anti")
            with adaptive_execution(spark, rows):
                update(spark, batch, batch_id)
        finally:
            batch.unpersist()

    def update(spark: SparkSession, batch: DataFrame, batch_id: int) -> None:
        _write_buckets(batch.where(is_valid_event()), tables.path("events", batch_id), "event_id", buckets)
        batch.where(~is_valid_event()).select(
            "event_id", "ingested_at", quarantine_reason().alias("reason")
        ).distinct().write.mode("overwrite").parquet(tables.path("quarantine", batch_id))
        # Read back, a package's events lie in few files, so each task can reduce them before a shuffle.
        events = _read(spark, tables.path("events"), upto=batch_id).withColumn("is_new", F.col("batch") == batch_id)
        valid = events.where(F.col("batch") == batch_id)
        _write_buckets(latest_per_package(valid), tables.path("current_log", batch_id), "package", buckets)

        touched = valid.select("package", "bucket").distinct()
        # The batch's own events all belong to touched packages; only earlier ones are looked up.
        earlier = events.where(F.col("batch") < batch_id).join(touched, ["package", "bucket"], "left_semi")
        history = valid.unionByName(earlier).drop("batch", "bucket")
        for table, view in (("intervals", history_intervals), ("changes", event_changes)):
            rows = view(history, bucket=history_bucket, new="is_new")
            rows.write.mode("overwrite").parquet(tables.path(table, batch_id))

        log = current_changes(spark, tables, upto=batch_id)
        log = log.join(touched, ["package", "bucket"], "left_semi")
        before = log.where(F.col("batch") < F.lit(batch_id))
        delta = _report_terms(log, 1).unionByName(_report_terms(before, -1))
        merged = (
            _previous_report(spark, tables, batch_id)
            .unionByName(delta)
            .groupBy("category")
            .agg(
                F.sum("packages").alias("packages"),
                F.sum("installs_sum").alias("installs_sum"),
                F.sum("installs_known").alias("installs_known"),
            )
            .where(F.col("packages") > 0)
        )
        merged.write.mode("overwrite").parquet(tables.path("live_report", batch_id))

    return process


def start_feed_ingest(
    stream: DataFrame,
    tables: FeedTables,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    dedup_horizon: str | None = None,
    history_bucket: str = "day",
    buckets: int = PACKAGE_BUCKETS,
) -> StreamingQuery:
    """Start the feed job; returns the running query.

    ``dedup_horizon`` (for example ``"14 days"``) deduplicates with state
    that a watermark on the arrival time bounds.  It suits feeds whose files
    land roughly in arrival order: an event that arrives more than the
    horizon behind the newest arrival seen is dropped as late.  Left unset,
    each batch is compared with the ids of all landed events, which is exact
    for any delivery order and keeps no state in memory.
    """
    if dedup_horizon:
        stream = stream.withWatermark("ingested_at", dedup_horizon).dropDuplicatesWithinWatermark(
            ["event_id"]
        )
    writer = (
        stream.writeStream.foreachBatch(_process_batch(tables, history_bucket, buckets, bool(dedup_horizon)))
        .option("checkpointLocation", checkpoint)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_feed_ingest(stream: DataFrame, tables: FeedTables, checkpoint: str, **options) -> FeedTables:
    """Run the feed job until the available input is processed."""
    # New files are split by the settings of the session that the stream was made in, not of the batch's own.
    with adaptive_execution(stream.sparkSession):
        query = start_feed_ingest(stream, tables, checkpoint, available_now=True, **options)
        query.awaitTermination()
    return tables


def windowed_counts_with_watermark(
    stream: DataFrame,
    window: str = "1 hour",
    delay: str = "2 hours",
) -> DataFrame:
    """Hourly event-time windows of valid upserts per category, in append mode.

    The watermark on ``captured_at`` trails the latest capture time by
    ``delay``: a window is emitted once the watermark passes its end, and an
    event captured before the watermark is dropped as too late (Spark applies
    the late-event threshold of the previous micro-batch).  Redeliveries are
    removed within the same watermark.
    """
    events = (
        stream.where(is_valid_event() & (F.col("op") == F.lit("upsert")))
        .withWatermark("captured_at", delay)
        .dropDuplicatesWithinWatermark(["event_id"])
    )
    counts = events.groupBy(F.window("captured_at", window), F.col("genres").alias("category")).agg(
        F.count(F.lit(1)).alias("events")
    )
    return counts.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "category",
        "events",
    )
