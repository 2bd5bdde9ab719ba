"""Batch views of the listing change feed.

The feed delivers crawler observations, some more than once (a redelivery
repeats the whole row) and some late.  ``distinct_events`` keeps one row per
event id; ``valid_events`` those with a package and a capture time.  The
reports below are the batch form of what the streaming jobs maintain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.sequences import with_neighbors
from marketlens.schema import RAW_COLUMNS


def utc_date(c: str) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(c)) / F.lit(86_400_000_000)).cast("int"))


def distinct_events(feed: DataFrame, *columns: str) -> DataFrame:
    """One row per event id, with all columns or with the id and ``columns``.

    A redelivery repeats the whole row, so ``distinct`` keeps one row per
    event id; it plans as a hash aggregate with map-side combining.  Spark
    can't drop columns that a ``distinct`` compares, so a report that names
    its columns reads and shuffles only these.
    """
    return (feed.select("event_id", *columns) if columns else feed).distinct()


def is_valid_event() -> F.Column:
    """An event can be applied when it names a package and a capture time."""
    return F.col("package").isNotNull() & F.col("captured_at").isNotNull()


def valid_events(feed: DataFrame, *columns: str) -> DataFrame:
    """Distinct events that carry both a package and a capture time.

    With ``columns``, these are returned beside the event id, package and
    capture time; else all are.
    """
    return distinct_events(feed, *(["package", "captured_at", *columns] if columns else [])).where(is_valid_event())


def quarantine_reason() -> F.Column:
    """Why an event is quarantined: ``no_package`` first, else ``no_capture_time``."""
    return F.when(F.col("package").isNull(), F.lit("no_package")).when(
        F.col("captured_at").isNull(), F.lit("no_capture_time")
    )


def feed_quarantine(feed: DataFrame) -> DataFrame:
    """Distinct events without a package or capture time, with the reason."""
    events = distinct_events(feed, "package", "captured_at", "ingested_at").where(~is_valid_event())
    return events.select("event_id", "ingested_at", quarantine_reason().alias("reason"))


def latest_per_package(events: DataFrame, *columns: str) -> DataFrame:
    """Each package's latest event by (captured_at, event_id), as one aggregate.

    ``max`` over a struct led by the ordering columns picks the latest row
    with partial aggregation, so a hot package is reduced inside each task.
    With ``columns``, only these listing columns are read and shuffled.
    """
    latest = F.max(
        F.struct(
            F.col("captured_at"),
            F.col("event_id"),
            F.col("op"),
            *[F.col(c) for c in columns or RAW_COLUMNS],
        )
    ).alias("_latest")
    return events.groupBy("package").agg(latest).select("package", "_latest.*")


def current_listings(events: DataFrame) -> DataFrame:
    """Packages whose latest event is an upsert, with that event's listing fields."""
    latest = latest_per_package(events)
    return latest.where(F.col("op") == F.lit("upsert")).select(
        "package", "event_id", "captured_at", *RAW_COLUMNS
    )


def history_intervals(events: DataFrame, bucket: str = "day", new: str | None = None) -> DataFrame:
    """Every event as a validity interval up to the package's next event.

    ``new`` may name a boolean column that marks new events; then only
    intervals that these events begin or end are returned.
    """
    marks = [new] if new else []
    linked = with_neighbors(
        events.select("package", "event_id", "op", "captured_at", *marks),
        key="package",
        time_col="captured_at",
        tiebreak="event_id",
        next_cols=["captured_at", *marks],
        bucket=bucket,
    )
    if new:
        linked = linked.where(F.col(new) | F.coalesce(F.col(f"next_{new}"), F.lit(False)))
    return linked.select(
        "package",
        "event_id",
        "op",
        F.col("captured_at").alias("valid_from"),
        F.col("next_captured_at").alias("valid_to"),
        (F.col("next_captured_at").isNull() & (F.col("op") == F.lit("upsert"))).alias("is_current"),
    )


def event_changes(events: DataFrame, bucket: str = "day", new: str | None = None) -> DataFrame:
    """What each event changed for its package: ``(package, event_id, changed_at, changes)``.

    ``changes`` holds ``listed``, ``removed``, or one entry per listing column
    that differs from the package's previous event; it is empty if nothing
    changed.  ``new`` may name a boolean column that marks new events; then only
    these and the events right after them are returned.
    """
    marks = [new] if new else []
    compared = ["op", *RAW_COLUMNS]
    linked = with_neighbors(
        events.select("package", "event_id", "captured_at", *compared, *marks),
        key="package",
        time_col="captured_at",
        tiebreak="event_id",
        prev_cols=[*compared, *marks],
        bucket=bucket,
    )
    if new:
        linked = linked.where(F.col(new) | F.coalesce(F.col(f"prev_{new}"), F.lit(False)))

    def entry(change: str, old: F.Column, value: F.Column) -> F.Column:
        return F.struct(F.lit(change).alias("change"), old.alias("old_value"), value.alias("new_value"))

    nothing = F.lit(None).cast("string")
    now, before = F.col("op") == "upsert", F.coalesce(F.col("prev_op") == "upsert", F.lit(False))
    fields = [
        F.when(now & before & ~F.col(c).eqNullSafe(F.col(f"prev_{c}")), entry(c, F.col(f"prev_{c}"), F.col(c)))
        for c in RAW_COLUMNS
    ]
    moves = [
        F.when(now & ~before, entry("listed", nothing, nothing)),
        F.when(~now & before, entry("removed", nothing, nothing)),
    ]
    changes = F.array_compact(F.array(*moves, *fields))
    return linked.select("package", "event_id", F.col("captured_at").alias("changed_at"), changes.alias("changes"))


def feed_daily_category_counts(events: DataFrame) -> DataFrame:
    """Per capture day (UTC) and genres text: upsert events and distinct packages."""
    upserts = events.where(F.col("op") == F.lit("upsert"))
    return upserts.groupBy(
        utc_date("captured_at").alias("day"), F.col("genres").alias("category")
    ).agg(F.count(F.lit(1)).alias("events"), F.count_distinct("package").alias("packages"))


def feed_version_changes(events: DataFrame, bucket: str = "day") -> DataFrame:
    """Per package: upserts, version changes between consecutive upserts, first and last seen."""
    upserts = events.where(F.col("op") == F.lit("upsert")).select(
        "package", "event_id", "captured_at", "current_ver"
    )
    linked = with_neighbors(
        upserts,
        key="package",
        time_col="captured_at",
        tiebreak="event_id",
        prev_cols=["current_ver"],
        bucket=bucket,
    )
    changed = F.col("has_prev") & ~F.col("current_ver").eqNullSafe(F.col("prev_current_ver"))
    return linked.groupBy("package").agg(
        F.count(F.lit(1)).alias("upserts"),
        F.count_if(changed).alias("version_changes"),
        F.min("captured_at").alias("first_seen"),
        F.max("captured_at").alias("last_seen"),
    )


def feed_duplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Per arrival day: rows delivered, distinct events, events delivered more than once."""
    per_event = feed.groupBy(utc_date("ingested_at").alias("day"), "event_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_event.groupBy("day").agg(
        F.sum("n").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("n") > 1).alias("redelivered_events"),
    )


def feed_late_arrivals(events: DataFrame, late_after_seconds: float = 86_400.0) -> DataFrame:
    """Per capture day: events, events later than ``late_after_seconds``, largest delay."""
    delay = (F.unix_micros("ingested_at") - F.unix_micros("captured_at")).cast("double") / F.lit(1e6)
    return (
        events.withColumn("_delay", delay)
        .groupBy(utc_date("captured_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("_delay") > F.lit(late_after_seconds)).alias("late_events"),
            F.max("_delay").alias("max_delay_seconds"),
        )
    )


def live_installs_per_category(current: DataFrame) -> DataFrame:
    """Per genres text over current listings: packages and summed installs."""
    from marketlens.functions.parsers import parse_installs

    return current.groupBy(F.col("genres").alias("category")).agg(
        F.count(F.lit(1)).alias("packages"),
        F.sum(parse_installs("installs")).alias("total_installs"),
    )


def feed_category_moves(events: DataFrame, bucket: str = "day") -> DataFrame:
    """Per package: upserts and how often its genres text changed between consecutive upserts.

    Consecutive upserts are ordered by (captured_at, event_id); NULL equals
    NULL and differs from any text.  ``last_category`` is the genres text of
    the package's latest upsert.
    """
    upserts = events.where(F.col("op") == F.lit("upsert")).select(
        "package", "event_id", "captured_at", "genres"
    )
    linked = with_neighbors(
        upserts, key="package", time_col="captured_at", tiebreak="event_id", prev_cols=["genres"], bucket=bucket
    )
    moved = F.col("has_prev") & ~F.col("genres").eqNullSafe(F.col("prev_genres"))
    latest = F.max(F.struct("captured_at", "event_id", "genres"))
    return linked.groupBy("package").agg(
        F.count(F.lit(1)).alias("upserts"),
        F.count_if(moved).alias("category_moves"),
        latest["genres"].alias("last_category"),
    )
