"""The store's catalogue over time, from the change feed, and merged with the exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.parsers import parse_installs, parse_rating, parse_reviews, update_date
from marketlens.functions.text import name_key
from marketlens.operators.sequences import with_neighbors
from marketlens.schema import RAW_COLUMNS
from marketlens.streaming.feed import utc_date

# Blocks of days reach 2^21 days, which is past the year 5000.
DAY_LEVELS = 22


def live_catalogue_by_day(events: DataFrame) -> DataFrame:
    """Packages on the store and their installs, per category at the end of every day with an event.

    Each package's last event of a day is its state until its next such day.
    A state enters its category on its day and leaves it on the next one, so
    the category's figures are running sums of these changes.  Packages and
    categories have one row a day at most, which keeps their windows short.
    """
    state = F.struct("captured_at", "event_id", "op", "genres", parse_installs("installs").alias("installs"))
    daily = events.groupBy("package", utc_date("captured_at").alias("day")).agg(F.max(state).alias("state"))
    following = F.lead("day").over(Window.partitionBy("package").orderBy("day"))
    stays = daily.withColumn("until", following).where(F.col("state.op") == "upsert")
    enters, leaves = (F.struct(F.col(c).alias("day"), F.lit(sign).alias("sign")) for c, sign in (("day", 1), ("until", -1)))
    changes = stays.select("state", F.explode(F.array(enters, leaves)).alias("change")).where("change.day IS NOT NULL")
    sign, installs = F.col("change.sign"), F.col("state.installs")
    figures = {
        "packages": F.sum(sign),
        "known": F.sum(F.when(installs.isNotNull(), sign)),
        "installs": F.sum(sign * installs),
    }
    per_day = changes.groupBy(F.col("state.genres").alias("category"), F.col("change.day").alias("day")).agg(
        *[F.coalesce(total, F.lit(0)).alias(name) for name, total in figures.items()]
    )
    by_day = Window.partitionBy("category").orderBy("day")
    sums = {name: F.sum(name).over(by_day.rowsBetween(Window.unboundedPreceding, 0)) for name in figures}
    levels = per_day.select("category", "day", F.lead("day").over(by_day).alias("until"), *[c.alias(k) for k, c in sums.items()])
    # Days without a change keep the figures of the last one; days without any event are left out.
    days = events.select(utc_date("captured_at").alias("day")).distinct()
    end = F.coalesce(F.date_sub("until", 1), days.select(F.max("day")).scalar())
    held = levels.where("packages > 0").withColumn("day", F.explode(F.sequence("day", end)))
    total = F.when(F.col("known") > 0, F.col("installs")).alias("total_installs")
    return held.join(days, "day", "left_semi").select("day", "category", F.col("packages").alias("live_packages"), total)


def store_survival_per_category(events: DataFrame) -> DataFrame:
    """The share of a category's packages still listed after a number of days.

    A package enters with its first upsert and leaves with its first delete
    after it.  Those that stay count as long as they were observed, and drop
    out of the packages at risk without counting as removed.
    """
    point = F.struct("captured_at", "event_id")
    first = events.where(F.col("op") == "upsert").groupBy("package").agg(
        F.min(F.struct("captured_at", "event_id", "genres")).alias("first")
    )
    entered = first.select("package", F.struct("first.captured_at", "first.event_id").alias("entered"), F.col("first.genres").alias("category"))
    deletes = events.where(F.col("op") == "delete").select("package", point.alias("left"))
    gone = deletes.join(entered.select("package", "entered"), "package").where(F.col("left") > F.col("entered"))
    gone = gone.groupBy("package").agg(F.min("left").alias("left"))
    observed = events.select(F.max("captured_at")).scalar()
    lasted = F.unix_micros(F.coalesce("left.captured_at", observed)) - F.unix_micros("entered.captured_at")
    ages = entered.join(gone, "package", "left").select(
        "category", F.floor(lasted / F.lit(86_400_000_000)).cast("int").alias("age_days"), F.col("left").isNotNull().alias("removed")
    )
    counts = ages.groupBy("category", "age_days").agg(F.count("*").alias("n"), F.count_if("removed").alias("removed"))
    older = Window.partitionBy("category").orderBy(F.desc("age_days")).rowsBetween(Window.unboundedPreceding, 0)
    risks = counts.withColumn("at_risk", F.sum("n").over(older)).where("removed > 0")
    younger = Window.partitionBy("category").orderBy("age_days").rowsBetween(Window.unboundedPreceding, 0)
    stays = 1 - F.col("removed") / F.col("at_risk")
    return risks.select("category", "age_days", "at_risk", "removed", F.product(stays).over(younger).alias("survival"))


def _state_before(instant: Column) -> Column:
    """A package's latest event before an instant."""
    event = F.struct("captured_at", "event_id", "op", *RAW_COLUMNS)
    return F.max(F.when(F.col("captured_at") < instant, event))


def catalogue_changes_between_dates(events: DataFrame, start: str = "2018-04-01", end: str = "2018-10-01") -> DataFrame:
    """Packages added, removed or changed between two dates, both at 00:00 UTC, and the fields that differ."""
    instants = {"from": start, "to": end}
    states = events.groupBy("package").agg(
        *[_state_before(F.lit(f"{date}T00:00:00Z").cast("timestamp")).alias(name) for name, date in instants.items()]
    )
    listed = {name: F.coalesce(F.col(name)["op"] == "upsert", F.lit(False)) for name in instants}
    both = listed["from"] & listed["to"]
    differing = F.array_compact(F.array(*[F.when(~F.col("from")[c].eqNullSafe(F.col("to")[c]), F.lit(c)) for c in RAW_COLUMNS]))
    fields = F.when(both, differing).otherwise(F.array().cast("array<string>"))
    change = (
        F.when(both & (F.size(fields) > 0), "changed")
        .when(listed["to"] & ~listed["from"], "added")
        .when(listed["from"] & ~listed["to"], "removed")
    )
    ids = [F.when(listed[name], F.col(name)["event_id"]).alias(f"{name}_event_id") for name in instants]
    return states.select("package", change.alias("change"), fields.alias("changed_fields"), *ids).where("change IS NOT NULL")


def unified_app_catalogue(export: DataFrame, files: DataFrame, current: DataFrame) -> DataFrame:
    """One entry per app from the raw export, the rows of export files, and the feed's current listings.

    Names that differ only in case, padding or Unicode composition are one app.
    Installs and genres come from its most recently updated listings.  Rows are
    reduced per spelling and date first, so a hot name never meets in one task.
    """
    sources = {"export_rows": export, "file_rows": files, "feed_packages": current}
    rows = None
    for name, table in sources.items():
        part = table.where(F.col("app").isNotNull()).select("app", "last_updated", "installs", "genres", F.lit(name).alias("source"))
        rows = part if rows is None else rows.unionByName(part)
    counts = [F.count_if(F.col("source") == name).alias(name) for name in sources]
    spelled = rows.groupBy("app", update_date("last_updated").alias("updated_on")).agg(
        *counts, F.max(parse_installs("installs")).alias("installs"), F.collect_set("genres").alias("genres")
    )
    dated = spelled.withColumn("name_key", name_key("app")).groupBy("name_key", "updated_on").agg(
        *[F.sum(name).alias(name) for name in sources],
        F.max("installs").alias("installs"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("genres")))).alias("genres"),
    )
    latest = F.max(F.struct("updated_on", "installs", "genres")).alias("latest")
    return dated.groupBy("name_key").agg(*[F.sum(name).alias(name) for name in sources], latest).select("name_key", *sources, "latest.*")


def _day_blocks(first: Column, end: Column) -> Column:
    """Days from ``first`` to before ``end``, as the fewest blocks of 2^k days that start at a multiple of 2^k."""
    blocks = []
    for k in range(DAY_LEVELS):
        low, high = F.shiftright(first + F.lit((1 << k) - 1), k), F.shiftright(end, k)
        odd_low, odd_high = low.bitwiseAND(F.lit(1)), high.bitwiseAND(F.lit(1))
        for wanted, block in (((odd_low == 1) & (low < high), low), ((odd_high == 1) & (low + odd_low < high), high - 1)):
            blocks.append(F.when(wanted, F.struct(F.lit(k).alias("level"), block.alias("block"))))
    return F.array_compact(F.array(*blocks))


def daily_top_charts(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most installed packages of every category at the end of every day, and their ranks the day before.

    A package keeps its state until its next event.  Its stay is cut into a few
    blocks of days, and only the leaders of each block are spread over its
    days: whoever leads on a day also leads in the block that covers it.
    """
    figures = [parse_installs("installs").alias("installs"), parse_reviews("reviews").alias("reviews")]
    state = F.struct("captured_at", "event_id", "op", "genres", *figures)
    day = F.unix_date(utc_date("captured_at"))
    daily = events.groupBy("package", day.alias("first")).agg(F.max(state).alias("state"))
    # Plain columns from here on: Spark loses track of nested ones between a generator and a group limit.
    daily = daily.select("package", "first", "state.*")
    following = F.lead("first").over(Window.partitionBy("package").orderBy("first"))
    days = events.select(day.alias("day")).distinct()
    end = F.coalesce("until", days.select(F.max("day") + 1).scalar())
    stays = daily.withColumn("until", following).where(F.col("op") == "upsert")
    blocks = stays.select(
        F.col("genres").alias("category"),
        "package",
        "installs",
        "reviews",
        F.inline(_day_blocks(F.col("first"), end)),
    )
    order = [F.desc_nulls_last("installs"), F.desc_nulls_last("reviews"), F.asc("package")]

    def leaders(rows: DataFrame, *keys: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("category", *keys).orderBy(*order))
        return rows.withColumn("rank", place).where(F.col("rank") <= n)

    start, length = (F.call_function("shiftleft", c, F.col("level")) for c in (F.col("block"), F.lit(1)))
    spread = leaders(blocks, "level", "block").withColumn("day", F.explode(F.sequence(start, start + length - 1)))
    # One row a day: each day with events, and the one before it.
    known = days.withColumn("day_before", F.lag("day").over(Window.orderBy("day")))
    charts = leaders(spread.join(known, "day"), "day")
    earlier = Window.partitionBy("category", "package").orderBy("day")
    previous = F.when(F.lag("day").over(earlier) == F.col("day_before"), F.lag("rank").over(earlier))
    return charts.select(
        F.date_from_unix_date("day").alias("day"), "category", "rank", "package", "installs", previous.alias("previous_rank")
    )


def release_rating_effect(events: DataFrame) -> DataFrame:
    """Every release of an app with its mean user rating and that of the release before.

    A release is an unbroken run of observations with the same version.  Runs
    are first found within each day.  Only the first and last run of a day can
    go on in another one, so just these meet in a window per package.
    """
    seen = events.where((F.col("op") == "upsert") & (F.col("current_ver") != "Varies with device"))
    rating = parse_rating("rating")
    seen = seen.select(
        "package",
        F.struct("captured_at", "event_id").alias("at"),
        F.col("current_ver").alias("version"),
        F.when(rating.between(1, 5), rating).alias("rating"),
        utc_date("captured_at").alias("day"),
    )
    in_day = Window.partitionBy("package", "day").orderBy("at")
    starts = F.coalesce(F.lag("version").over(in_day) != F.col("version"), F.lit(True))
    numbered = seen.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(in_day))

    def figures(observations: Column, total: Column, rated: Column) -> list[Column]:
        sums = {"observations": observations, "total": total, "rated": rated}
        return [F.min("at").alias("at"), *[F.sum(c).alias(name) for name, c in sums.items()]]

    runs = numbered.groupBy("package", "day", "run", "version").agg(
        *figures(F.lit(1), F.col("rating"), F.col("rating").isNotNull().cast("int"))
    )
    at_edge = (F.col("run") == 1) | (F.col("run") == F.max("run").over(Window.partitionBy("package", "day")))
    runs = runs.withColumn("at_edge", at_edge)
    by_time = Window.partitionBy("package").orderBy("at")
    goes_on = (F.lag("day").over(by_time) != F.col("day")) & (F.lag("version").over(by_time) == F.col("version"))
    edges = runs.where("at_edge").withColumn("starts", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    edges = edges.withColumn("release", F.sum("starts").over(by_time)).groupBy("package", "release", "version")
    whole = edges.agg(*figures(F.col("observations"), F.col("total"), F.col("rated"))).drop("release")
    releases = whole.unionByName(runs.where("NOT at_edge").select(*whole.columns)).select(
        "package",
        F.col("at.event_id").alias("first_event_id"),
        F.col("at.captured_at").alias("released_at"),
        "version",
        "observations",
        F.try_divide("total", "rated").alias("rating"),
    )
    linked = with_neighbors(releases, key="package", time_col="released_at", tiebreak="first_event_id", prev_cols=["rating"])
    return linked.select(*releases.columns, F.col("prev_rating").alias("previous_rating"))
