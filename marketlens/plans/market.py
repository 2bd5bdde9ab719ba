"""Market views of cleaned listings: odd review counts, concentration, naming, imitation and reach."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.text import name_key
from marketlens.operators.ranking import ratio, with_running_total
from marketlens.operators.shares import reach_shares, value_range
from marketlens.session import checkpoint_root

# A word of an app name: letters, combining marks and decimal digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"
# Names are looked up by their first words, this many at most, before they are compared whole.
LOOKUP_WORDS = 16
# One to three numbers, such as 4, 4.1 or 4.0.3.
ANDROID_VERSION = r"[0-9]{1,4}(?:\.[0-9]{1,4}){0,2}"
COMPARED_FIELDS = ["rating", "reviews", "size_kb", "installs", "price", "year"]


def suspicious_review_counts(apps: DataFrame, reach: int = 3) -> DataFrame:
    """Listings with far more reviews than others of the same install count, a sign of bought reviews.

    The limit is the upper quartile plus ``reach`` times the distance between
    the quartiles, which are values that occur.  Repeated listings count each time.
    """
    rated = apps.where(F.col("reviews").isNotNull())
    counts = rated.groupBy(F.col("installs").alias("group"), F.col("reviews").alias("value")).agg(F.count("*").alias("n"))
    quartiles = reach_shares(counts, [25, 75], F.col("n")).groupBy("group")
    limits = quartiles.agg(F.min("value").alias("q1"), F.max("value").alias("q3")).select(
        F.col("group").alias("installs"), (F.col("q3") + reach * (F.col("q3") - F.col("q1"))).alias("review_limit")
    )
    odd = rated.join(limits, "installs").where(F.col("reviews") > F.col("review_limit"))
    return odd.select("app", "category", "installs", "reviews", "review_limit")


def install_concentration_per_category(apps: DataFrame, percent: int = 80) -> DataFrame:
    """How far a few apps dominate each category's installs.

    ``concentration`` is the sum of the squared shares of all apps.
    ``apps_for_<percent>_percent`` is the least number of apps that together
    hold that share, the largest first.
    """
    sums = apps.where(F.col("installs") > 0).groupBy("category", "app").agg(F.sum("installs").alias("value"))
    counts = sums.groupBy(F.col("category").alias("group"), "value").agg(F.count("*").alias("n"))
    value = F.col("value").cast("double")
    whole = counts.groupBy(F.col("group").alias("category")).agg(
        F.sum("n").alias("apps"),
        ratio(F.max("value"), F.sum(F.col("value") * F.col("n"))).alias("top_share"),
        F.try_divide(F.sum(value * value * F.col("n")), F.pow(F.sum(value * F.col("n")), 2.0)).alias("concentration"),
    )
    weight = F.col("value").cast("decimal(20,0)") * F.col("n")
    missing = percent * F.col("weight_all") - 100 * F.col("weight_before")
    more = F.ceil(missing / (100 * F.col("value")))
    few = reach_shares(counts, [percent], weight, descending=True).select(
        "group", (F.col("items_before") + more).cast("bigint").alias(f"apps_for_{percent}_percent")
    )
    joined = whole.join(few, F.col("category").eqNullSafe(F.col("group")))
    return joined.select("category", "apps", "top_share", "concentration", f"apps_for_{percent}_percent")


def category_name_words(apps: DataFrame) -> DataFrame:
    """Words of app names per category, with how typical of it they are.

    Names that differ only in case, padding or Unicode composition are one
    entry of their category.  ``lift`` divides the share of the category's
    entries that have the word by the share of all entries that have it.
    """
    named = apps.where(F.col("app").isNotNull()).select("category", "app").distinct()
    entries = named.select("category", name_key("app").alias("name")).distinct()
    found = F.array_distinct(F.regexp_extract_all("name", F.lit(WORD), 0))
    # Entries without a word count in the totals, under a NULL word.
    counts = entries.select("category", F.explode_outer(found).alias("word")).groupBy("category", "word")
    counts = counts.agg(F.count("*").alias("entries")).where("word IS NOT NULL")
    sizes = entries.groupBy(F.col("category").alias("of")).agg(F.count("*").alias("size"))
    spread = counts.groupBy("word").agg(F.sum("entries").alias("everywhere"))
    everything = sizes.select(F.sum("size")).scalar()
    joined = counts.join(spread, "word").join(sizes, F.col("category").eqNullSafe(F.col("of")))
    lift = ratio(F.col("entries"), F.col("size")) / ratio(F.col("everywhere"), everything)
    return joined.select("category", "word", "entries", lift.alias("lift"))


def copycat_apps(apps: DataFrame) -> DataFrame:
    """Apps whose name contains the whole name of a more installed app of two words or more.

    Names that differ only in case, padding or Unicode composition are one
    app.  Every run of a name's words is looked up among the names of other
    apps; runs stop at ``LOOKUP_WORDS`` words, beyond which the names found are
    compared whole.  So a long name costs work in proportion to its length.
    """
    spelled = apps.where(F.col("app").isNotNull()).groupBy("app").agg(F.sum("installs").alias("installs"))
    named = spelled.groupBy(name_key("app").alias("name_key")).agg(F.sum("installs").alias("installs"))
    named = named.withColumn("words", F.regexp_extract_all("name_key", F.lit(WORD), 0)).where(F.size("words") >= 2)

    def run(start: Column, length: Column) -> Column:
        return F.xxhash64(F.array_join(F.slice("words", start, length), " "))

    def runs_from(start: Column) -> Column:
        longest = F.least(F.lit(LOOKUP_WORDS), F.size("words") - start + 1)
        return F.transform(F.sequence(F.lit(2), longest), lambda length: run(start, length))

    runs = F.flatten(F.transform(F.sequence(F.lit(1), F.size("words") - 1), runs_from))
    padded = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    copies = named.select("name_key", "installs", padded.alias("text"), F.explode(F.array_distinct(runs)).alias("run"))
    originals = named.select(
        F.col("name_key").alias("original_key"),
        F.col("installs").alias("original_installs"),
        padded.alias("original_text"),
        run(F.lit(1), F.lit(LOOKUP_WORDS)).alias("run"),
    )
    contained = F.contains(F.col("text"), F.col("original_text"))
    found = copies.join(originals, "run").where((F.col("original_installs") > F.col("installs")) & contained)
    return found.select("name_key", "installs", "original_key", "original_installs")


def _version_number(text: Column) -> Column:
    """A version as one number that keeps the order of versions."""
    parts = F.split(text, r"\.")
    numbers = [F.coalesce(F.get(parts, F.lit(k)).cast("bigint"), F.lit(0)) for k in range(3)]
    return (numbers[0] * 10_000 + numbers[1]) * 10_000 + numbers[2]


def android_version_reach(listings: DataFrame) -> DataFrame:
    """How many listings of each category run on each Android version that any listing names.

    ``listings`` has the raw columns ``genres`` and ``android_ver``.  "4.1 and
    up" and "4.0.3 - 7.1.1" are understood; listings with another text are left
    out.  Listings are counted per range of versions first.  A range adds to its category at its first version and
    is taken off after its last, so the counts are running sums.
    """
    form = F.lit(rf"^({ANDROID_VERSION})(?: and up| - ({ANDROID_VERSION}))\z")
    known = listings.where(F.regexp_like("android_ver", form)).groupBy("genres", "android_ver").agg(F.count("*").alias("n"))
    ends = [F.regexp_extract("android_ver", rf"^({ANDROID_VERSION})(?: and up| - ({ANDROID_VERSION}))\z", k) for k in (1, 2)]
    first, last = _version_number(ends[0]), F.when(ends[1] != "", _version_number(ends[1]))
    ranges = known.select(
        F.col("genres").alias("category"), "n", F.least(first, last).alias("first"), F.when(last.isNotNull(), F.greatest(first, last)).alias("last")
    )
    named = ranges.select(F.explode(F.array("first", "last")).alias("number")).where("number IS NOT NULL").distinct()
    places = with_running_total(named.withColumn("one", F.lit(1)), "number", "one", "place").select("number", "place")

    def at(column: str, sign: int) -> DataFrame:
        place = F.col("place") + F.lit(0 if sign > 0 else 1)
        return ranges.join(places, F.col(column) == F.col("number")).select("category", place.alias("place"), (sign * F.col("n")).alias("n"))

    steps = at("first", 1).unionByName(at("last", -1)).groupBy("category", "place").agg(
        F.sum("n").alias("change"), F.sum(F.greatest("n", F.lit(0))).alias("added")
    )
    category = Window.partitionBy("category")
    by_place = category.orderBy("place")
    end = F.coalesce(F.lead("place").over(by_place) - 1, places.select(F.max("place")).scalar())
    levels = steps.select(
        "category",
        "place",
        end.alias("end"),
        F.sum("change").over(by_place).alias("listings"),
        F.sum("added").over(category).alias("all"),
    ).where((F.col("listings") > 0) & (F.col("place") <= F.col("end")))
    reached = levels.withColumn("place", F.explode(F.sequence("place", "end"))).join(places, "place")
    number = F.col("number")
    parts = [F.floor(number / 100_000_000), F.floor(number / 10_000) % 10_000, number % 10_000]
    version = F.concat_ws(".", *[part.cast("bigint").cast("string") for part in parts])
    return reached.select("category", version.alias("version"), "listings", ratio(F.col("listings"), F.col("all")).alias("share"))


def field_rank_correlations(apps: DataFrame) -> DataFrame:
    """Rank correlation of every two numeric fields, over the listings that have both.

    Equal values share the mean of their ranks.  Listings are counted per pair
    of values.  Ranks are running counts over ranges of values, and then inside
    each range, so no task sorts a whole column.
    """
    rating = F.when(F.col("rating").between(1, 5), F.col("rating"))
    fields = {c: rating if c == "rating" else F.col(c) for c in COMPARED_FIELDS}
    # Whole part and rest: one type that holds all fields without rounding large counts.
    values = apps.select(
        *[F.floor(v).cast("bigint").alias(c) for c, v in fields.items()],
        *[(v - F.floor(v)).cast("double").alias(f"{c}_rest") for c, v in fields.items()],
    )
    names = list(combinations(COMPARED_FIELDS, 2))
    pairs = F.array(
        *[
            F.struct(F.lit(k).alias("pair"), F.col(a).alias("a"), F.col(f"{a}_rest").alias("a_rest"), F.col(b).alias("b"), F.col(f"{b}_rest").alias("b_rest"))
            for k, (a, b) in enumerate(names)
        ]
    )
    counts = values.select(F.inline(pairs)).where("a IS NOT NULL AND b IS NOT NULL").groupBy("pair", "a", "a_rest", "b", "b_rest").agg(F.count("*").alias("n"))
    # Both ranks and their products start from these counts, the only step that reads all listings.
    checkpoint_root(apps.sparkSession)
    counts = counts.persist()

    def ranks(side: str) -> DataFrame:
        """Each value's mean rank, less the mean of all ranks."""
        value = [side, f"{side}_rest"]
        single = counts.groupBy("pair", *value).agg(F.sum("n").alias("same")).withColumn("range", value_range(F.col(side)))
        earlier = Window.partitionBy("pair").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        ranges = single.groupBy("pair", "range").agg(F.sum("same").alias("size")).select(
            "pair",
            "range",
            F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("below"),
            F.sum("size").over(Window.partitionBy("pair")).alias("all"),
        )
        inside = F.sum("same").over(Window.partitionBy("pair", "range").orderBy(*value))
        rank = F.col("below") + F.col("inside") - (F.col("same") - 1) / 2 - (F.col("all") + 1) / 2
        return single.withColumn("inside", inside).join(ranges, ["pair", "range"]).select("pair", *value, rank.alias(f"rank_{side}"))

    ranked = counts.join(ranks("a"), ["pair", "a", "a_rest"]).join(ranks("b"), ["pair", "b", "b_rest"])
    a, b, n = F.col("rank_a"), F.col("rank_b"), F.col("n")
    spread = F.sqrt(F.sum(n * a * a)) * F.sqrt(F.sum(n * b * b))
    found = ranked.groupBy("pair").agg(F.sum("n").alias("rows"), F.try_divide(F.sum(n * a * b), spread).alias("correlation"))
    listed = apps.sparkSession.createDataFrame([(k, *pair) for k, pair in enumerate(names)], "pair int, column_a string, column_b string")
    try:
        return listed.join(found, "pair", "left").select("column_a", "column_b", F.coalesce("rows", F.lit(0)).alias("rows"), "correlation").checkpoint()
    finally:
        counts.unpersist()
