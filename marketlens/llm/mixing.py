"""Mixing of sources to target weights by pivotal dependent rounding.

Each source has a target size.  Spread evenly, it asks for the same fractional
number of copies of each of its documents.  The whole part is taken as is.  The
fractions are rounded in pairs: two documents of similar size swap probability
at random until one of them reaches 0 or 1, so that sums hardly move and every
document keeps its expected number of copies.

Pairs are neighbours by size in random groups of documents of one source.  A
group leaves at most one open document; the open ones of many groups meet in
the next level of a reduction tree, until one is left, which a last draw
settles.  Groups are bounded, whatever the size of a source.

All draws follow from hashes of the documents, so reruns agree.  NULL is a
source like any other, and comes last.  NULL and blank texts have size 0 and
add nothing.  Rows equal in id, source and text are drawn apart by their place
in a group.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.session import checkpoint_root

# Weights of the sources in code point order, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
# Words the mix takes, as a share of all words, and the most copies of a document.
SHARE = 1.5
MOST_COPIES = 2.0
# Documents that meet in one group of the reduction tree.
GROUP_ROWS = 20_000


def target_sizes(sizes: list[int], weights: Iterable[float], share: float, most_copies: float) -> list[float]:
    """Targets by weight; what a source can't hold goes to the others by weight."""
    weights = np.array(list(weights), dtype=float)
    most = most_copies * np.array(sizes, dtype=float)
    targets = np.zeros(len(sizes))
    full = np.zeros(len(sizes), dtype=bool)
    left = share * float(sum(sizes))
    while not full.all() and left > 0:
        offer = np.where(full, 0.0, left * weights / weights[~full].sum())
        over = ~full & (offer > most)
        if not over.any():
            return list(np.where(full, targets, offer))
        targets[over] = most[over]
        left -= float(most[over].sum())
        full |= over
    return list(targets)


def _settle(chances: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Pivotal rounding along an ordered group; at most one entry stays strictly between 0 and 1."""
    out = chances.copy()
    open_at = -1
    for i in range(len(out)):
        if not 0 < out[i] < 1:
            continue
        if open_at < 0:
            open_at = i
            continue
        a, b = out[open_at], out[i]
        both = a + b
        if both <= 1:
            # One of the two gets everything.
            winner, loser = (i, open_at) if draws[i] * both < b else (open_at, i)
            out[winner], out[loser] = both, 0.0
            open_at = winner if both < 1 - 1e-12 else -1
        else:
            # One of the two becomes certain.
            winner, loser = (i, open_at) if draws[i] * (2 - both) < 1 - a else (open_at, i)
            out[winner], out[loser] = 1.0, both - 1
            open_at = loser if both - 1 > 1e-12 else -1
    return out


def round_chances(rows: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Round ``chance`` to 0 or 1 for ``(key, stratum, size, chance, draw)``, keeping sums by stratum.

    ``draw`` is a random number from 0 to 1 that follows from the row.
    """
    schema = rows.schema

    def settle(group: pd.DataFrame) -> pd.DataFrame:
        # Largest first, so that what stays open is small.
        group = group.sort_values(["size", "draw", "key"], ascending=False, kind="stable")
        group["chance"] = _settle(group["chance"].to_numpy(), group["draw"].to_numpy())
        return group

    is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
    largest = rows.groupBy("stratum").count().agg(F.max("count")).first()[0] or 0
    groups = -(-largest // group_rows)
    level = rows.groupBy("stratum", F.pmod("key", F.lit(max(1, groups)))).applyInPandas(settle, schema).checkpoint()
    done = level.where(~is_open)
    while groups > 1:
        groups = -(-groups // group_rows)
        level = level.where(is_open).groupBy("stratum", F.pmod("key", F.lit(groups))).applyInPandas(settle, schema)
        level = level.checkpoint()
        done = done.unionByName(level.where(~is_open))
    last = level.where(is_open).groupBy("stratum").applyInPandas(settle, schema)
    drawn = F.when(is_open, (F.col("draw") < F.col("chance")).cast("double")).otherwise(F.col("chance"))
    return done.unionByName(last.withColumn("chance", drawn))


def n_words(text: Column) -> Column:
    """Number of words, runs of characters other than ASCII white space."""
    text = F.coalesce(text, F.lit(""))
    return F.size(F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))).cast("long")


def _key(id_value: Column, source: Column, text: Column) -> Column:
    return F.xxhash64(id_value, source, text)


def plan_mix(
    documents: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most_copies: float = MOST_COPIES,
    seed: int = 0,
    group_rows: int = GROUP_ROWS,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns ``(id, size, source, source_size, target, copies, key)`` with one
    row per document.  The table of sources goes through the driver.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    given, source, text = F.col(id_column), F.col(source_column), F.col(text_column)
    key = _key(given, source, text)
    rows = documents.select(
        given.alias("id"), source.alias("source"), n_words(text).alias("size"), key.alias("key")
    ).checkpoint()
    found = rows.groupBy("source").agg(F.sum("size").alias("n")).collect()
    found.sort(key=lambda r: (r["source"] is None, str(r["source"])))
    sizes = [r["n"] for r in found]
    cycle = [weights[i % len(weights)] for i in range(len(found))]
    table = [
        (r["source"], i, r["n"], float(t), float(t) / r["n"] if r["n"] else 0.0)
        for i, (r, t) in enumerate(zip(found, target_sizes(sizes, cycle, share, most_copies), strict=True))
    ]
    kind = rows.schema["source"].dataType.simpleString()
    sources = spark.createDataFrame(table, f"_source {kind}, stratum long, source_size long, target double, rate double")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 11) / F.lit(float(1 << 53))
    asked = (
        rows.join(sources, rows["source"].eqNullSafe(sources["_source"]))
        .drop("_source")
        .withColumn("whole", F.floor("rate"))
        .withColumn("chance", F.when(F.col("size") > 0, F.col("rate") - F.col("whole")).otherwise(0.0))
        .withColumn("draw", draw)
    )
    return round_chances(asked, group_rows).select(
        "id", "size", "source", "source_size", "target", (F.col("whole") + F.col("chance")).cast("long").alias("copies"), "key"
    )


def mix_documents(
    documents: DataFrame,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
    **options,
) -> DataFrame:
    """The mixed corpus: every document as often as :func:`plan_mix` takes it, with its own columns."""
    plan = plan_mix(
        documents, id_column=id_column, source_column=source_column, text_column=text_column, **options
    )
    # Rows that are equal in id, source and text share a key and take its copies in turn.
    copies = plan.groupBy("key").agg(F.collect_list("copies").alias("_copies")).withColumnRenamed("key", "_key")
    own = F.struct(*[F.col(f"`{name}`") for name in documents.columns]).alias("_row")
    key = _key(F.col(id_column), F.col(source_column), F.col(text_column))
    numbered = documents.select(own, key.alias("_key")).withColumn(
        "_nth", F.row_number().over(Window.partitionBy("_key").orderBy("_key"))
    )
    taken = numbered.join(copies, "_key").withColumn("_times", F.get("_copies", F.col("_nth") - 1))
    return (
        taken.where(F.col("_times") > 0)
        .select("_row", F.explode(F.sequence(F.lit(1), F.col("_times").cast("int"))).alias("_copy"))
        .select("_row.*")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the words the mix takes of them; sources weigh 3, 1 and 2 in turn."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return plan_mix(documents).select(
        F.col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "copies",
        "source",
    )
