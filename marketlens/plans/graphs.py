"""Graph reports over listings: app name clusters and genre centrality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import name_key
from marketlens.operators.graph import connected_components, one_edit_links, pagerank
from marketlens.plans.breakdowns import genre_cooccurrence, genre_split_counts


def app_name_clusters(raw: DataFrame, min_length: int = 8) -> DataFrame:
    """Cluster app names one edit apart (transitively) on their normalised keys.

    Returns one row per distinct raw app name: ``app``, ``name_key`` and
    ``cluster``, the smallest key of its component (code point order).
    """
    names = raw.where(F.col("app").isNotNull()).select("app").distinct()
    keyed = names.withColumn("name_key", name_key("app")).checkpoint()
    keys = keyed.select(F.col("name_key").alias("key")).distinct()
    links = one_edit_links(keys, "key", min_length)
    labels = connected_components(keys.select(F.col("key").alias("id")), links)
    # The labels grow with the names, so they are never broadcast.
    return keyed.join(labels.hint("merge"), keyed["name_key"] == labels["id"], "left").select(
        "app", "name_key", F.coalesce(F.col("label"), F.col("name_key")).alias("cluster")
    )


def genre_rank(apps: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of genres in the co-occurrence graph weighted by listing rows."""
    nodes = genre_split_counts(apps).select(F.col("genre").alias("node"))
    pairs = genre_cooccurrence(apps)
    edges = pairs.select(
        F.col("genre_a").alias("src"), F.col("genre_b").alias("dst"), F.col("rows").cast("double").alias("weight")
    ).unionByName(
        pairs.select(
            F.col("genre_b").alias("src"), F.col("genre_a").alias("dst"), F.col("rows").cast("double").alias("weight")
        )
    )
    ranks = pagerank(nodes, edges, damping=damping, undirected=True)
    return ranks.select(F.col("node").alias("genre"), "rank")
