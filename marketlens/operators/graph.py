"""Graph jobs on DataFrames: one-edit name links, connected components, PageRank.

Iterative jobs cut their lineage with ``checkpoint()`` (the session's shared
checkpoint folder), so a lost executor recomputes at most one round and the
plan does not grow with the number of rounds.  The only values that reach the
driver are per-round scalars (how many labels changed, how far ranks moved).
Tables of names and labels are joined with ``merge`` hints: Spark takes them for
small by the size of compressed files and would broadcast them from the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import checkpoint_root


def deletion_variants(keys: DataFrame, key: str = "key") -> DataFrame:
    """Every single-code-point deletion of every key: ``(key, pos, variant)``."""
    length = F.length(F.col(key))
    positions = F.sequence(F.lit(1), length)
    variants = F.transform(
        positions,
        lambda i: F.struct(
            i.alias("pos"),
            F.concat(F.substring(F.col(key), 1, i - 1), F.substring(F.col(key), i + 1, 1 << 30)).alias(
                "variant"
            ),
        ),
    )
    return keys.select(F.col(key), F.inline(variants))


def one_edit_links(keys: DataFrame, key: str = "key", min_length: int = 8) -> DataFrame:
    """Edges ``(src, dst)`` that connect keys one edit apart, enough for components.

    Two distinct keys of equal length differ by one substitution exactly when
    deleting the same position from both gives the same text; a key and a
    key one code point longer differ by one insertion exactly when a deletion
    of the longer one gives the shorter.  Within a substitution group every
    member is linked to the group's smallest key (a star, not all pairs), and
    each longer key is linked to the shorter key it contains; both keep the
    connected components of the full one-edit graph.
    """
    eligible = keys.where(F.length(F.col(key)) >= F.lit(min_length)).select(F.col(key)).distinct()
    variants = deletion_variants(eligible, key)
    group = Window.partitionBy("variant", "pos")
    substitution = (
        variants.withColumn("_min", F.min(F.col(key)).over(group))
        .where(F.col(key) != F.col("_min"))
        .select(F.col(key).alias("src"), F.col("_min").alias("dst"))
    )
    shorter = eligible.select(F.col(key).alias("dst"))
    insertion = (
        variants.select(F.col(key).alias("src"), "variant")
        .join(shorter.hint("merge"), F.col("variant") == F.col("dst"))
        .select("src", "dst")
    )
    return substitution.unionByName(insertion).distinct()


def connected_components(
    vertices: DataFrame,
    edges: DataFrame,
) -> DataFrame:
    """Label every vertex with the smallest vertex of its component.

    ``vertices`` has column ``id``; ``edges`` has ``src`` and ``dst`` (taken
    as undirected).  Each round takes the smallest label among a vertex and
    its neighbours, then jumps every label to its own label's label, which
    roughly halves chain lengths per round.  Stops when no label changes.
    """
    spark = vertices.sparkSession
    checkpoint_root(spark)
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    )
    both = both.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = vertices.select("id").distinct().withColumn("label", F.col("id")).checkpoint()
    while True:
        offered = both.join(labels.hint("merge"), both["src"] == labels["id"]).select(
            F.col("dst").alias("id"), F.col("label")
        )
        merged = labels.unionByName(offered).groupBy("id").agg(F.min("label").alias("label"))
        hop = merged.select(F.col("id").alias("_to"), F.col("label").alias("_label"))
        jumped = merged.join(hop.hint("merge"), merged["label"] == hop["_to"], "left").select(
            "id", F.least(F.col("label"), F.coalesce(F.col("_label"), F.col("label"))).alias("label")
        )
        jumped = jumped.checkpoint()
        changed = (
            jumped.join(labels.withColumnRenamed("label", "_old").hint("merge"), "id")
            .where(F.col("label") != F.col("_old"))
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    max_steps: int = 500,
    undirected: bool = False,
) -> DataFrame:
    """Weighted PageRank with uniform teleport; dangling nodes jump uniformly.

    ``nodes`` has ``node``; ``edges`` has ``src``, ``dst`` and ``weight``
    (directed; pass both directions for an undirected graph).

    With dangling mass spread uniformly like the teleport, the ranks are
    proportional to the solution of ``x = b + A x``, where ``b`` is the
    teleport and ``A`` the damped walk along edges, so they are normalised once
    at the end.  Each step joins the ranks with the edges, aggregates per node
    and ends in a checkpoint, so a lost executor repeats one step at most.
    ``undirected`` promises edges of equal weight both ways.  Such a walk has
    real eigenvalues, and Chebyshev weights on the last two steps then reach
    the solution in about a third of the steps.  Stops when a step moves ``x``
    by less than ``tolerance`` in L1.
    """
    checkpoint_root(nodes.sparkSession)
    nodes = nodes.select("node").distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    walk = (
        edges.join(out_weight, "src")
        .groupBy("src", "dst")
        .agg(F.sum(F.lit(damping) * F.col("weight") / F.col("_out")).alias("w"))
        .checkpoint()
    )
    teleport = (1.0 - damping) / n
    ranks = nodes.withColumns({"x": F.lit(1.0 / n), "last": F.lit(0.0)}).checkpoint()
    weight = 1.0
    for step in range(max_steps):
        if undirected and step:
            weight = 1 / (1 - damping**2 * weight / (2 if step == 1 else 4))
        stays = ranks.select("node", (weight * F.lit(teleport) + (1 - weight) * F.col("last")).alias("x"), F.col("x").alias("last"))
        arrives = walk.join(ranks, F.col("src") == F.col("node")).select(
            F.col("dst").alias("node"), (weight * F.col("w") * F.col("x")).alias("x"), F.lit(0.0).alias("last")
        )
        ranks = stays.unionByName(arrives).groupBy("node").agg(F.sum("x").alias("x"), F.sum("last").alias("last")).checkpoint()
        if ranks.agg(F.sum(F.abs(F.col("x") - F.col("last")))).first()[0] < tolerance:
            break
    else:
        raise RuntimeError(f"PageRank did not converge in {max_steps} steps")
    total = ranks.select(F.sum("x")).scalar()
    return ranks.select("node", (F.col("x") / total).alias("rank"))
