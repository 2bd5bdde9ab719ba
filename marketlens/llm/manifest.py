"""A Merkle manifest: one hash for a dataset, and a proof for each of its rows.

Each group of rows, such as a source, has a tree.  Its leaves are hashes of the
rows in ascending order of id; every three neighbours become the hash of
their hashes, level by level, until one is left.  The groups' own hashes are
the leaves of one more tree, whose root stands for the dataset.  A row's proof
lists the neighbours' hashes on its way up.  Whoever holds the root can check
a row with them alone.

Rows are hashed where they lie, so texts are never shuffled.  Aligned blocks
of leaves become subtrees of their own, one task at a time.  Above them, the
blocks find their proofs by a butterfly exchange: in round r each block swaps
its current hash with the two blocks that lie 3**r places away in its aligned
group, and all of them hash the same parent.  After the last round every block
knows the root and its own way there, and nothing has to be sent down again.

NULL groups come first and NULL ids first within a group.  Rows equal in id
are ordered by their hashes; rows equal in all hashed columns have equal
leaves and proofs of their own.  An empty table has an empty manifest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.session import checkpoint_root

FANOUT = 3
# Levels of the subtrees that one task builds, so a block has 3**8 leaves.
BLOCK_LEVELS = 8
PATH = "array<struct<before:string,after:string>>"


def row_digest(columns: Sequence[Column]) -> Column:
    """Hash of a row: of each value its length in bytes, a colon and the value, or ``-`` for NULL."""
    fields = []
    for column in columns:
        text = column.cast("string")
        held = F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        fields.append(F.coalesce(held, F.lit("-")))
    return F.sha2(F.concat(*fields), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the hashes of a proof."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def path_digest(path: Column) -> Column:
    """Hash of all hashes of a proof, level by level, from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _levels(leaves: list[str], whole: bool, most: int) -> list[list[str]]:
    """Hashes of a subtree, level by level; a whole tree ends as soon as one is left."""
    levels = [leaves]
    while len(levels) <= most and not (whole and len(levels[-1]) == 1):
        below = levels[-1]
        runs = ["".join(below[at : at + FANOUT]) for at in range(0, len(below), FANOUT)]
        levels.append([hashlib.sha256(run.encode()).hexdigest() for run in runs])
    return levels


def _placed(leaves: DataFrame) -> DataFrame:
    """Number the leaves of each tree in order: adds ``place`` and ``total``.

    Leaves are sorted by range, and each part adds the number of leaves in
    earlier parts of the tree, so a tree of any size spreads over many tasks.
    """
    order = ["tree", "id", "leaf"]
    rows = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = rows.withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}).checkpoint()
    counts = rows.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total"))
    return rows.join(starts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def exchange_roots(nodes: DataFrame) -> DataFrame:
    """Proofs of the nodes of some trees: ``(tree, place, path, root)``.

    ``nodes`` has ``(tree, place, total, hash)`` with places from 0 to
    ``total - 1`` in each tree.
    """
    most = nodes.agg(F.max("total")).first()[0] or 0
    rounds = next(r for r in range(64) if FANOUT**r >= most)
    # Each tree is filled up to a power of three with nodes that hold nothing at first, so everyone has partners.
    width = F.lit(FANOUT**rounds).cast("long")
    for r in reversed(range(rounds)):
        width = F.when(F.col("total") <= FANOUT**r, F.lit(FANOUT**r).cast("long")).otherwise(width)
    last = F.col("place") == F.col("total") - 1
    filled = nodes.withColumn("width", width).select(
        "tree",
        F.explode(F.sequence("place", F.when(last, F.col("width") - 1).otherwise(F.col("place")))).alias("to"),
        "place",
        "total",
        "width",
        "hash",
    )
    state = filled.select(
        "tree",
        F.col("to").alias("place"),
        "total",
        "width",
        F.when(F.col("to") == F.col("place"), F.col("hash")).alias("hash"),
        F.array().cast(PATH).alias("path"),
    )
    for r in range(rounds):
        step = FANOUT**r
        digit = (F.floor(F.col("place") / step) % FANOUT).cast("long")
        partners = F.array(*[F.col("place") + (F.lit(k) - digit) * step for k in range(FANOUT)])
        goes_on = F.col("width") > step
        sent = state.select(
            "tree",
            F.explode(F.when(goes_on, partners).otherwise(F.array("place"))).alias("to"),
            "place",
            "total",
            "width",
            "hash",
            "path",
        )
        own = F.col("to") == F.col("place")
        met = sent.groupBy("tree", "to").agg(
            F.first("total").alias("total"),
            F.first("width").alias("width"),
            F.max(F.when(own, F.struct("path"))).alias("own"),
            F.array_sort(F.collect_list(F.when(F.col("hash").isNotNull(), F.struct("place", "hash")))).alias("run"),
        )
        joined = lambda kept: F.array_join(F.transform(F.filter("run", kept), lambda x: x["hash"]), "")
        # The partners to the left and right lie in other runs below, so their places tell the order.
        beside = F.struct(
            joined(lambda x: x["place"] < F.col("to")).alias("before"), joined(lambda x: x["place"] > F.col("to")).alias("after")
        )
        whole = joined(lambda x: F.lit(True))
        state = met.select(
            "tree",
            F.col("to").alias("place"),
            "total",
            "width",
            F.when(~goes_on, F.col("run")[0]["hash"]).when(F.size("run") > 0, F.sha2(whole, 256)).alias("hash"),
            F.when(goes_on, F.concat("own.path", F.array(beside))).otherwise(F.col("own.path")).alias("path"),
        )
    return state.where(F.col("place") < F.col("total")).select("tree", "place", "path", F.col("hash").alias("root"))


def build_manifest(
    rows: DataFrame,
    columns: Sequence[str],
    id_column: str = "doc_id",
    group_column: str = "source",
    carry: Sequence[str] = (),
    block_levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """Leaf, proof and roots of every row: ``(<id_column>, leaf, path, subroot, root, <carry>)``.

    ``columns`` are hashed in their order; ``carry`` names columns to return as
    they are.  ``path`` has one entry for each level, with the hashes before
    and after the row's own joined, and :func:`fold` leads from ``leaf`` to ``root``.
    """
    checkpoint_root(rows.sparkSession)
    tree = F.when(F.col(group_column).isNull(), F.lit("")).otherwise(F.concat(F.lit("="), F.col(group_column).cast("string")))
    leaves = rows.select(
        tree.alias("tree"),
        F.col(id_column).alias("id"),
        row_digest([F.col(c) for c in columns]).alias("leaf"),
        F.struct(F.lit(0).alias("none"), *[F.col(c) for c in carry]).alias("carried"),
    ).checkpoint()
    per_block = FANOUT**block_levels
    whole = F.col("total") <= per_block
    placed = _placed(leaves).withColumns({"block": F.floor(F.col("place") / per_block), "whole": whole}).checkpoint()

    def block_root(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        top = _levels(table["leaf"].to_pylist(), table["whole"][0].as_py(), block_levels)[-1]
        blocks = -(-table["total"][0].as_py() // per_block)
        columns = [table["tree"][:1], table["block"][:1], pa.array([blocks]), pa.array(top)]
        return pa.table(columns, names=["tree", "place", "total", "hash"])

    roots = (
        placed.select("tree", "block", "place", "total", "whole", "leaf")
        .groupBy("tree", "block")
        .applyInArrow(block_root, "tree string, place long, total long, hash string")
    )
    upper = exchange_roots(roots).checkpoint()
    subroots = upper.where("place = 0").select("tree", F.col("root").alias("hash"))
    ordered = _placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("id"), F.col("hash").alias("leaf")))
    groups = ordered.select("tree", "place", "total", F.col("leaf").alias("hash"), F.col("id").alias("group")).checkpoint()
    tops = exchange_roots(groups.drop("group")).join(groups.select("place", "group"), "place")
    ways = upper.join(tops.select(F.col("group").alias("tree"), F.col("path").alias("top"), F.col("root").alias("all")), "tree")
    ways = ways.select("tree", F.col("place").alias("block"), F.concat("path", "top").alias("way"), "root", "all")

    def prove(table: pa.Table, way: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        levels = _levels(table["leaf"].to_pylist(), table["whole"][0].as_py(), block_levels)[:-1]
        above = [(x["before"], x["after"]) for x in way["way"][0].as_py()]
        before, after = [], []
        for row in range(table.num_rows):
            for nodes in levels:
                run = row - row % FANOUT
                before.append("".join(nodes[run:row]))
                after.append("".join(nodes[row + 1 : run + FANOUT]))
                row //= FANOUT
            before += [x for x, _ in above]
            after += [x for _, x in above]
        first = np.arange(table.num_rows + 1, dtype=np.int32) * (len(levels) + len(above))
        steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
        path = pa.ListArray.from_arrays(pa.array(first), steps)
        same = [pa.array([way[c][0].as_py()] * table.num_rows, pa.string()) for c in ("root", "all")]
        return pa.table([table["id"], table["leaf"], path, *same, table["carried"]], names=proved)

    proved = ["id", "leaf", "path", "subroot", "root", "carried"]
    kept = [placed.schema[c] for c in ("id", "carried")]
    hashed = StructType.fromDDL(f"leaf string, path {PATH}, subroot string, root string")
    schema = StructType([kept[0], *hashed, kept[1]])
    proofs = placed.groupBy("tree", "block").cogroup(ways.groupBy("tree", "block")).applyInArrow(prove, schema)
    carried = [F.col("carried")[c].alias(c) for c in carry]
    return proofs.select(F.col("id").alias(id_column), "leaf", "path", "subroot", "root", *carried)
