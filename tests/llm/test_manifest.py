"""Merkle manifests against a tree built in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketlens.llm.manifest import build_manifest, fold, row_digest

COLUMNS = ["doc_id", "source", "text"]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def root_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[at : at + 3])) for at in range(0, len(nodes), 3)]
    return nodes[0]


@pytest.mark.parametrize("block_levels", [0, 1, 3, 8])
def test_roots_and_proofs(spark, block_levels):
    sizes = {None: 5, "": 1, "hot": 200, "é": 27, "z": 28}
    rows = [(k, source, f"text {k}\n" if k % 7 else None) for source, n in sizes.items() for k in range(n)]
    rows += [(None, "z", "no id"), (3, "z", "same id"), (3, "z", "same id")]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(7)
    table = table.withColumns({"leaf": F.lit("own"), "tree": F.lit("own"), "place": F.lit(1)})
    found = build_manifest(table, COLUMNS, carry=["text"], block_levels=block_levels)
    columns = found.select("doc_id", "leaf", "subroot", "root", fold(F.col("leaf"), F.col("path")).alias("folded"), "text").collect()

    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(((row[0] is not None, row[0] or 0, leaf(row)), leaf(row)))
    subroots = {source: root_of([x for _, x in sorted(own)]) for source, own in groups.items()}
    ordered = sorted(subroots, key=lambda s: (s is not None, (s or "").encode()))
    root = root_of([subroots[s] for s in ordered])
    assert sorted((str(r[0]), r[1], r[2]) for r in columns) == sorted((str(r[0]), leaf(r), subroots[r[1]]) for r in rows)
    assert sorted(str(r["text"]) for r in columns) == sorted(str(r[2]) for r in rows)
    assert {r["root"] for r in columns} == {r["folded"] for r in columns} == {root}


def test_changed_row_is_found(spark):
    table = spark.createDataFrame([(k, "a", f"line {k}") for k in range(40)], "doc_id long, source string, text string")
    changed = F.when(F.col("doc_id") == 7, F.lit("other")).otherwise(F.col("text"))
    now = row_digest([F.col("doc_id"), F.col("source"), changed])
    manifest = build_manifest(table.withColumn("now", now), COLUMNS, carry=["now"], block_levels=2)
    wrong = manifest.where(fold(F.col("now"), F.col("path")) != F.col("root"))
    assert [r["doc_id"] for r in wrong.collect()] == [7]


def test_empty_table_and_single_row(spark):
    schema = "doc_id long, source string, text string"
    assert build_manifest(spark.createDataFrame([], schema), COLUMNS).count() == 0
    row = build_manifest(spark.createDataFrame([(1, None, None)], schema), COLUMNS).first()
    assert row["leaf"] == row["subroot"] == row["root"] == leaf((1, None, None))
    assert row["path"] == []
