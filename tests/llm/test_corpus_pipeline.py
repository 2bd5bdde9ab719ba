"""The corpus pipeline from end to end, and the operators' handling of short items and very large tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from marketlens.llm.decontamination import find_overlaps
from marketlens.llm.sharding import PLACES_AT_ONCE, communication_matrix

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def _write(spark, folder, texts, items):
    rows = [(i, text, "en", f"s{i % 2}", None if text is None else len(text)) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect(spark, scratch_dir, prose):
    clean = [f"{prose(90)} ending number {i}." for i in range(40)]
    exam = "which of the seven green rivers walks under a cold stone bridge before the paper light fades tonight"
    copy, leak, junk = clean[3] + " again", f"{prose(60)} {exam} {prose(60)}", "# # $ % & | < >"
    _write(spark, scratch_dir, [*clean, copy, leak, junk, "", None], [exam])
    documents = spark.read.parquet(f"{scratch_dir}/documents.parquet")

    kept, found = documents, []
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, scratch_dir)
        assert kept.columns == documents.columns, name
        found.append({r.doc_id for r in kept.select("doc_id").collect()})
    everything = set(range(40))
    assert found == [everything | {40, 41}, everything | {41}, everything]

    result = corpus_pipeline.run(spark, scratch_dir)
    rows = result.collect()
    assert {r.doc_id for r in rows} <= everything
    assert all(r.text == clean[r.doc_id] for r in rows)
    sizes = [r["count"] for r in result.groupBy("shard").count().collect()]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    words = {f"s{k}": sum(len(r.text.split()) for r in rows if r.source == f"s{k}") for k in (0, 1)}
    total = 1.5 * sum(len(text.split()) for text in clean)
    # The first source weighs three times the second, but is held to twice its own size.
    own = {f"s{k}": sum(len(text.split()) for text in clean[k::2]) for k in (0, 1)}
    first = min(0.75 * total, 2 * own["s0"])
    assert abs(words["s0"] - first) < 300 and abs(words["s1"] - (total - first)) < 300


def test_pipeline_of_no_documents(spark, scratch_dir):
    _write(spark, scratch_dir, [], [])
    result = corpus_pipeline.run(spark, scratch_dir)
    assert result.count() == 0 and {"doc_id", "shard", "slot"} <= set(result.columns)


def test_short_benchmark_items_match_whole(spark):
    texts = ["So: cold stone, green paper!", "cold stone green", "cold stone grey paper", "at the end stands cold Stone green PAPER", None, ""]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = [(1, "Cold stone, green paper"), (2, "stands"), (3, ""), (4, None), (5, "paper cold")]
    found = find_overlaps(documents, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(tuple(r) for r in found.select("doc_id", "item_id", "word_at").collect()) == [(0, 1, 1), (3, 1, 4), (3, 2, 3)]


def test_short_items_beside_long_ones(spark, prose):
    long_item = prose(20)
    documents = spark.createDataFrame([(1, f"{long_item} tail"), (2, "only a tail")], "doc_id long, text string")
    items = spark.createDataFrame([(1, long_item), (2, "a tail")], "item_id long, text string")
    found = find_overlaps(documents, items).select("doc_id", "item_id").orderBy("doc_id", F.col("item_id"))
    assert [tuple(r) for r in found.collect()] == [(1, 1), (2, 2)]


def test_exact_counts_beyond_a_billion_rows():
    shards, block = 7, 40_000
    # The large block is drawn in pieces, until fewer than a billion places are left.
    blocks = [block] * 50 + [5_000_000, PLACES_AT_ONCE - 3_000_000]
    matrix = communication_matrix(blocks, shards, seed=3)
    assert matrix.sum(axis=1).tolist() == blocks
    assert np.ptp(matrix.sum(axis=0)) <= 1 and matrix.min() >= 0
    # Each count lies near its mean, by five standard deviations at most.
    assert np.abs(matrix[:50] - block / shards).max() < 5 * np.sqrt(block / shards)
