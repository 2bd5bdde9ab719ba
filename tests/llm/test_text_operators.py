"""Training-text operators against brute force on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlens.llm import (
    decontamination,
    language_model,
    licenses,
    mixing,
    ngram_jaccard,
    personal_data,
    quality_rules,
    repeated_text,
    sharding,
    token_counts,
)

SCHEMA = "doc_id long, text string, source string, shard string"
DRAW = random.Random(7)
WORDS = ["the", "of", "and", "river", "stone", "light", "under", "seven", "walks", "green", "paper", "cold"]


def prose(n: int) -> str:
    return " ".join(DRAW.choice(WORDS) + str(DRAW.randint(0, 40)) for _ in range(n))


BASE = prose(120)
TEXTS = [
    BASE,
    BASE,
    BASE.upper(),
    BASE + " tail",
    prose(80),
    prose(3000),
    "",
    None,
    "  \n\t ",
    "one two",
    "one two",
    "x" * 5000,
    prose(40) + " " + BASE[:400],
    "Mail ann.lee@mail.example or +1 (555) 010-9999, card 4111 1111 1111 1111, host 10.0.0.255.",
]


@pytest.fixture(scope="module")
def documents(spark):
    """Odd rows: NULLs in every column, repeated ids and rows, a column named like a result."""
    rows = [(i, text, f"s{i % 3}" if i % 5 else None, "own") for i, text in enumerate(TEXTS)]
    rows += [(None, BASE, None, None), (4, TEXTS[4], "s1", "own"), (4, TEXTS[4], "s1", "own")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None, n: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset([tuple(words[i : i + n]) for i in range(len(words) - n + 1)] or ([tuple(words)] if words else []))


def test_components_match_all_pairs(documents):
    rows = [r for r in documents.collect() if r["doc_id"] is not None]
    label = {r["doc_id"]: r["doc_id"] for r in rows}
    sets = [(r["doc_id"], shingles(r["text"], 3)) for r in rows]
    for _ in rows:
        for a, x in sets:
            for b, y in sets:
                if x and y and 10 * len(x & y) >= 9 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    found = ngram_jaccard.link_documents(documents, words=3, threshold=0.9).collect()
    assert len(found) == documents.count()
    for row in found:
        assert row["component_id"] == label.get(row["doc_id"])
    kept = ngram_jaccard.one_per_component(documents, words=3, threshold=0.9)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect()) == sorted(set(label.values()))


def test_many_near_copies_form_one_component(spark):
    words = prose(200).split()
    rows = [(0, " ".join(words))]
    rows += [(i, " ".join([*words[:i], f"new{i}", *words[i + 1 :]])) for i in range(1, 150)]
    found = ngram_jaccard.link_documents(spark.createDataFrame(rows, "doc_id long, text string"), 3, 0.9)
    assert {r["component_id"] for r in found.collect()} == {0}


def test_repeats_match_all_windows(documents):
    rows = documents.collect()
    data = [(r["text"] or "").encode() for r in rows]
    windows = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    expected = Counter()
    for row, d in zip(rows, data, strict=True):
        covered = bytearray(len(d))
        for i in range(len(d) - 199):
            if windows[d[i : i + 200]] > 1:
                covered[i : i + 200] = b"\1" * 200
        kept = bytes(x for x, y in zip(d, covered, strict=True) if not y)
        expected[row["doc_id"], len(d), sum(covered), hashlib.sha256(kept).hexdigest()] += 1
    found = repeated_text.remove_repeats(documents).collect()
    assert Counter((r["doc_id"], r["n_bytes"], r["n_removed"], r["kept_sha256"]) for r in found) == expected


def test_shards_are_even_and_stable(documents):
    found = sharding.shuffle_into_shards(documents, 4, rows_per_block=3)
    rows = found.collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(r["doc_id"] for r in documents.collect())
    slots = {k: sorted(r["slot"] for r in rows if r["shard"] == k) for k in range(4)}
    sizes = [len(s) for s in slots.values()]
    assert max(sizes) - min(sizes) <= 1
    assert all(s == list(range(len(s))) for s in slots.values())
    again = sharding.shuffle_into_shards(documents.repartition(5), 4, rows_per_block=3)
    assert sorted(map(str, rows)) == sorted(map(str, again.collect()))


def test_mix_comes_near_its_targets(spark, documents):
    rows = [(i, " ".join(["word"] * (i % 50 + 1)), f"s{i % 4}", None) for i in range(4000)]
    plan = mixing.plan_mix(spark.createDataFrame(rows, SCHEMA), group_rows=100)
    by_source = plan.groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most")
    )
    for row in by_source.collect():
        assert abs(row["taken"] / row["target"] - 1) < 0.02
        assert row["most"] <= 2
    assert mixing.target_sizes([100, 100, 100], [3, 1, 2], 1.5, 2) == [200, pytest.approx(250 / 3), pytest.approx(500 / 3)]
    mixed = mixing.mix_documents(documents)
    assert mixed.columns == documents.columns
    assert mixed.count() == mixing.plan_mix(documents).agg(F.sum("copies")).first()[0]


def test_changed_words_do_not_hide_benchmark_passages(spark):
    item = [f"w{i}" for i in range(30)]
    changed = [f"other{i}" if i % 10 == 4 else w for i, w in enumerate(item)]
    texts = [prose(50) + " " + " ".join(item).upper() + ".", prose(20) + " " + " ".join(changed), prose(90), None, ""]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    found = decontamination.find_overlaps(documents, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 7), (1, 7)]
    clean = decontamination.drop_contaminated(documents, benchmark)
    assert sorted(r["doc_id"] for r in clean.collect()) == [2, 3, 4]


def test_licenses_inside_prose(spark):
    texts = [prose(30) + "\nLicensed under the Apache License, Version 2.0. " + prose(5), "Released under the MIT license", prose(60), None]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.find_licenses(documents, licenses.notice_templates(spark)).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [(0, "Apache-2.0"), (1, "MIT")]


def test_license_headers_titles_and_changed_words(spark):
    header = (
        "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public "
        "License as published by the Free Software Foundation; either version {} of the License, or any later version."
    )
    texts = {
        header.format("program", "", 3): ["GPL-3.0"],
        header.format("tool", "", 2): ["GPL-2.0"],
        header.format("library", "Lesser ", 3): ["LGPL-3.0"],
        header.format("program", "", 9): [],
        "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": ["GPL-3.0"],
        "Licensed under the Apache License 2.0": ["Apache-2.0"],
        "Licensed under the Apache License, Version 1.1": [],
        "# SPDX-License-Identifier: MIT": ["MIT"],
        "Permission is hereby granted, free of charge, to any person getting a copy of this software and associated "
        "documentation files, to deal in the Software without restriction": ["MIT"],
    }
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.find_licenses(documents, licenses.notice_templates(spark)).collect()
    expected = [(i, name) for i, names in enumerate(texts.values()) for name in names]
    assert sorted((r["doc_id"], r["license"]) for r in found) == expected


def test_quality_counts(documents):
    for row in quality_rules.score_documents(documents).collect():
        words = (row["text"] or "").split()
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        assert (row["n_words"], row["n_repeat_words"]) == (len(words), len(covered))
        assert row["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    assert quality_rules.keep_good(documents).columns == documents.columns


def test_personal_data(documents):
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(documents).collect()}
    row = found[len(TEXTS) - 1]
    assert [row[f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] == [1, 1, 1, 1]
    assert found[6]["spans"] == ""


def test_secrets_are_added(spark):
    # Tokens made up for the test.
    rows = [(i, f'{prose(8)} token = "{hashlib.sha1(str(i).encode()).hexdigest()}" {prose(8)}') for i in range(200)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where(F.col("spans").contains("secret:")).count() > 190


def test_token_counts_match_the_library(documents):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    odd = ["aaaaa  \n\n b\t\tc", "<|endoftext|>x<|endoftext|>", "naïve 漢字 ½ '''s don't", "　 \x1c\x85 q"]
    rows = documents.select("text").unionByName(documents.sparkSession.createDataFrame([(t,) for t in odd], "text string"))
    rows = rows.withColumn("doc_id", F.col("text"))
    for row in token_counts.count_tokens(rows, token_counts.read_merges(path)).collect():
        assert row["n_tokens"] == len(library.encode(row["doc_id"] or "", add_special_tokens=False))


def test_model_beats_word_counts_on_held_out_texts(spark):
    # Words follow a fixed order here, which a model can learn and counts can't.
    rows = [(i, " ".join(WORDS[(i + k) % len(WORDS)] for k in range(60))) for i in range(4000)]
    scored = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    sums = scored.where("held_out").agg(F.sum("score"), F.sum("base_score"), F.count("*")).first()
    assert sums[2] > 300
    assert sums[0] > 0.7 * sums[1]


def test_model_learns_which_rare_words_follow_each_other(spark):
    # Three of a thousand words can follow each word, but all of them are equally frequent and end alike.
    draw, rows = random.Random(3), []
    for i in range(3000):
        chain = [draw.randrange(1000)]
        while len(chain) < 60:
            chain.append((7 * chain[-1] + draw.randrange(3)) % 1000)
        rows.append((i, " ".join(f"w{k}ing" for k in chain)))
    scored = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    sums = scored.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > 0.5 * sums[1]


def test_empty_tables(spark, empty):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    results = [
        ngram_jaccard.link_documents(empty),
        language_model.score_documents(empty),
        licenses.find_licenses(empty, licenses.notice_templates(spark)),
        sharding.shuffle_into_shards(empty, 3),
        repeated_text.remove_repeats(empty),
        quality_rules.score_documents(empty),
        decontamination.find_overlaps(empty, benchmark),
        personal_data.find_personal_data(empty),
        token_counts.count_tokens(empty, token_counts.read_merges(path)),
        mixing.mix_documents(empty),
    ]
    assert [r.count() for r in results] == [0] * 10


def test_odd_rows_everywhere(documents):
    assert language_model.score_documents(documents).count() == documents.count()
    assert personal_data.find_personal_data(documents).count() == documents.count()
    assert quality_rules.score_documents(documents).count() == documents.count()
