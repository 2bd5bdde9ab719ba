"""Large groups of near copies, far-apart license words, and secrets.  All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from marketlens.llm import licenses, ngram_jaccard, personal_data


def test_open_pairs_are_all_pairs_of_different_components():
    draw = np.random.default_rng(3)
    rows = np.stack([draw.integers(0, high, 400) for high in (4, 3, 2, 10**6, 5)])
    rows[1] += 20
    rows = rows[:, np.lexsort((rows[2], rows[1], rows[0]))]
    found = {tuple(sorted(p)) for part in ngram_jaccard._open_pairs(rows, 0.5) for p in part.T.tolist()}
    expected = set()
    for i, (shingle, n, place, one, label) in enumerate(rows.T.tolist()):
        for other, m, at, two, its in rows.T[i + 1 :].tolist():
            if shingle == other and label != its and min(n - place, m - at) >= np.ceil((n + m) / 3 - 1e-9):
                expected.add(tuple(sorted((one, two))))
    assert found == expected


def test_near_copies_and_an_outsider_make_few_pairs():
    size = 30_000
    rows = np.stack([np.zeros(size), np.full(size, 50), np.zeros(size), np.arange(size), np.append(np.zeros(size - 1), 1)])
    made = sum(part.shape[1] for part in ngram_jaccard._open_pairs(rows.astype(np.int64), 0.9))
    assert made == size - 1


def test_an_id_with_several_texts_has_one_component(spark, prose):
    texts = [prose(60) for _ in range(3)]
    rows = [(7, text) for text in texts] + [(k + 10, text) for k, text in enumerate(texts)]
    found = ngram_jaccard.link_documents(spark.createDataFrame(rows, "doc_id long, text string"), 3, 0.9)
    assert {r["component_id"] for r in found.collect()} == {7}


def test_words_far_apart_are_no_license(spark, prose):
    texts = [
        f"Licensed under the Apache License, Version 1.1 only. {prose(300)} under the Foo License, Version 2.0 or so",
        f"{prose(300)} Licensed under the Apache License, Version 2.0 {prose(300)}",
    ]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.find_licenses(documents, licenses.notice_templates(spark)).collect()
    assert [(r["doc_id"], r["license"]) for r in found] == [(1, "Apache-2.0")]


def test_secrets_of_all_shapes_are_found(spark, prose):
    draw = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyz"
    signs = letters + "0123456789-_./+"
    shapes = {
        "letters": lambda: "".join(draw.choice(letters) for _ in range(20)),
        "mixed": lambda: "".join(draw.choice(letters + "0123456789") for _ in range(32)),
        "signs": lambda: "x" + "".join(draw.choice(signs) for _ in range(24)) + "9",
    }
    rows, secrets = [], {}
    for k in range(600):
        shape = list(shapes)[k % 3]
        secrets[k] = shapes[shape]()
        name = draw.choice(["password", "token", "api_key", "secret"])
        rows.append((k, f'{prose(12)} {name} = "{secrets[k]}" {prose(12)}'))
    rows += [(k, prose(40)) for k in range(600, 900)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    caught = {shape: 0 for shape in shapes}
    for row in found:
        text = dict(rows)[row["doc_id"]]
        spans = [text[int(a) : int(b)] for _, a, b in (x.split(":") for x in row["spans"].split(",") if x)]
        if row["doc_id"] in secrets:
            caught[list(shapes)[row["doc_id"] % 3]] += secrets[row["doc_id"]] in spans
        else:
            assert row["n_spans"] == 0
    assert all(n >= 180 for n in caught.values()), caught


def test_copies_are_stored_without_their_shingles(spark):
    from pathlib import Path

    from pyspark.sql import functions as F

    from marketlens.llm.ngram_jaccard import link_documents
    from marketlens.session import checkpoint_root

    root = Path(checkpoint_root(spark).removeprefix("file:"))

    def stored() -> int:
        return sum(file.stat().st_size for file in root.rglob("part-*"))

    text = " ".join(f"word{i}" for i in range(300))
    before = stored()
    found = link_documents(spark.range(5_000).select(F.col("id").alias("doc_id"), F.lit(text).alias("text")))
    assert stored() - before < 1_000_000
    assert found.where("component_id = 0 and n_equal = 5000").count() == 5_000
