"""The language model's counts against plain counting, and what its parts promise."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from marketlens.llm import language_model
from marketlens.llm.language_model import expand, fit_classes, score_documents, squeeze


def test_word_counts_and_base_score(spark, prose, monkeypatch):
    monkeypatch.setattr(language_model, "GROUP_BYTES", 900)
    monkeypatch.setattr(language_model, "SHARE_BYTES", 500)
    texts = {i: f"{prose(20 + i % 30)} Own{i % 17} \x0b ünï" for i in range(120)} | {900: None, 901: "", 902: " \n ", 903: "THE the"}
    schema = "doc_id long, text string, id string, train string"
    rows = [(k, v, "own", "own") for k, v in texts.items()] + [(None, "the river", None, None), (3, texts[3], None, None)]
    tokens = lambda text: [*(text or "").encode().lower().split(), None]
    held_out = lambda k: k is None or zlib.crc32(str(k).encode()) % 10 == 0
    counts = Counter(t for k, text, *_ in rows if not held_out(k) for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    found = score_documents(spark.createDataFrame(rows, schema).repartition(3)).collect()
    assert len(found) == len(rows)
    by_id = dict((k, text) for k, text, *_ in rows)
    for row in found:
        own = tokens(by_id[row["doc_id"]])
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in own)
        assert row["held_out"] == held_out(row["doc_id"])
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert row["base_score"] == pytest.approx(base, rel=1e-9)
        assert row["score"] < 0


def test_class_model_gives_probabilities_near_the_counts():
    draw = np.random.default_rng(4)
    chance = draw.dirichlet(np.full(256, 0.1), size=257)
    counts = np.stack([draw.multinomial(20_000, row) for row in chance]).astype(float)
    counts[5] = 0
    whole = (counts.sum(axis=0) + 1) / (counts.sum() + 256)
    found = np.exp(fit_classes(counts, whole))
    assert found.sum(axis=1) == pytest.approx(1, abs=1e-4)
    assert np.abs(found[6:] - chance[6:]).sum(axis=1).max() < 0.2
    assert np.abs(found[5] - whole).sum() < 0.2


def test_numbers_are_squeezed_without_loss():
    for values in ([], [7], [1, 2, 3] * 1000, [2**31, 0, 5]):
        assert expand(squeeze(np.array(values, dtype=np.uint32)), np.uint32).tolist() == values
