"""Removed repeats against a search for every string of 200 bytes.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from marketlens.llm import repeated_text


def expected(texts):
    data = [(text or "").encode() for text in texts]
    windows = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    rows = []
    for number, d in enumerate(data):
        covered = bytearray(len(d))
        for i in range(len(d) - 199):
            if windows[d[i : i + 200]] > 1:
                covered[i : i + 200] = b"\1" * 200
        kept = bytes(x for x, gone in zip(d, covered, strict=True) if not gone)
        spans = sum(1 for i, gone in enumerate(covered) if gone and not (i and covered[i - 1]))
        rows.append((number, len(d), sum(covered), spans, hashlib.sha256(kept).hexdigest()))
    return rows


def found(spark, texts):
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    kept = repeated_text.remove_repeats(documents).drop("kept")
    return sorted(map(tuple, kept.collect()))


def periodic_texts(draw):
    """Texts of short periods, in which a string can begin again within itself and end anywhere."""
    texts = []
    for _ in range(150):
        unit = "".join(draw.choice("ab") for _ in range(draw.randint(1, 9)))
        noise = "".join(draw.choice("abcd") for _ in range(draw.randint(0, 60)))
        texts.append(noise + unit * (draw.randint(150, 420) // len(unit)) + noise[::-1])
    return texts


def test_periodic_texts(spark):
    texts = periodic_texts(random.Random(5))
    assert found(spark, texts) == expected(texts)


@pytest.mark.parametrize("sorted_contexts", [10_000, 3])
def test_passage_with_many_surroundings(spark, monkeypatch, sorted_contexts):
    monkeypatch.setattr(repeated_text, "SORTED_CONTEXTS", sorted_contexts)
    draw = random.Random(6)
    letters = lambda n: "".join(draw.choice("abcdefgh ") for _ in range(n))
    passage = letters(330)
    texts = [letters(draw.randint(0, 250)) + passage[: draw.randint(190, 330)] + letters(draw.randint(0, 250)) for _ in range(60)]
    texts += [*periodic_texts(draw)[:20], None, "", "é" * 150, "é" * 99 + "xx"]
    assert found(spark, texts) == expected(texts)
