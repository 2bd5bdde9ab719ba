"""Phrases and their scores against plain counting."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from marketlens.llm import phrases
from marketlens.llm.phrases import build_automaton, find_phrases, read_automaton

SCHEMA = "doc_id long, text string, lang string, n long, phrase string"


def counted(rows, least, limit):
    """All results for rows of (text, lang), by counting every phrase."""
    f, total = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            f.update((lang, *words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = defaultdict(list)
    for (lang, *words), a in f.items():
        around = [n for (other, *more), n in f.items() if other == lang and len(more) > len(words) and n == a and " ".join(words) in " ".join(more)]
        inside = any(words == more[i : i + len(words)] for (other, *more), n in f.items() if around and other == lang and len(more) > len(words) and n >= a for i in range(len(more)))
        if len(words) > 1 and a >= least and not inside:
            parts = [(f[(lang, *words[:k])], f[(lang, *words[k:])]) for k in range(1, len(words))]
            score, _, left, right = min((1000 * a * total[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(parts))
            found[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return sorted(
        (lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
        for lang, own in found.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(own)[:limit], 1)
    )


@pytest.mark.parametrize("at_once", [phrases.WORDS_AT_ONCE, 200])
def test_phrases_match_plain_counting(spark, prose, monkeypatch, at_once):
    monkeypatch.setattr(phrases, "WORDS_AT_ONCE", at_once)
    texts = [(prose(60), "en") for _ in range(12)] + [("New York City, new york city! Élan vital\tÉlan vital", "fr")] * 4
    texts += [(None, "en"), ("", None), ("of the river", None), ("of the river. of THE", None), ("of the of the of the", ""), ("...", "en")]
    rows = [(i, text, lang, 1, "own") for i, (text, lang) in enumerate(texts)]
    found = find_phrases(spark.createDataFrame(rows, SCHEMA).repartition(3), least=2, limit=150)
    assert sorted(map(tuple, found.collect())) == counted(texts, 2, 150)


def test_scores_beyond_64_bits(spark):
    rows = [(0, "big deal " * 300_000, "en", 1, None)]
    row = find_phrases(spark.createDataFrame(rows, SCHEMA), limit=1).first()
    assert row["score"] == 1000 * row["a"] * row["n"] // (row["l"] * row["r"])
    assert row["n"] == 600_000


def test_automaton_keeps_equal_states_once():
    sequences = [((), 2), (("a", "x", "y"), 1), (("b",), 3), (("b", "x", "y"), 1), (("c", "x", "z"), 5)]
    states = build_automaton(sequences)
    expected = Counter()
    for words, weight in sequences:
        expected.update({words[:k]: weight for k in range(1, len(words) + 1)})
    assert list(read_automaton(states)) == sorted(expected.items())
    assert len(states) == 6


def test_no_texts(spark):
    assert find_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
