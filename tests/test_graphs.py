"""Name clustering and genre PageRank against brute-force computations."""

from __future__ import annotations

import unicodedata

import numpy as np

from marketlens.functions.text import name_key_text
from marketlens.plans.breakdowns import genre_cooccurrence, genre_split_counts
from marketlens.plans.graphs import app_name_clusters, genre_rank
from marketlens.operators.cleaning import clean_listings


def edit_distance_one(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_clusters(keys, min_length=8):
    parent = {k: k for k in keys}

    def find(k):
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    eligible = [k for k in keys if len(k) >= min_length]
    for i, a in enumerate(eligible):
        for b in eligible[i + 1:]:
            if edit_distance_one(a, b):
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for k in keys:
        groups.setdefault(find(k), []).append(k)
    return {k: min(g) for g in groups.values() for k in g}


def test_name_key_rules():
    composed = unicodedata.normalize("NFD", "Délta Notes")
    assert name_key_text("  " + composed + "\t") == "délta notes"
    assert name_key_text(" ÉCOLE ") == "école"
