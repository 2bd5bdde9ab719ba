"""Filters of hashes: none is missed, few others pass, and the array stays small."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import hash_filters


@pytest.mark.parametrize("greatest", [28, 20])
def test_filter_is_small_and_misses_none(spark, monkeypatch, greatest):
    monkeypatch.setattr(hash_filters, "GREATEST", greatest)
    hashes = spark.range(300_000).select(F.xxhash64("id").alias("hash"))
    bits = hash_filters.hash_filter(hashes)
    held = hashes.toPandas()["hash"].to_numpy().view(np.uint64)
    others = np.random.default_rng(3).integers(0, 1 << 64, 300_000, dtype=np.uint64)
    assert hash_filters.may_hold(bits, held).all()
    assert 64 * len(bits) <= min(16 * len(held), 1 << greatest)
    assert hash_filters.may_hold(bits, others).mean() < (0.05 if greatest == 28 else 0.5)


def test_filter_of_an_empty_table(spark):
    bits = hash_filters.hash_filter(spark.range(0).select(F.xxhash64("id").alias("hash")))
    assert not bits.any()
