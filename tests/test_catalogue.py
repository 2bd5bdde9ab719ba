"""The merged catalogue against plain Python, and running totals of hot groups."""

from __future__ import annotations

import random
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.functions.parsers import parse_installs, update_date
from marketlens.operators.shares import reach_shares, value_range
from marketlens.plans.catalogue import _day_blocks
from marketlens.sources.csv_lines import read_listing_csv


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_unified_catalogue(spark, data_root, name):
    folder = f"{data_root}/{name}"
    tables = {
        "export_rows": spark.read.parquet(f"{folder}/app_listings.parquet"),
        "file_rows": read_listing_csv(spark.read.parquet(f"{folder}/listing_lines.parquet")),
        "feed_packages": jobs.current_listings_upsert(spark, folder),
    }
    apps = defaultdict(list)
    for source, table in tables.items():
        columns = ["app", update_date("last_updated"), parse_installs("installs"), "genres"]
        for app, *values in table.where("app IS NOT NULL").select(*columns).collect():
            key = unicodedata.normalize("NFC", app).strip("".join(map(chr, range(33)))).lower()
            apps[key].append((source, *values))
    expected = {}
    for key, rows in apps.items():
        updated = max((r[1] for r in rows if r[1]), default=None)
        latest = [r for r in rows if r[1] == updated]
        counts = [sum(r[0] == source for r in rows) for source in tables]
        genres = sorted({r[3] for r in latest if r[3] is not None})
        expected[key] = (*counts, updated, max((r[2] for r in latest if r[2] is not None), default=None), genres)
    found = jobs.unified_app_catalogue(spark, folder).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected
    assert len(found) == len(expected)


@pytest.mark.parametrize("descending", [False, True])
def test_shares_are_reached_exactly(spark, descending):
    draw = random.Random(2)
    groups = {None: [0], "few": [5, 5, 9], "many": [int(10 ** draw.uniform(0, 12)) for _ in range(3000)], "same": [7] * 40}
    rows = [(group, value) for group, values in groups.items() for value in values]
    counts = spark.createDataFrame(rows, "group string, value long").groupBy("group", "value").agg(F.count("*").alias("n"))
    found = reach_shares(counts, [1, 25, 80, 100], F.col("n"), descending).collect()
    assert len(found) == 4 * len(groups)
    for row in found:
        values = sorted(groups[row["group"]], reverse=descending)
        at = next(k for k in range(len(values)) if 100 * (k + 1) >= row["percent"] * len(values))
        assert row["value"] == values[at]
        assert row["items_before"] == row["weight_before"] == values.index(values[at])


def test_ranges_keep_the_order(spark):
    values = [*range(3000), *(10**k + d for k in range(4, 18) for d in (-1, 0, 1))]
    rows = spark.createDataFrame([(v,) for v in sorted(values)], "v long").select("v", value_range(F.col("v"))).collect()
    assert all(a[1] <= b[1] <= b[0] for a, b in zip(rows, rows[1:]))
    assert len({r[1] for r in rows}) < len(values)


def test_stays_are_cut_into_blocks_that_cover_each_day_once(spark):
    draw = random.Random(5)
    stays = [(0, 1), (1, 2), (17_532, 17_897), *((a, a + draw.randint(1, 900)) for a in draw.sample(range(20_000), 200))]
    rows = spark.createDataFrame(stays, "first int, until int").select("first", "until", _day_blocks(F.col("first"), F.col("until")))
    for first, until, blocks in rows.collect():
        assert sorted(day for k, b in blocks for day in range(b << k, (b + 1) << k)) == list(range(first, until))
        assert len(blocks) <= 2 * (until - first).bit_length()
