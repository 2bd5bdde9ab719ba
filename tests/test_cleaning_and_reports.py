"""Cleaning and the standard reports on a hand-checkable table, plus laws on real tables."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.operators import cleaning
from marketlens.operators.junk import without_junk
from marketlens.plans import reports
from marketlens.plans.suite import report_suite, run_report_suite, strict_report_suite
from marketlens.schema import CHECKED_COLUMNS
from tests.fixtures import HAND_ROWS, junk_frame, raw_frame, row_with


@pytest.fixture(scope="module")
def hand(spark):
    raw = raw_frame(spark, HAND_ROWS)
    junk = junk_frame(spark)
    return raw, junk, cleaning.clean_listings(raw, junk), cleaning.clean_listings_strict(raw, junk)


def test_row_counts(hand):
    _, _, apps, strict = hand
    assert apps.count() == 8
    assert strict.count() == 7
    names = sorted(r.app for r in strict.collect())
    assert "Epsilon" not in names and names.count("Beta") == 2


def test_reports(hand):
    _, _, apps, strict = hand
    assert reports.most_installed_apps(apps).first() == ("Alpha", 3_000_000_000)
    assert [tuple(r) for r in reports.apps_per_category(apps).collect()] == [
        ("Tools", 4), ("Arcade", 3), ("Puzzle;Creativity", 1)]
    assert [tuple(r) for r in reports.installs_per_category(apps).collect()] == [
        ("Arcade", 3_000_000_000), ("Tools", 10_100), ("Puzzle;Creativity", 10_000)]
    assert [tuple(r) for r in reports.apps_per_content_rating(apps).collect()] == [("Everyone 10+", 5), ("Teen", 3)]
    assert tuple(reports.largest_apps(apps).first()) == ("Alpha", Decimal("12288.000"))
    assert [tuple(r) for r in reports.free_vs_paid(apps).collect()] == [("Free", 6), ("Paid", 2)]
    assert tuple(reports.most_reviewed_apps(apps).first()) == ("Alpha", 310)
    tools = reports.size_stats_per_category(apps).where("category = 'Tools'").first()
    assert (tools.avg_size_kb, tools.min_size_kb, tools.max_size_kb) == (665.0, Decimal("100.000"), Decimal("1536.000"))
    leaders = reports.top_apps_per_category(apps).where("category = 'Tools'").collect()
    assert sorted(r.app for r in leaders) == ["Beta", "Gamma, Pro"]
    winner = reports.category_winners(apps).where("category = 'Tools'").first()
    assert winner.app == "Beta"
    assert [tuple(r) for r in reports.apps_per_year(apps).collect()] == [(2018, 3), (2017, 3), (2016, 1), (2013, 1)]
    stats = reports.paid_price_stats(apps).first()
    assert (stats.avg_price, stats.total_price, stats.app_count, stats.max_price, stats.min_price) == (
        2.0, Decimal("4.00"), 2, Decimal("3.00"), Decimal("1.00"))
    assert stats.stddev_price == pytest.approx(1.0)
    sample = reports.paid_price_sample_stats(apps).first()
    assert sample.stddev_price == pytest.approx(2 ** 0.5)
    top_2017 = reports.top_categories_per_year(apps).where("year = 2017").collect()
    assert sorted(r.category for r in top_2017) == ["Puzzle;Creativity", "Tools"]
    assert reports.year_winners(apps).where("year = 2017").first().category == "Puzzle;Creativity"
    assert {r.is_free: r.app_count for r in reports.free_vs_paid_strict(strict).collect()} == {True: 5, False: 2}


def test_price_stats_without_paid_rows(spark):
    apps = cleaning.clean_listings(raw_frame(spark, [row_with()]), junk_frame(spark))
    stats = reports.paid_price_stats(apps).collect()
    assert len(stats) == 1 and stats[0].app_count == 0 and stats[0].avg_price is None
    assert reports.paid_price_sample_stats(apps).count() == 0
    one = cleaning.clean_listings(raw_frame(spark, [row_with(type="Paid", price="$2.50")]), junk_frame(spark))
    assert reports.paid_price_sample_stats(one).first().stddev_price is None
    assert reports.paid_price_stats(one).first().stddev_price == 0.0


def test_null_category_is_its_own_group(spark):
    rows = [row_with(app="A", genres=None, installs="100+"), row_with(app="B", genres=None, installs="100+"),
            row_with(app="C", genres="Tools", installs="5+")]
    apps = cleaning.clean_listings(raw_frame(spark, rows), junk_frame(spark))
    counts = {r.category: r.app_count for r in reports.apps_per_category(apps).collect()}
    assert counts == {None: 2, "Tools": 1}
    leaders = reports.top_apps_per_category(apps).where(F.col("category").isNull()).collect()
    assert sorted(r.app for r in leaders) == ["A", "B"]
    assert reports.category_winners(apps).where(F.col("category").isNull()).first().app == "A"


def _without_listed(rows, junk_list, columns, strict):
    listed = {(j.column_name, j.value) for j in junk_list if strict or not j.strict_only}
    return [r for r in rows if all(r[c] is not None and (c, r[c]) not in listed for c in columns)]


def test_junk_join_equals_row_by_row_filter(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/app_listings.parquet")
    junk = spark.read.parquet(f"{data_root}/odd/junk_values.parquet")
    for strict in (False, True):
        want = _without_listed(raw.collect(), junk.collect(), CHECKED_COLUMNS, strict)
        got = without_junk(raw, junk, strict).collect()
        assert Counter(map(tuple, got)) == Counter(map(tuple, want)) and got


def test_changed_junk_table_counts_at_once(spark, data_root, scratch_dir):
    spark.read.parquet(f"{data_root}/odd/app_listings.parquet").write.parquet(f"{scratch_dir}/app_listings.parquet")
    path = f"{scratch_dir}/junk_values.parquet"
    junk = spark.read.parquet(f"{data_root}/odd/junk_values.parquet").checkpoint()
    junk.write.parquet(path)
    assert jobs.drop_sentinels(spark, scratch_dir).where("type = 'Free'").count()
    spark.createDataFrame([("type", "Free", False)], junk.schema).write.mode("append").parquet(path)
    assert not jobs.drop_sentinels(spark, scratch_dir).where("type = 'Free'").count()


def test_quarantine_and_clean_partition_the_raw_rows(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/app_listings.parquet")
    junk = spark.read.parquet(f"{data_root}/odd/junk_values.parquet")
    clean, dropped = cleaning.clean_with_quarantine(raw, junk)
    assert clean.count() + dropped.count() == raw.count()
    reasons = {r.reason for r in dropped.select("reason").distinct().collect()}
    assert reasons <= {f"{k}:{c}" for k in ("null", "junk") for c in
                       ("rating", "reviews", "size", "installs", "type", "price", "content_rating")} | {
        "unreadable:size", "unreadable:installs", "unreadable:price", "unreadable:last_updated"}


def test_trim_is_idempotent(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/app_listings.parquet")
    once = cleaning.trim_strings(raw)
    twice = cleaning.trim_strings(once)
    assert once.exceptAll(twice).count() == 0


def test_report_laws(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.01/app_listings.parquet")
    junk = spark.read.parquet(f"{data_root}/sf0.01/junk_values.parquet")
    apps = cleaning.clean_listings(raw, junk)
    grain, results = run_report_suite(raw, junk)
    try:
        n = apps.count()
        assert reports.apps_per_content_rating(apps, limit=None).agg(F.sum("app_count")).first()[0] == n
        assert reports.free_vs_paid(apps, limit=None).agg(F.sum("app_count")).first()[0] == n
        assert results["apps_per_year"].agg(F.sum("app_count")).first()[0] == n
        assert set(results) == set(report_suite(apps))
    finally:
        grain.unpersist()


def test_results_survive_repartitioning(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.01/app_listings.parquet")
    junk = spark.read.parquet(f"{data_root}/sf0.01/junk_values.parquet")
    a = reports.top_apps_per_category(cleaning.clean_listings(raw, junk))
    b = reports.top_apps_per_category(cleaning.clean_listings(raw.repartition(13), junk))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_strict_suite_builds(spark, hand):
    _, _, _, strict = hand
    results = strict_report_suite(strict)
    assert results["paid_price_stats_strict"].first().app_count == 2


def test_grain_program_equals_row_reports(spark, data_root):
    from marketlens.plans.suite import report_suite
    from tests.helpers import assert_same_rows, spark_rows

    for folder in ("sf0.01", "odd"):
        raw = spark.read.parquet(f"{data_root}/{folder}/app_listings.parquet")
        junk = spark.read.parquet(f"{data_root}/{folder}/junk_values.parquet")
        rows = report_suite(cleaning.clean_listings(raw, junk))
        grain, fast = run_report_suite(raw, junk)
        try:
            for name, df in rows.items():
                assert fast[name].dtypes == df.dtypes, name
                assert_same_rows(spark_rows(fast[name]), spark_rows(df), ordered=name != "top_apps_per_category")
        finally:
            grain.unpersist()


def test_grain_program_without_paid_rows(spark):
    from tests.fixtures import row_with

    raw = raw_frame(spark, [row_with(), row_with(app="Other")])
    grain, fast = run_report_suite(raw, junk_frame(spark))
    try:
        stats = fast["paid_price_stats"].collect()
        assert len(stats) == 1 and stats[0].app_count == 0 and stats[0].stddev_price is None
    finally:
        grain.unpersist()


def test_strict_grain_program_equals_row_reports(spark, data_root):
    from marketlens.plans.suite import run_strict_report_suite
    from tests.helpers import assert_same_rows, spark_rows

    for folder in ("sf0.01", "odd"):
        raw = spark.read.parquet(f"{data_root}/{folder}/app_listings.parquet")
        junk = spark.read.parquet(f"{data_root}/{folder}/junk_values.parquet")
        rows = strict_report_suite(cleaning.clean_listings_strict(raw, junk))
        grain, fast = run_strict_report_suite(raw, junk)
        try:
            assert set(rows) == set(fast)
            for name, df in rows.items():
                assert fast[name].dtypes == df.dtypes, name
                assert_same_rows(spark_rows(fast[name]), spark_rows(df), ordered=True)
        finally:
            grain.unpersist()
