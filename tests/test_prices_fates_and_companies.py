"""True prices, ranks around sales, lost games, companies and repaired feed lines; small rows are made up for these tests."""

import json

import pytest
from oracle_helpers import assert_same_rows
from pyspark.sql import functions as F

from shelfwright import jobs
from shelfwright.functions.catalog import true_price
from shelfwright.plans import companies, crawl


def test_prices_are_read_by_the_marks_of_their_currency(spark):
    want = {
        "$12,599.99": (12599.99, "USD"), "1.250.000₫": (1250000, "VND"), "19,99 €": (19.99, "EUR"), " € 1.000": (1000, "EUR"),
        "$1000.5": (1000.5, "USD"), "Free": (0, None), "free To Play\n": (0, None),
        **dict.fromkeys(["$1,00", "$12,5999", "$5$", "5", "$", "Free 2 Play", "Freedom", "$1.999", "", "₫1,000", "$5 €", None], (None, None)),
    }
    rows = spark.createDataFrame([(t,) for t in want], "t string").select("t", true_price(F.col("t")).alias("p")).select("t", "p.*")
    assert {r.t: (r.amount, r.currency) for r in rows.collect()} == want


def test_an_unreadable_original_price_takes_the_charged_one(spark):
    links = [(1, "a", "$4.99", None), (1, "b", "?", "$9.99"), (1, "c", "Free", "9,99€"), (1, "d", "40.000₫", "x"), (1, "e", None, None)]
    table = spark.createDataFrame(links, "crawl_id long, url_key string, final_price_text string, original_price_text string")
    assert {tuple(r)[1:] for r in crawl.true_listing_prices(table).collect()} == {
        ("a", 4.99, "USD", 4.99, "USD", True),
        ("b", None, None, 9.99, "USD", False),
        ("c", 0.0, None, 9.99, "EUR", True),
        ("d", 40000.0, "VND", 40000.0, "VND", False),
        ("e", None, None, None, None, False),
    }


def test_ranks_around_sales_skip_runs_without_the_game(spark):
    sales = spark.createDataFrame(
        [("a", 3, 5, 50.0), ("a", 9, 9, 10.0), ("b", 1, 1, 20.0)],
        "url_key string, first_crawl_id long, last_crawl_id long, max_discount_pct double",
    )
    ranks = [("a", 1, 9), ("a", 2, 8), ("a", 3, 4), ("a", 5, 2), ("a", 7, 6), ("a", 9, 7), ("b", 1, 3)]
    history = spark.createDataFrame(ranks, "url_key string, crawl_id long, rank long")
    assert {tuple(r) for r in crawl.sale_rank_effect(sales, history).collect()} == {
        ("a", 3, 5, 50.0, 8, 2, 6, 6), ("a", 9, 9, 10.0, 6, 7, None, -1), ("b", 1, 1, 20.0, None, 3, None, None),
    }


def test_fates_agree_with_the_records_and_the_catalogue(spark, tables):
    fates = jobs.explain_missing_games(spark, tables).cache()
    keys = ["crawl_id", "url_key"]
    assert fates.count() == fates.select(*keys).distinct().count()

    def found(df):
        return {tuple(r) for r in df.select(*keys).collect()}

    assert found(fates.filter("fate = 'published'")) == found(jobs.crawl_to_catalog(spark, tables))
    early = "fate IN ('off_site', 'no_detail_page', 'incomplete', 'no_price')"
    assert found(fates.filter(f"NOT {early}")) == found(jobs.pages_to_records(spark, tables))
    assert found(fates.filter("fate != 'off_site'")) == found(jobs.dedupe_links(spark, tables))


def test_repaired_lines_are_the_quarantined_ones(spark, tables, tmp_path):
    for _ in range(2):
        lines = jobs.repair_feed_lines(spark, tables, str(tmp_path))
    quarantined = jobs.feed_quarantine(spark, tables)
    assert_same_rows(lines.select(*quarantined.columns).collect(), quarantined.collect())
    added = spark.read.parquet(f"{tmp_path}/raw_records").count()
    assert 0 < added == lines.filter("repaired").count()
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == lines.count() - added
