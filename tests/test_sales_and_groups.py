"""Sale periods, rank movement, true sizes and studio groups on rows made up for these tests."""

from pyspark.sql import functions as F

from shelfwright.functions.catalog import true_gigabytes
from shelfwright.plans import analytics, crawl


def test_sale_periods(spark):
    prices = [("a", 1, "$10", "$5"), ("a", 2, "$10", "$4"), ("a", 4, "$10", "$10"), ("a", 5, "$10", "$8"), ("b", 1, None, "$3"), ("b", 2, None, None)]
    links = spark.createDataFrame(prices, "url_key string, crawl_id long, original_price_text string, final_price_text string")
    got = sorted(tuple(r) for r in crawl.sale_periods(links).collect())
    assert [(r[0], *r[1:5], round(r[5]), r[6]) for r in got] == [("a", 1, 2, 2, 4.0, 60, True), ("a", 5, 5, 1, 8.0, 20, False)]


def test_listing_position_changes(spark):
    history = spark.createDataFrame([(1, "a", 5), (3, "a", 2), (4, "a", 6), (1, "b", 1)], "crawl_id long, url_key string, rank long")
    got = {tuple(r) for r in crawl.listing_position_changes(history).collect()}
    assert got == {(1, "a", 5, None, None, None), (3, "a", 2, 1, 5, 3), (4, "a", 6, 3, 2, -4), (1, "b", 1, None, None, None)}


def test_true_gigabytes(spark):
    want = {"512 MB RAM": 0.5, "1.5 GB": 1.5, "DDR4 32 GB": 32.0, "2tb": 2048.0, "1,5 GB": None, "4 GBs, 8 GB": 8.0, "8": None, "": None, "1..5 GB": None, "x16 GB": 16.0}
    rows = spark.createDataFrame([(t,) for t in [*want, None]], "t string").select("t", true_gigabytes(F.col("t")).alias("gb"))
    assert {r.t: r.gb for r in rows.collect()} == want | {None: None}


def test_studio_group_report(spark):
    rows = [("g", "A", "B", 10.0), ("g", "A", "B", None), ("h", "B", "B", 20.0), ("i", None, "C", None), ("j", None, None, 5.0)]
    clean = spark.createDataFrame(rows, "name string, developer string, publisher string, final_price_number_discount double")
    assert {tuple(r) for r in analytics.studio_group_report(clean).collect()} == {("A", 2, 3, 2, 15.0), ("C", 1, 1, 1, None)}


def test_near_duplicate_groups_hold_copies_and_near_copies(spark):
    base = " ".join(f"word{i}" for i in range(60))
    edited = base.replace("word30", "changed")
    rows = [*[(f"a{i}", base) for i in range(5)], ("b0", edited), ("b1", edited.upper()), ("c", "too short"), ("d", " ".join(f"other{i}" for i in range(20)))]
    docs = spark.createDataFrame(rows, "doc_id string, description string")
    got = {r.doc_id: (r.group_id, r.group_size) for r in analytics.near_duplicate_groups(docs).collect()}
    assert got == {**{f"a{i}": ("a0", 7) for i in range(5)}, "b0": ("a0", 7), "b1": ("a0", 7), "d": ("d", 1)}
