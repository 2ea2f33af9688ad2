"""Audited catalogue loads, the page store, and tables that stay whole without Spark's own markers."""

import datetime as dt
import hashlib
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfwright import jobs, schemas
from shelfwright.plans import crawl
from shelfwright.plans.loads import CatalogLoads
from shelfwright.plans.page_store import PageStore
from shelfwright.sources.tables import read_page_refetches, read_store_pages

COLUMNS = "crawl_id bigint, url_key string, " + ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in schemas.CLEAN_CATALOG
)
HOST = "https://store.gamemart.test"
DAY = dt.datetime(2026, 1, 5)


def clean_row(crawl_id, url_key, game_id, publisher_id):
    keys = {"crawl_id": crawl_id, "url_key": url_key, "game_id": game_id, "publisher_id": publisher_id}
    return tuple(keys.get(field.split()[0]) for field in COLUMNS.split(", "))


def load_all(spark, rows, runs):
    loads = CatalogLoads(spark, f"{tempfile.mkdtemp()}/catalog")
    table = spark.createDataFrame(rows, COLUMNS)
    for run in runs:
        loads.load(table, run)
    return loads


def outcome(loads):
    return {(r.load_no, r.table_name): (r.crawl_id, r.is_replay, r.n_added, r.n_violations) for r in loads.history().collect()}


def test_violations_count_where_an_added_row_has_the_key(spark):
    rows = [
        clean_row(1, "a", "g1", "p1"), clean_row(1, "b", "g2", "p1"), clean_row(1, "c", None, None), clean_row(1, "d", None, "p2"),
        clean_row(2, "a", "g1", "p3"), clean_row(2, "b", "g3", "p2"), clean_row(2, "c", "g4", "p1"),
        clean_row(3, "a", "g5", "p4"),
    ]
    loads = load_all(spark, rows, [1, 2, 3, 1, 2])
    got = outcome(loads)
    assert got[1, "games"] == (1, False, 4, 1)  # one for all missing keys
    assert got[1, "game_companies"] == (1, False, 4, 2)  # p1 twice, and a missing one
    assert got[2, "games"] == (2, False, 3, 1)  # g1 again
    assert got[2, "game_companies"] == (2, False, 3, 2)  # p1 and p2 again
    assert got[3, "games"] == (3, False, 1, 0) and got[3, "game_companies"] == (3, False, 1, 0)
    for table in ("game_details", "system_requirements"):
        assert [got[n, table][3] for n in range(1, 6)] == [0] * 5
    assert {got[n, table] for n in (4, 5) for table in schemas.CATALOG_TABLES} == {(1, True, 0, 0), (2, True, 0, 0)}
    assert all(loads.read(table).count() == len(rows) for table in schemas.CATALOG_TABLES)


def test_late_rows_of_a_loaded_run_are_added(spark):
    first = [clean_row(1, "a", "g1", "p1")]
    loads = load_all(spark, first, [1])
    loads.load(spark.createDataFrame(first + [clean_row(1, "b", "g1", "p2")], COLUMNS), 1)
    assert outcome(loads)[2, "games"] == (1, True, 1, 1) and loads.read("games").count() == 2


def test_unfinished_load_is_ignored_and_replaced(spark):
    rows = [clean_row(1, "a", "g1", "p1"), clean_row(2, "b", "g2", "p2")]
    loads = load_all(spark, rows, [1])
    # What a load leaves behind that stopped before its history was written.
    spark.createDataFrame(rows, COLUMNS).select("game_id").write.parquet(f"{loads.path}/games/load=2")
    assert loads.read("games").count() == 1
    loads.load(spark.createDataFrame(rows, COLUMNS), 2)
    assert sorted(r.game_id for r in loads.read("games").collect()) == ["g1", "g2"]


def test_history_of_the_crawl(spark, tables):
    base = tempfile.mkdtemp()
    history = jobs.catalog_load_history(spark, tables, base).collect()
    clean = spark.read.parquet(f"{base}/by_run").collect()
    per_run = Counter(r.crawl_id for r in clean)
    seen, want = Counter(), {}
    for number, run in enumerate(sorted(per_run), 1):
        games = [r for r in clean if r.crawl_id == run]
        for table, key in (("games", "game_id"), ("game_companies", "publisher_id")):
            added = {r[key] for r in games}
            seen.update((table, r[key]) for r in games)
            want[number, table] = (run, False, len(games), sum(k is None or seen[table, k] > 1 for k in added))
    got = {(r.load_no, r.table_name): (r.crawl_id, r.is_replay, r.n_added, r.n_violations) for r in history}
    assert len(got) == 2 * 4 * len(per_run)
    assert {k: v for k, v in got.items() if k in want} == want
    assert {v[1:] for (number, _), v in got.items() if number > len(per_run)} == {(True, 0, 0)}


def test_every_fetch_can_be_restored(spark, tables, odd_tables):
    for folder in (tables, odd_tables):
        pages, repairs = read_store_pages(spark, folder), read_page_refetches(spark, folder)
        at_once, by_run = (PageStore(spark, tempfile.mkdtemp()) for _ in range(2))
        at_once.load(pages, "store_pages", "page_id")
        at_once.load(repairs, "page_refetches", "refetch_id")
        by_run.load(repairs, "page_refetches", "refetch_id")
        for part in ("crawl_id > 13", "crawl_id <= 13", "true"):
            by_run.load(pages.filter(part), "store_pages", "page_id")
        for store in (at_once, by_run):
            for source, key, rows in (("store_pages", "page_id", pages), ("page_refetches", "refetch_id", repairs)):
                back = store.restore(source, key, rows.columns)
                assert back.exceptAll(rows).isEmpty() and rows.exceptAll(back).isEmpty()
        bodies = {hashlib.sha256(r.html.encode()).hexdigest() for r in pages.select("html").union(repairs.select("html")).collect() if r.html is not None}
        assert sorted(r.content_id for r in by_run.contents().collect()) == sorted(bodies)
        assert sorted(at_once.report().drop("html").collect()) == sorted(by_run.report().drop("html").collect())


@pytest.fixture
def no_spark_markers(spark):
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    settings.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    yield
    settings.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")


def raw_records(spark, rows):
    fields = [f.name for f in schemas.RAW_RECORD]
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.RAW_RECORD)
    made = [(run, key, *[tag if f == "game_tag" else None for f in fields]) for run, key, tag in rows]
    return spark.createDataFrame(made, f"crawl_id long, url_key string, {types}")


def test_listing_pages_count_however_their_address_is_written(spark):
    def listing(n):
        return f"<html><a class='search_result_row' href='/app/{n}/g/'><span class='title'>g{n}</span></a></html>"

    queries = ["filter=topsellers&page=1", "page=2&filter=topsellers", "filter=topsellers&page=3&l=en", "filter=topsellers&page=4#top"]
    pages = [(n, f"{HOST}/search/?{query}", DAY, 200, listing(n), 1) for n, query in enumerate(queries, 1)]
    runs = [(1, DAY, None, "s", HOST + "/search/?filter=topsellers&page={page}", "gamemart.test", "{}")]
    made = crawl.CrawlPages(spark.createDataFrame(pages, schemas.STORE_PAGES), spark.createDataFrame(runs, schemas.CRAWL_RUNS))
    assert sorted(r.page_no for r in made.links().collect()) == [1, 2, 3, 4]
    assert [tuple(r)[1:4] for r in crawl.crawl_funnel_counts(made).collect()] == [(4, 4, 4)]


def test_missing_parents_are_found(spark, tables):
    assert jobs.check_foreign_key(spark, tables).count() == 0
    games = jobs.table_games(spark, tables).select("game_id").distinct().orderBy("game_id").limit(3)
    gone = {r.game_id for r in games.collect()}
    listed = ", ".join(f"'{g}'" for g in gone)
    found = jobs.check_foreign_key(spark, tables, parents=f"game_id not in ({listed})").groupBy("game_id").agg(F.count("*").alias("n"))
    assert {r.game_id: r.n for r in found.collect()} == dict.fromkeys(gone, 3)
