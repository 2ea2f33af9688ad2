"""Repair fetches, record history, free games, field coverage and latest fetches on rows made up for these tests."""

import datetime as dt
import re
import tempfile

from shelfwright import schemas
from shelfwright.operators import pages as page_ops
from shelfwright.plans import crawl

HOST = "https://store.gamemart.test"
DAY = dt.datetime(2026, 1, 5)
DETAIL = (
    "<html><div id='game_area_description'>Text</div><div class='game_area_sys_req_leftCol'><ul class='bb_ul'>"
    "<li><strong>a</strong>4 GB RAM</li><li><strong>b</strong>9 GB storage</li><li><strong>c</strong>Core i5</li>"
    "</ul></div></html>"
)


def refetch(number, path, status=200, location=None, html=None, crawl_id=1):
    return (number, HOST + path, DAY + dt.timedelta(minutes=number), status, location, html, crawl_id)


def small_crawl(spark, prices):
    """One listing page with games 0, 1, ...; only game 0 has a detail page."""
    rows = "".join(
        f"<a class='search_result_row' href='/app/{n}/g/'><div class='search_name'><span class='title'>g{n}</span></div>"
        f"<div class='discount_final_price'>{price}</div></a>"
        for n, price in enumerate(prices)
    )
    pages = [
        (1, f"{HOST}/search/?filter=topsellers&page=1", DAY, 200, f"<html>{rows}</html>", 1),
        (2, f"{HOST}/app/0/g/", DAY, 200, DETAIL, 1),
    ]
    runs = [(1, DAY, None, "s", HOST + "/search/?filter=topsellers&page={page}", "gamemart.test", "{}")]
    return crawl.CrawlPages(spark.createDataFrame(pages, schemas.STORE_PAGES), spark.createDataFrame(runs, schemas.CRAWL_RUNS))


def test_free_games_cost_nothing(spark):
    texts = {"Free": True, " free To Play\n": True, "FREE\tweekend": True, "Freedom": False, "Free 2 Play": False, "": False, None: False, "5€": False}
    rows = [
        (1, text or str(i), 1, i, "n", "", None, text, "u", ["d"], None, "dev", "pub", "tag", ["1 GB RAM", "1 GB storage", "Core i3"])
        for i, text in enumerate(texts)
    ]
    names = "crawl_id long, url_key string, page_no int, row_pos int, name string, release_text string, original_price_text string, final_price_text string, detail_url string, description_nodes array<string>, review_summary string, developer string, publisher string, game_tag string, requirement_lines array<string>"
    got = crawl.free_game_records(spark.createDataFrame(rows, names)).collect()
    assert {r.url_key for r in got} == {text for text, free in texts.items() if free}
    assert {(r.final_price_number_discount, r.final_price_number_original) for r in got} == {(0.0, 0.0)}


def test_field_coverage(spark):
    listing = spark.createDataFrame(
        [(1, "a", None, " ", "1", "l"), (1, "b", "r", None, "2", "l"), (3, "", "r", None, "3", "l")],
        "crawl_id long, name string, release_text string, original_price_text string, final_price_text string, link string",
    )
    details = spark.createDataFrame(
        [(3, [], "r", "d", None, "t", ["x"])],
        "crawl_id long, description_nodes array<string>, review_summary string, developer string, publisher string, game_tag string, requirement_lines array<string>",
    )
    got = {(r.crawl_id, r.field): tuple(r)[2:] for r in crawl.field_coverage_per_run(listing, details).collect()}
    assert len(got) == 2 * 5 + 6
    assert got[1, "release_text"] == (2, 1, 0.5, None, None) and got[3, "release_text"] == (1, 1, 1.0, 0.5, 0.5)
    assert got[3, "name"] == (1, 0, 0.0, 1.0, -1.0) and got[1, "original_price_text"] == (2, 0, 0.0, None, None)
    assert got[3, "description_nodes"][:2] == (1, 0) and got[3, "requirement_lines"][:2] == (1, 1)


def test_latest_fetch_is_chosen_without_html(spark, tables):
    from shelfwright.sources.tables import read_store_pages

    plan = page_ops.latest_page_fetches(read_store_pages(spark, tables))._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan and not re.search(r"struct\([^)]*html", plan)
