"""Crawl plans checked against brute-force versions over the extracted rows."""

import tempfile
from urllib.parse import urlsplit

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfwright.functions.catalog import parse_price
from shelfwright.plans import crawl as C
from shelfwright.sources.tables import read_crawl_runs, read_store_pages


@pytest.fixture(scope="module")
def crawl(spark, tables):
    return C.CrawlPages(read_store_pages(spark, tables), read_crawl_runs(spark, tables))


def py_url_key(link):
    base = link.split("#", 1)[0]
    parts = urlsplit(base)
    if "?" in base:
        path_part, query = base.split("?", 1)
    else:
        path_part, query = base, None
    authority = f"{parts.scheme}://{parts.netloc}"
    path = path_part[len(authority):]
    key = authority.lower() + path
    if query is not None:
        args = query.split("&")
        args.sort(key=lambda a: (a.split("=", 1)[0], a.split("=", 1)[1] if "=" in a else "", a))
        key += "?" + "&".join(args)
    return key


def test_dedupe_links_brute_force(crawl):
    listing = crawl.in_domain().toPandas()
    listing["url_key"] = listing["link"].map(py_url_key)
    listing = listing.sort_values(["crawl_id", "url_key", "page_no", "row_pos"])
    expected = listing.groupby(["crawl_id", "url_key"]).agg(
        page_no=("page_no", "first"), row_pos=("row_pos", "first"), n_listed=("link", "size")
    ).reset_index()
    got = crawl.links().select("crawl_id", "url_key", "page_no", "row_pos", "n_listed").toPandas()
    merged = expected.merge(got, on=["crawl_id", "url_key"], how="outer", suffixes=("_e", "_g"), indicator=True)
    assert (merged["_merge"] == "both").all()
    assert (merged["page_no_e"] == merged["page_no_g"]).all()
    assert (merged["row_pos_e"] == merged["row_pos_g"]).all()
    assert (merged["n_listed_e"] == merged["n_listed_g"]).all()


def test_funnel_never_grows_and_records_are_unique(crawl):
    funnel = C.crawl_funnel_counts(crawl).collect()
    for r in funnel:
        seq = [r.n_listing_rows, r.n_in_domain, r.n_links, r.n_with_detail, r.n_complete, r.n_records]
        assert seq == sorted(seq, reverse=True)
    records = crawl.records()
    assert records.count() == records.select("crawl_id", "url_key").distinct().count()
    assert sum(r.n_records for r in funnel) == records.count()
    bad = records.filter(
        (F.col("review_summary") == "") | F.col("minimum_cpu").isNull() | F.col("minimum_rom").isNull()
        | F.col("minimum_ram").isNull()
        | (F.col("final_price_number_discount").isNull() & F.col("final_price_number_original").isNull())
    )
    assert bad.count() == 0


def test_history_reports_brute_force(crawl):
    links = crawl.links()
    df = links.select("crawl_id", "url_key", "page_no", "row_pos", parse_price(F.col("final_price_text")).alias("p")).toPandas()
    # rank within run
    df = df.sort_values(["crawl_id", "page_no", "row_pos"])
    df["rank"] = df.groupby("crawl_id").cumcount() + 1
    got = C.topseller_rank_history(links).toPandas().merge(df, on=["crawl_id", "url_key"])
    assert (got["rank_x"] == got["rank_y"]).all() and len(got) == len(df)
    # price changes between consecutive listing runs
    changes = set()
    for key, g in df.sort_values("crawl_id").groupby("url_key"):
        rows = list(zip(g["crawl_id"], g["p"]))
        for (c1, p1), (c2, p2) in zip(rows, rows[1:]):
            same = (pd.isna(p1) and pd.isna(p2)) or (p1 == p2)
            if not same:
                changes.add((key, c1, c2))
    got = {(r.url_key, r.from_crawl_id, r.to_crawl_id) for r in C.price_changes_between_runs(links).collect()}
    assert got == changes
    # new and dropped per run
    by_run = {c: set(g["url_key"]) for c, g in df.groupby("crawl_id")}
    runs = sorted(by_run)
    seen, expected = set(), {}
    for i, c in enumerate(runs):
        prev = by_run[runs[i - 1]] if i else set()
        expected[c] = (len(by_run[c]), len(by_run[c] - seen), len(prev - by_run[c]) if i else 0)
        seen |= by_run[c]
    got = {r.crawl_id: (r.n_listed, r.n_new, r.n_dropped) for r in C.new_and_dropped_games_per_run(links).collect()}
    assert got == expected
