"""Page and crawl reports against brute-force pandas / Python versions."""

import hashlib
import os
import re
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F
from test_crawl import py_url_key

from shelfwright import jobs
from shelfwright.plans import crawl as C
from shelfwright.plans import documents
from shelfwright.sources.tables import read_crawl_runs, read_game_docs, read_store_pages


@pytest.fixture(scope="module")
def pages_pd(tables):
    return duckdb.connect().execute(f"SELECT * FROM '{tables}/store_pages.parquet'").fetchdf()


def usable(df):
    return (df["status"] == 200) & df["html"].notna()


def test_latest_page_fetches(spark, tables, pages_pd):
    df = pages_pd.copy()
    counts = df.groupby(["crawl_id", "url"]).size().rename("n").reset_index()
    ok = df[usable(df)].sort_values(["fetched_at", "page_id"]).groupby(["crawl_id", "url"]).tail(1)
    expected = ok.merge(counts, on=["crawl_id", "url"])
    got = jobs.latest_page_fetches(spark, tables).toPandas()
    merged = expected.merge(got, on=["crawl_id", "url"], suffixes=("_e", "_g"))
    assert len(merged) == len(expected) == len(got)
    assert (merged["page_id_e"] == merged["page_id_g"]).all()
    assert (merged["n"] == merged["n_fetches"]).all()
    assert (merged["html_e"] == merged["html_g"]).all()


def test_page_fetch_health(spark, tables, pages_pd):
    df = pages_pd.copy()

    def kind(url):
        host = re.match(r"^[a-zA-Z]+://([^/?#]*)", url)
        host = host.group(1).lower() if host else ""
        path = re.sub(r"^[a-zA-Z]+://[^/?#]*", "", url).split("?")[0].split("#")[0]
        query = url.split("?", 1)[1].split("#")[0] if "?" in url else ""
        args = dict(a.split("=", 1) for a in query.split("&") if "=" in a)
        if host == "store.gamemart.test" and path == "/search/" and args.get("filter") == "topsellers" \
                and re.fullmatch(r"[0-9]+", args.get("page", "")) and int(args["page"]) > 0:
            return "listing"
        if host == "store.gamemart.test" and path.startswith("/app/"):
            return "detail"
        return "other"

    runs = duckdb.connect().execute(f"SELECT crawl_id, started_at FROM '{tables}/crawl_runs.parquet' ORDER BY crawl_id").fetchdf()
    next_start = dict(zip(runs["crawl_id"], list(runs["started_at"][1:]) + [None]))
    df["page_kind"] = df["url"].map(kind)
    df["ok"] = usable(df)
    df["trunc"] = df["ok"] & ~df["html"].fillna("").str.rstrip().str.lower().str.endswith("</html>")
    df["late"] = [ns is not None and pd.notna(ns) and f >= ns for f, ns in zip(df["fetched_at"], df["crawl_id"].map(next_start))]
    df["dup"] = df.duplicated(["crawl_id", "url", "fetched_at", "html"])
    expected = df.groupby(["crawl_id", "page_kind"]).agg(
        n_rows=("url", "size"), n_ok=("ok", "sum"), n_truncated=("trunc", "sum"), n_repeat=("dup", "sum"), n_late=("late", "sum")
    ).reset_index()
    got = jobs.page_fetch_health(spark, tables).toPandas()
    merged = expected.merge(got, on=["crawl_id", "page_kind"], suffixes=("_e", "_g"))
    assert len(merged) == len(expected) == len(got)
    for c in ["n_rows", "n_ok", "n_truncated", "n_repeat", "n_late"]:
        assert (merged[c + "_e"] == merged[c + "_g"]).all(), c
    assert (merged["n_rows_g"] == merged["n_ok_g"] + merged["n_error"]).all()


def test_seed_pages_and_hash_keys(spark, tables):
    runs = read_crawl_runs(spark, tables)
    seeds = C.seed_pages(runs, 3, 5).collect()
    templates = {r.seed_template for r in runs.collect()}
    assert {(r.seed_template, r.page_no, r.url) for r in seeds} == {
        (t, p, t.replace("{page}", str(p))) for t in templates for p in (3, 4, 5)
    }
    assert C.seed_pages(runs, 5, 3).count() == 0
    keys = jobs.hash_game_keys(spark, tables).collect()
    assert all(r.game_key == hashlib.sha256(r.url_key.encode("utf-8")).hexdigest() for r in keys)
    assert len({r.game_key for r in keys}) == len(keys)


def test_missing_and_unlisted_detail_pages(spark, tables, pages_pd):
    crawl = C.CrawlPages(read_store_pages(spark, tables), read_crawl_runs(spark, tables))
    links = crawl.links().select("crawl_id", "url_key").toPandas()
    df = pages_pd.copy()
    df["url_key"] = df["url"].map(py_url_key)
    df["ok"] = usable(df)
    per_run = df.groupby(["crawl_id", "url_key"])["ok"].any()
    ok_keys = set(df.loc[df["ok"], "url_key"])
    expected = {}
    for r in links.itertuples():
        state = per_run.get((r.crawl_id, r.url_key))
        if state is None:
            expected[(r.crawl_id, r.url_key)] = ("not_fetched", r.url_key in ok_keys)
        elif not state:
            expected[(r.crawl_id, r.url_key)] = ("failed", r.url_key in ok_keys)
    got = {(r.crawl_id, r.url_key): (r.reason, r.in_other_run) for r in C.missing_detail_pages(crawl).collect()}
    assert got == expected
    listed = set(map(tuple, links.values.tolist()))
    details = crawl.detail_rows().select("crawl_id", "url", "url_key").collect()
    want = {(d.crawl_id, d.url) for d in details if (d.crawl_id, d.url_key) not in listed}
    assert {(r.crawl_id, r.url) for r in C.unlisted_detail_pages(crawl).collect()} == want


def test_extracted_links_match_anchor_count(spark, tables, pages_pd):
    df = pages_pd[usable(pages_pd)]
    anchors = sum(len(re.findall(r"<a\s[^>]*\bhref\s*=", h)) for h in df["html"])
    assert jobs.extract_links(spark, tables).count() == anchors


def test_raw_archive_replaces_only_written_days(spark, tables):
    path = tempfile.mkdtemp()
    docs = read_game_docs(spark, tables)
    full = documents.publish_raw_archive(docs, path).count()
    day = documents.raw_archive_rows(docs).select("insert_day").first()[0]
    one_day = docs.join(documents.raw_archive_rows(docs).filter(F.col("insert_day") == day).select("doc_id"), "doc_id")
    again = documents.publish_raw_archive(one_day.limit(1), path)
    kept = again.filter(F.col("insert_day") != day).count()
    assert kept == full - documents.raw_archive_rows(docs).filter(F.col("insert_day") == day).count()
    assert again.filter(F.col("insert_day") == day).count() == 1
    assert os.path.isdir(path)


def test_crawl_to_catalog_is_repeatable(spark, tables):
    first = sorted(map(repr, map(tuple, jobs.crawl_to_catalog(spark, tables).collect())))
    second = sorted(map(repr, map(tuple, jobs.crawl_to_catalog(spark, tables).collect())))
    assert first == second


def test_crawl_to_catalog_ids_brute_force(spark, tables):
    clean = jobs.crawl_to_catalog(spark, tables).collect()
    raw = C.CrawlPages(read_store_pages(spark, tables), read_crawl_runs(spark, tables)).records().collect()

    def scrub(x):
        return None if x is None else re.sub(r"[^a-zA-Z0-9 \t\n\x0b\f\r]", "", x)

    kept = [r for r in raw if scrub(r.developer) is not None and scrub(r.developer).strip(" ")]
    # Code-point order of (crawl_id, url_key).
    kept.sort(key=lambda r: (r.crawl_id, r.url_key))
    expected = {}
    for seq, r in enumerate(kept):
        name, pub = scrub(r.name), scrub(r.publisher)
        expected[(r.crawl_id, r.url_key)] = (
            None if name is None else (name[:2] + str(seq))[-10:],
            None if pub is None else (pub[:2] + str(seq))[-10:],
        )
    assert clean and all((c.game_id, c.publisher_id) == expected[(c.crawl_id, c.url_key)] for c in clean)
