"""Reports on fields, keys, domains and details known at listing, against plain Python versions."""

import json
import re
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shelfwright import jobs
from shelfwright.operators.domains import domains_of, keep_links_in_domains, link_host, linked_domains
from shelfwright.operators.pages import parse_pages
from shelfwright.plans.crawl import CrawlPages, known_details_at_listing
from shelfwright.plans.fields import CANDIDATE_FIELDS, feed_field_drift, whole_records
from shelfwright.sources.tables import read_crawl_runs, read_feed_lines, read_store_pages


def test_hosts_and_their_domains(spark):
    links = {
        "https://M.Store.test:8080/a?b": ("m.store.test", ["m.store.test", "store.test"]),
        "http://user:pw@a_b.x.co.test#top": ("a_b.x.co.test", ["a_b.x.co.test", "x.co.test", "co.test"]),
        "http://10.0.0.1/x": ("10.0.0.1", ["10.0.0.1"]),
        "http://[::1]:80/": ("[::1]", ["[::1]"]),
        "http://localhost/": ("localhost", ["localhost"]),
        "mailto:a@b.test": (None, None), "/relative": (None, None), "http:///none": (None, None), None: (None, None),
    }
    rows = spark.createDataFrame([(link,) for link in links], "link string").withColumn("host", link_host(F.col("link")))
    got = {r.link: (r.host, r.domains if r.host else None) for r in rows.withColumn("domains", domains_of(F.col("host"), 2)).collect()}
    assert got == links


def test_long_domain_lists_equal_a_plain_check(spark):
    hosts = ["a.test", "x.a.test", "xa.test", "b.a.test", "deep.b.a.test", "c.org", "10.0.0.1", "0.0.1"]
    links = spark.createDataFrame([(i, f"https://{h}/p{i}", 0) for i, h in enumerate(hosts * 3)] + [(99, None, 0), (98, "mailto:x", 0)], "id int, link string, host int")
    listed = ["A.test", "org", "0.0.1", "deep.b.a.test", "a.test"]
    kept = keep_links_in_domains(links, "link", spark.createDataFrame([(d,) for d in listed], "domain string"))
    want = {i for i, h in enumerate(hosts * 3) if any(h == d.lower() or (h.endswith("." + d.lower()) and not h[0].isdigit()) for d in listed)}
    assert {r.id for r in kept.collect()} == want and kept.columns == links.columns
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_linked_domains(spark, tables):
    links = jobs.extract_links(spark, tables).select("page_id", "link").collect()
    allowed = {r.allowed_domain.lower() for r in read_crawl_runs(spark, tables).collect()}
    found = defaultdict(list)
    for page_id, link in links:
        host = re.match(r"[A-Za-z][A-Za-z0-9+.-]*://([^:/?#]+)", link or "")
        if host:
            labels = host[1].lower().split(".")
            for i in range(max(1, len(labels) - 1)):
                found[".".join(labels[i:])].append((page_id, host[1].lower()))
    want = {
        (d, len(x), len({p for p, _ in x}), len({h for _, h in x}), any(d == a or d.endswith("." + a) for a in allowed))
        for d, x in found.items()
    }
    assert len(want) > 3 and {tuple(r) for r in jobs.linked_domains(spark, tables).collect()} == want
    assert linked_domains(spark.createDataFrame([], "page_id long, link string"), spark.createDataFrame([], "domain string")).count() == 0


def test_details_known_at_listing(spark, tables):
    pages = read_store_pages(spark, tables)
    parsed = parse_pages(pages)
    listed_at = CrawlPages(pages, read_crawl_runs(spark, tables), parsed=parsed).links(extra=("fetched_at",)).collect()
    fetches = defaultdict(list)
    from shelfwright.operators.pages import detail_fetches

    for r in detail_fetches(parsed).collect():
        fetches[r.url_key].append((r.fetched_at, r.page_id, r.crawl_id, r.review_summary, r.developer, r.publisher, r.game_tag))
    want = {}
    for r in listed_at:
        known = max((f for f in fetches[r.url_key] if f[0] <= r.fetched_at), key=lambda f: f[:2], default=None)
        want[r.crawl_id, r.url_key] = (r.fetched_at, *((known[1], known[2], known[0], *known[3:]) if known else [None] * 7))
    got = {(r.crawl_id, r.url_key): tuple(r)[2:] for r in jobs.known_details_at_listing(spark, tables).collect()}
    assert got == want and any(v[1] for v in want.values()) and any(v[1] is None for v in want.values())


def test_newest_earlier_fetch_wins_with_ties(spark):
    links = spark.createDataFrame([(1, "a", 10), (2, "a", 20), (3, "a", 20), (4, "b", 5)], "crawl_id long, url_key string, at int")
    rows = [("a", 3, 1), ("a", 10, 2), ("a", 10, 3), ("a", 21, 4), ("b", 6, 5), ("c", 1, 6)]
    details = spark.createDataFrame(rows, "url_key string, at int, page_id long")
    fields = {name: F.lit("x") for name in ("review_summary", "developer", "publisher", "game_tag")}
    got = known_details_at_listing(
        links.withColumn("listed_at", F.timestamp_seconds("at")),
        details.withColumns({"fetched_at": F.timestamp_seconds("at"), "crawl_id": F.lit(9).cast("long"), **fields}),
    )
    assert {(r.crawl_id, r.url_key): r.detail_page_id for r in got.collect()} == {(1, "a"): 3, (2, "a"): 3, (3, "a"): 3, (4, "b"): None}


def json_kind(value):
    kinds = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", list: "array", dict: "object"}
    return kinds[type(value)]


def plain_drift(lines):
    first = {}
    for r in lines:
        key = (r.file_name, r.line_no)
        first[key] = min(first.get(key, (r.arrived_at, r.line, r.crawl_id)), (r.arrived_at, r.line, r.crawl_id))
    runs, counts = defaultdict(int), defaultdict(int)
    for _, line, run in first.values():
        try:
            record = json.loads(line.strip())
        except ValueError:
            continue
        if isinstance(record, dict):
            runs[run] += 1
            for field, value in record.items():
                counts[run, field, json_kind(value)] += 1
    return {
        (run, field, kind, n, runs[run], run != min(runs) and not any(k[1:] == (field, kind) and k[0] < run for k in counts))
        for (run, field, kind), n in counts.items()
    }


def test_field_drift(spark, tables):
    lines = read_feed_lines(spark, tables)
    assert {tuple(r) for r in jobs.feed_field_drift(spark, tables).collect()} == plain_drift(lines.collect())
    (schema,) = [lines.schema]
    now = lines.first().arrived_at
    texts = {
        1: ['{"name": "a", "Name": 1, "x": {"deep": 1}}', "{}", "[1]", "7", "", '{"cut": '],
        2: ['  {"name": null, "x": [], "nëw": true, "a.b": 1e400}\r', '{"name": 1.5} {"name": 2}'],
    }
    rows = [{"file_name": f"f{run}", "line_no": i, "line": t, "arrived_at": now, "crawl_id": run} for run, ts in texts.items() for i, t in enumerate(ts)]
    made = spark.createDataFrame([tuple(r[f.name] for f in schema) for r in rows], schema)
    got = {tuple(r) for r in feed_field_drift(whole_records(made)).collect()}
    assert (2, "nëw", "boolean", 1, 1, True) in got and (1, "Name", "number", 1, 2, False) in got and (2, "name", "null", 1, 1, True) in got


def test_key_candidates(spark, tables):
    records = jobs.raw_records(spark, tables).collect()
    runs = sorted({r.crawl_id for r in records})
    groups = [(f,) for f in CANDIDATE_FIELDS] + list(combinations(CANDIDATE_FIELDS, 2))
    got = {(r.crawl_id, r.candidate): r for r in jobs.key_candidates(spark, tables).collect()}
    assert len(groups) == 91 and len(got) == 91 * len(runs)
    for group in groups:
        total = set()
        for run in runs:
            values = [tuple(r[f] for f in group) for r in records if r.crawl_id == run]
            whole = [v for v in values if None not in v]
            total |= set(whole)
            row = got[run, "+".join(group)]
            assert (row.n_rows, row.n_null) == (len(whole), len(values) - len(whole))
            assert row.est_run == pytest.approx(len(set(whole)), rel=0.05, abs=1 if len(set(whole)) < 20 else 0)
            assert row.est_total == pytest.approx(len(total), rel=0.05, abs=1 if len(total) < 20 else 0)
