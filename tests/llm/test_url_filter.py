"""URL rules and the learned judge. Urls are made up for these tests."""

import random
import re

from shelfwright.llm.url_filter import Rule, judge_urls

RULES = [Rule("net", "/", True), Rule("shop.net", "/sale/", False), Rule("a.shop.net", "/sale/7", True), Rule("com", "/x", False)]


def plain_rule(url):
    m = re.match(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and ("allow" if best.allow else "block")


def test_rules(spark):
    urls = [None, "", "no scheme", "http://SHOP.net/Sale/", "https://b.a.shop.net/sale/71?x=/y", "http://shop.net/sale/1", "http://net",
            "http://É.COM/x", "http://planet/", "ftp://a.com?x/x", "http://x.com/x#f", "http://x.com/y://z.net/", "a\nb://q.net/\n/z"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)] + [(None, urls[3], "h")], "page_id long, url string, host string")
    got = judge_urls(pages, RULES).collect()
    assert len(got) == len(urls) + 1
    for r in got:
        host, path, rule, verdict = plain_rule(urls[r["page_id"]] if r["page_id"] is not None else urls[3])
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == verdict if rule else r["verdict"] in ("allow", "block")


def test_judge_learns_from_labelled_urls(spark):
    rng = random.Random(1)

    def url(good):
        words = ["recipes", "garden", "letters"] if good else ["casino", "winbig", "pills"]
        return f"https://{rng.choice(words)}{rng.randint(1, 99)}.test/{rng.choice(words)}/{rng.randint(1, 999)}"

    labelled = spark.createDataFrame([(url(i % 2 == 0), i % 2 == 0) for i in range(400)] + [(None, None)], "url string, allow boolean")
    pages = spark.createDataFrame([(i, url(i % 2 == 0)) for i in range(200)], "page_id long, url string")
    got = judge_urls(pages, [], labelled).collect()
    assert sum((r["verdict"] == "allow") == (r["page_id"] % 2 == 0) for r in got) >= 196


def test_without_labels_or_rows(spark):
    pages = spark.createDataFrame([(1, "http://a.test/")], "page_id long, url string")
    assert judge_urls(pages, RULES).first()["verdict"] == "allow"
    assert judge_urls(pages.limit(0), RULES).count() == 0
