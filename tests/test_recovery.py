"""Tables that are merged or loaded again keep their history. All rows are made up for these tests."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from shelfwright import schemas
from shelfwright.plans.crawl import CrawlPages


def records(spark, rows):
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.RAW_RECORD.fields if f.name != "name"]
    return spark.createDataFrame(rows, "crawl_id long, url_key string, name string").select("*", *nulls)


def local(path):
    return path.removeprefix("file:")


def test_listing_pages_count_whatever_their_number(spark):
    fields = schemas.PARSED_PAGE.fieldNames()
    url = "https://store.gamemart.test/search/?filter=topsellers&page={page}"
    rows = []
    for n in (1, 179, 180, 500):
        row = dict(page_id=n, crawl_id=1, url=url.replace("{page}", str(n)), fetched_at=dt.datetime(2026, 1, 5), kind="listing",
                   row_pos=1, name=f"game {n}", link=f"https://store.gamemart.test/app/{n}/x/")
        rows.append([row.get(f) for f in fields])
    runs = spark.createDataFrame([(1, url, "gamemart.test")], "crawl_id long, seed_template string, allowed_domain string")
    crawl = CrawlPages(None, runs, parsed=spark.createDataFrame(rows, schemas.PARSED_PAGE))
    assert sorted(r.page_no for r in crawl.links().collect()) == [1, 179, 180, 500]
