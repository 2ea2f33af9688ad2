"""Stored pages: fetch selection, page kinds and HTML extraction as Spark jobs.

Choosing the response that counts for a (crawl run, URL) needs only fetch
metadata, so it is a small partial aggregation; the hot listing URL that is
re-fetched all the time collapses inside each task before any shuffle.
Only extracted fields are joined and grouped, never HTML; the
extracted rows are then kept only if they come from a winning fetch.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shelfwright import schemas
from shelfwright.functions.urls import DEFAULT_LAYOUT, StoreLayout, listing_page_no, page_kind, url_key
from shelfwright.operators import html as html_ops
from shelfwright.session import materialize

# Ship the parser with the task closures, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[html_ops.__name__])


def is_usable(status="status", html="html") -> F.Column:
    """A fetch counts when it returned 200 with a body."""
    return (F.col(status) == 200) & F.col(html).isNotNull()


def with_page_kind(pages: DataFrame, layout: StoreLayout = DEFAULT_LAYOUT) -> DataFrame:
    return pages.withColumn("kind", page_kind(F.col("url"), layout))


def latest_page_fetches(pages: DataFrame) -> DataFrame:
    """The stored response each (crawl_id, url) uses, with its HTML and fetch count.

    The winner is picked from fetch times and ids alone, so a hot URL collapses
    inside each task; the HTML is attached afterwards by the unique ``page_id``.
    """
    win = F.max(F.when(is_usable(), F.struct("fetched_at", "page_id")))
    winners = (
        pages.groupBy("crawl_id", "url")
        .agg(win.alias("_win"), F.count(F.lit(1)).cast("long").alias("n_fetches"))
        .filter(F.col("_win").isNotNull())
        .select("crawl_id", "url", "_win.page_id", "_win.fetched_at", "n_fetches")
    )
    return winners.join(pages.select("page_id", "html"), "page_id").select(
        "crawl_id", "url", "page_id", "fetched_at", "html", "n_fetches"
    )


def _spread(pages: DataFrame, min_tasks: int | None) -> DataFrame:
    """Hand the parser at least ``min_tasks`` partitions (default: one per core)."""
    wanted = pages.sparkSession.sparkContext.defaultParallelism if min_tasks is None else min_tasks
    return pages.repartition(wanted) if pages.rdd.getNumPartitions() < wanted else pages


def parse_pages(
    pages: DataFrame,
    layout: StoreLayout = DEFAULT_LAYOUT,
    kinds=("listing", "detail"),
    min_tasks: int | None = None,
) -> DataFrame:
    """Parse every usable page of the given kinds, once, in Arrow batches.

    Returns PARSED_PAGE rows: one per game row of a listing page, one per
    detail page, and one error row (``error`` set) per page that failed.

    Parsing is the slow part, so pages that arrive in fewer than ``min_tasks``
    splits are first spread over that many tasks, which moves their HTML once.
    By default that is one task per core; 0 parses pages where they are read.
    """
    return parse_as_marked(with_page_kind(pages, layout).filter(F.col("kind").isin(list(kinds))), min_tasks)


def parse_as_marked(pages: DataFrame, min_tasks: int | None = None) -> DataFrame:
    """``parse_pages`` for usable pages whose ``kind`` is already given, whatever their address."""
    candidates = pages.filter(is_usable()).select("page_id", "crawl_id", "url", "fetched_at", "html", "kind")
    arrow_schema = to_arrow_schema(schemas.PARSED_PAGE)
    return _spread(candidates, min_tasks).mapInArrow(
        lambda batches: html_ops.extract_batches(batches, arrow_schema), schemas.PARSED_PAGE
    )


def parse_once(pages: DataFrame, layout: StoreLayout = DEFAULT_LAYOUT, kinds=("listing", "detail")) -> DataFrame:
    """``parse_pages`` written once to the checkpoint folder.

    Parsed rows are read by both sides of the latest-fetch selection; writing
    them once (they hold no HTML) keeps the scan and the Python parse to a
    single pass.
    """
    return materialize(parse_pages(pages, layout, kinds))


def keep_latest(parsed: DataFrame) -> DataFrame:
    """Keep parsed rows that come from the fetch that counts for their (crawl_id, url).

    Every usable page of a parsed kind leaves at least one parsed row, so the
    winners are found from the parsed rows themselves: a partial aggregation
    of (fetched_at, page_id) per (crawl_id, url), then a semi-join on the
    unique page_id, which no hot URL can skew. Stored pages are scanned once.
    """
    winners = parsed.groupBy("crawl_id", "url").agg(
        F.max(F.struct("fetched_at", "page_id")).alias("_w")
    ).select(F.col("_w.page_id").alias("page_id"))
    return parsed.join(winners, "page_id", "left_semi")


def parse_errors(parsed: DataFrame) -> DataFrame:
    """Pages that could not be parsed, with the error."""
    return parsed.filter(F.col("error").isNotNull()).select("page_id", "crawl_id", "url", "kind", "error")


LISTING_COLUMNS = [
    "crawl_id",
    "page_no",
    "row_pos",
    "name",
    "release_text",
    "original_price_text",
    "final_price_text",
    "link",
]

DETAIL_COLUMNS = [
    "crawl_id",
    "url",
    "url_key",
    "description_nodes",
    "review_summary",
    "developer",
    "publisher",
    "game_tag",
    "requirement_lines",
]


def listing_rows(parsed: DataFrame, layout: StoreLayout = DEFAULT_LAYOUT, extra: list[str] | None = None) -> DataFrame:
    """Game rows of listing pages from parsed output."""
    rows = parsed.filter((F.col("kind") == "listing") & F.col("error").isNull() & F.col("row_pos").isNotNull())
    return rows.withColumn("page_no", listing_page_no(F.col("url"), layout)).select(
        *LISTING_COLUMNS, *(extra or [])
    )


def detail_rows(parsed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Fields of detail pages from parsed output, keyed by normalised URL."""
    rows = parsed.filter((F.col("kind") == "detail") & F.col("error").isNull())
    return rows.withColumn("url_key", url_key(F.col("url"))).select(*DETAIL_COLUMNS, *(extra or []))


def detail_fetches(parsed: DataFrame) -> DataFrame:
    """Every usable fetch of a detail page, also those that gave no fields."""
    return parsed.filter(F.col("kind") == "detail").withColumn("url_key", url_key(F.col("url"))).select(
        *DETAIL_COLUMNS, "fetched_at", "page_id"
    )


def extract_listing_rows(pages: DataFrame, layout: StoreLayout = DEFAULT_LAYOUT) -> DataFrame:
    """One row per game entry of the listing pages that count."""
    parsed = keep_latest(parse_once(pages, layout, kinds=("listing",)))
    return listing_rows(parsed, layout)


def extract_detail_fields(pages: DataFrame, layout: StoreLayout = DEFAULT_LAYOUT) -> DataFrame:
    """One row per detail page that counts, with its extracted fields."""
    parsed = keep_latest(parse_once(pages, layout, kinds=("detail",)))
    return detail_rows(parsed)


def extract_links(pages: DataFrame, min_tasks: int | None = None) -> DataFrame:
    """Every hyperlink of every usable stored page, resolved against the page URL.

    ``min_tasks`` works as in ``parse_pages``.
    """
    usable = pages.filter(is_usable()).select("page_id", "url", "html")
    arrow_schema = to_arrow_schema(schemas.PAGE_LINKS)
    links = _spread(usable, min_tasks).mapInArrow(
        lambda batches: html_ops.link_batches(batches, arrow_schema), schemas.PAGE_LINKS
    )
    return links.filter(F.col("error").isNull()).drop("error")


def resolved_link(base: Column, link: Column) -> Column:
    """``link`` made absolute against the address ``base``; NULL when it cannot be resolved."""
    return F.pandas_udf(html_ops.resolve_links, "string")(base, link)


# Equivalent DuckDB SQL over the store_pages view, an independent check used by tests.
LATEST_PAGE_FETCHES_SQL = """
SELECT crawl_id, url, w.page_id AS page_id, w.fetched_at::TIMESTAMP AS fetched_at, w.html AS html, n_fetches
FROM (
  SELECT crawl_id, url,
    max_by({'page_id': page_id, 'fetched_at': fetched_at, 'html': html},
           {'fetched_at': fetched_at, 'page_id': page_id})
      FILTER (WHERE status = 200 AND html IS NOT NULL) AS w,
    count(*) AS n_fetches
  FROM store_pages GROUP BY crawl_id, url)
WHERE w IS NOT NULL
"""
