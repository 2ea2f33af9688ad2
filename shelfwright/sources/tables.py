"""Readers for the catalogue's raw inputs, always with an explicit schema.

Each reader takes the folder holding the tables (one Parquet dataset per
table, named ``<table>.parquet``) or a full path, so jobs never depend on a
fixed location.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfwright import schemas


def table_path(base: str, table: str) -> str:
    """Path of ``table`` inside the folder ``base``."""
    if base.endswith(".parquet"):
        return base
    if "://" in base:
        return f"{base.rstrip('/')}/{table}.parquet"
    return os.path.join(base, f"{table}.parquet")


def read_store_pages(spark: SparkSession, base: str) -> DataFrame:
    """Stored HTTP responses of the crawl: one row per fetch."""
    return spark.read.schema(schemas.STORE_PAGES).parquet(table_path(base, "store_pages"))


def read_page_refetches(spark: SparkSession, base: str) -> DataFrame:
    """Responses of the repair fetches after each run, redirects included."""
    return spark.read.schema(schemas.PAGE_REFETCHES).parquet(table_path(base, "page_refetches"))


def read_game_docs(spark: SparkSession, base: str) -> DataFrame:
    """The append-only raw record collection, as a columnar dump."""
    return spark.read.schema(schemas.GAME_DOCS).parquet(table_path(base, "game_docs"))


def read_feed_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines of the JSON-lines feed files, one row per landed line."""
    return spark.read.schema(schemas.FEED_LINES).parquet(table_path(base, "feed_lines"))


def read_crawl_runs(spark: SparkSession, base: str) -> DataFrame:
    """One row per crawl run with its seed template and allowed domain."""
    return spark.read.schema(schemas.CRAWL_RUNS).parquet(table_path(base, "crawl_runs"))


# Equivalent DuckDB SQL of the two scans, over views of the same tables.
SCAN_PAGES_SQL = "SELECT page_id, url, fetched_at::TIMESTAMP AS fetched_at, status, html, crawl_id FROM store_pages"
SCAN_RECORDS_SQL = (
    "SELECT doc_id, name, release_date, final_price_number_original, final_price_number_discount, "
    "description, review_summary, developer, publisher, game_tag, minimum_ram, minimum_rom, minimum_cpu "
    "FROM game_docs"
)
