"""Stored responses with every body kept once.

The crawler fetches the same pages again and again, mostly without a change. A
``PageStore`` keeps each distinct body under its SHA-256 in one table, and in another
one row per fetch that points to its body. Both inputs can be restored exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.session import finished_parts, write_part

BODY = "html"


class PageStore:
    """Tables ``contents`` and ``fetches`` at ``path``, with one folder per load."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _read(self, table: str) -> DataFrame | None:
        """All finished loads; later ones may have columns that earlier ones lack."""
        parts = finished_parts(self.spark, f"{self.path}/{table}", "load")
        return self.spark.read.option("mergeSchema", True).parquet(*parts.values()) if parts else None

    def contents(self) -> DataFrame | None:
        """``content_id`` and ``html`` of every distinct body."""
        return self._read("contents")

    def fetches(self) -> DataFrame | None:
        """Every fetch without its body: its ``source``, ``fetch_id``, other columns and ``content_id``."""
        return self._read("fetches")

    def load(self, pages: DataFrame, source: str, id_column: str) -> None:
        """Add the fetches of ``pages`` that aren't stored yet, and the bodies that are new.

        Fetches are known by ``source`` and the unique ``id_column``. Which bodies to keep
        is decided from digests alone. Bodies are moved at most once, and not at all where
        the list of new ones is small enough to be sent to every task. They are written
        before the fetches that point to them, so an interrupted load leaves no fetch
        without its body, and repeating the load completes it.
        """
        named = pages.withColumnsRenamed({id_column: "fetch_id"}).withColumn("source", F.lit(source))
        seen, stored = self.fetches(), self.contents()
        fetched = named.withColumn("content_id", F.sha2(BODY, 256)).drop(BODY)
        if seen is not None:
            fetched = fetched.join(seen.filter(F.col("source") == source).select("fetch_id"), "fetch_id", "left_anti")
        number = max(finished_parts(self.spark, f"{self.path}/fetches", "load"), default=0) + 1
        fetched = write_part(fetched, f"{self.path}/new_fetches/load={number}")

        kept = fetched.filter("content_id is not null").groupBy("content_id").agg(F.min("fetch_id").alias("fetch_id"))
        if stored is not None:
            kept = kept.join(stored.select("content_id"), "content_id", "left_anti")
        bodies = named.select("fetch_id", BODY).join(kept, "fetch_id").select("content_id", BODY)
        # Numbered apart from fetches: bodies of an interrupted load stay and are found by the next one.
        part = max(finished_parts(self.spark, f"{self.path}/contents", "load"), default=0) + 1
        write_part(bodies, f"{self.path}/contents/load={part}")
        write_part(fetched, f"{self.path}/fetches/load={number}")

    def restore(self, source: str, id_column: str, columns: list[str]) -> DataFrame:
        """The rows loaded from ``source``, as they were."""
        fetches = self.fetches().filter(F.col("source") == source).withColumnsRenamed({"fetch_id": id_column})
        return fetches.join(self.contents(), "content_id", "left").select(*columns)

    def report(self) -> DataFrame:
        """Every body with the number of its fetches and the times of the first and last."""
        times = self.fetches().filter("content_id is not null").groupBy("content_id").agg(
            F.count(F.lit(1)).alias("n_fetches"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        return self.contents().join(times, "content_id").select(
            "content_id", BODY, "n_fetches", "first_fetched_at", "last_fetched_at"
        )


# Equivalent DuckDB SQL for the report over the store_pages and page_refetches views.
PAGE_CONTENT_STORE_SQL = """
SELECT sha256(html) AS content_id, html, count(*) AS n_fetches,
  min(fetched_at)::TIMESTAMP AS first_fetched_at, max(fetched_at)::TIMESTAMP AS last_fetched_at
FROM (SELECT html, fetched_at FROM store_pages UNION ALL SELECT html, fetched_at FROM page_refetches)
WHERE html IS NOT NULL GROUP BY html
"""
