"""Jobs over the raw record collection: read checks, copies and the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright import schemas


def doc_seconds(doc_id) -> F.Column:
    """Unix seconds encoded in the first eight hex digits of a document id."""
    return F.conv(F.substring(doc_id, 1, 8), 16, 10).try_cast("long")


def inserted_at(doc_id) -> F.Column:
    """Insert time of a document as a timestamp (an instant, so zone-free)."""
    return F.timestamp_seconds(doc_seconds(doc_id))


def insert_day(doc_id) -> F.Column:
    """UTC calendar day of the insert time, independent of the session zone."""
    return F.date_from_unix_date(F.floor(doc_seconds(doc_id) / F.lit(86400)).cast("int"))


def _blank(c: str) -> F.Column:
    return F.col(c).isNull() | (F.col(c) == "")


def read_documents(docs: DataFrame) -> DataFrame:
    """Flag documents that break the raw record's types or the crawler's own rules.

    ``problems`` holds the sorted distinct codes that apply; a clean document
    has an empty list.
    """
    checks = [
        ("no_review", _blank("review_summary")),
        ("no_cpu", _blank("minimum_cpu")),
        ("no_storage", _blank("minimum_rom")),
        ("no_ram", _blank("minimum_ram")),
        (
            "no_price",
            F.col("final_price_number_discount").isNull()
            & F.col("final_price_number_original").isNull(),
        ),
        ("no_description", F.col("description").isNull()),
        ("no_tag", F.col("game_tag").isNull()),
    ]
    codes = F.array(*[F.when(cond, F.lit(code)) for code, cond in checks])
    problems = F.array_sort(F.array_distinct(F.filter(codes, lambda x: x.isNotNull())))
    return docs.select("doc_id", inserted_at(F.col("doc_id")).alias("inserted_at"), problems.alias("problems"))


def dedupe_documents(docs: DataFrame) -> DataFrame:
    """One row per group of documents equal in all twelve record fields.

    Grouping treats NULL as equal to NULL and compares text exactly. Partial
    aggregation collapses copies inside each task, so a record inserted many
    times is shuffled once per task, not once per copy.
    """
    return docs.groupBy(*schemas.RAW_COLUMNS).agg(
        F.min("doc_id").alias("doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.count(F.lit(1)).cast("long").alias("n_copies"),
    ).select("doc_id", "last_doc_id", "n_copies", *schemas.RAW_COLUMNS)


def raw_archive_rows(docs: DataFrame) -> DataFrame:
    """Documents with their UTC insert day, ready for a day-partitioned archive."""
    return docs.select(
        "doc_id", insert_day(F.col("doc_id")).alias("insert_day"), *schemas.RAW_COLUMNS
    )


def publish_raw_archive(docs: DataFrame, path: str) -> DataFrame:
    """Write documents as Parquet partitioned by insert day and read the archive back.

    Only the days present in ``docs`` are replaced (dynamic partition
    overwrite); other days already in the archive stay as they are.
    """
    rows = raw_archive_rows(docs)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("insert_day")
        .parquet(path)
    )
    archived = docs.sparkSession.read.parquet(path)
    return archived.select("doc_id", "insert_day", *schemas.RAW_COLUMNS)


# Equivalent DuckDB SQL over the game_docs view, an independent check used by tests.
DEDUPE_DOCUMENTS_SQL = """
SELECT min(doc_id) AS doc_id, max(doc_id) AS last_doc_id, count(*) AS n_copies,
  name, release_date, final_price_number_discount, final_price_number_original, review_summary,
  developer, publisher, description, game_tag, minimum_ram, minimum_rom, minimum_cpu
FROM game_docs
GROUP BY name, release_date, final_price_number_discount, final_price_number_original,
  review_summary, developer, publisher, description, game_tag, minimum_ram, minimum_rom, minimum_cpu
"""

READ_DOCUMENTS_SQL = """
SELECT doc_id, to_timestamp(('0x' || substr(doc_id, 1, 8))::BIGINT)::TIMESTAMP AS inserted_at,
  list_sort(list_filter([
    CASE WHEN review_summary IS NULL OR review_summary = '' THEN 'no_review' END,
    CASE WHEN minimum_cpu IS NULL OR minimum_cpu = '' THEN 'no_cpu' END,
    CASE WHEN minimum_rom IS NULL OR minimum_rom = '' THEN 'no_storage' END,
    CASE WHEN minimum_ram IS NULL OR minimum_ram = '' THEN 'no_ram' END,
    CASE WHEN final_price_number_discount IS NULL AND final_price_number_original IS NULL
         THEN 'no_price' END,
    CASE WHEN description IS NULL THEN 'no_description' END,
    CASE WHEN game_tag IS NULL THEN 'no_tag' END], lambda x: x IS NOT NULL)) AS problems
FROM game_docs
"""

PUBLISH_RAW_ARCHIVE_SQL = """
SELECT doc_id,
  CAST(DATE '1970-01-01' + CAST(floor(('0x' || substr(doc_id, 1, 8))::BIGINT / 86400) AS INTEGER) AS DATE)
    AS insert_day,
  name, release_date, final_price_number_discount, final_price_number_original, review_summary,
  developer, publisher, description, game_tag, minimum_ram, minimum_rom, minimum_cpu
FROM game_docs
"""
