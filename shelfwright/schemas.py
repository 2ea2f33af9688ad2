"""Explicit schemas for every table the library reads or writes.

Reading with a fixed schema keeps a job from depending on inference, makes
type errors visible at the boundary, and lets Parquet prune columns.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STORE_PAGES = StructType(
    [
        StructField("page_id", LongType()),
        StructField("url", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("status", IntegerType()),
        StructField("html", StringType()),
        StructField("crawl_id", LongType()),
    ]
)

PAGE_REFETCHES = StructType(
    [
        StructField("refetch_id", LongType()),
        StructField("url", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("status", IntegerType()),
        StructField("location", StringType()),
        StructField("html", StringType()),
        StructField("crawl_id", LongType()),
    ]
)

CRAWL_RUNS = StructType(
    [
        StructField("crawl_id", LongType()),
        StructField("started_at", TimestampType()),
        StructField("finished_at", TimestampType()),
        StructField("spider", StringType()),
        StructField("seed_template", StringType()),
        StructField("allowed_domain", StringType()),
        StructField("settings", StringType()),
    ]
)

FEED_LINES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
        StructField("arrived_at", TimestampType()),
        StructField("crawl_id", LongType()),
    ]
)

# The twelve fields of a raw game record, in the order the CSV sinks use.
RAW_FIELDS = [
    ("name", StringType()),
    ("release_date", StringType()),
    ("final_price_number_discount", DoubleType()),
    ("final_price_number_original", DoubleType()),
    ("review_summary", StringType()),
    ("developer", StringType()),
    ("publisher", StringType()),
    ("description", StringType()),
    ("game_tag", StringType()),
    ("minimum_ram", StringType()),
    ("minimum_rom", StringType()),
    ("minimum_cpu", StringType()),
]
RAW_COLUMNS = [name for name, _ in RAW_FIELDS]
RAW_RECORD = StructType([StructField(n, t) for n, t in RAW_FIELDS])

# Key order the crawler's JSON feed writes (price keys original-first).
FEED_KEY_ORDER = [
    "name",
    "release_date",
    "final_price_number_original",
    "final_price_number_discount",
    "description",
    "review_summary",
    "developer",
    "publisher",
    "game_tag",
    "minimum_ram",
    "minimum_rom",
    "minimum_cpu",
]

GAME_DOCS = StructType(
    [StructField("doc_id", StringType())]
    + [StructField(n, dict(RAW_FIELDS)[n]) for n in FEED_KEY_ORDER]
)

# Columns of the clean wide catalogue table, in order.
CLEAN_CATALOG = StructType(
    [
        StructField("game_id", StringType()),
        StructField("publisher_id", StringType()),
        StructField("name", StringType()),
        StructField("game_tag", StringType()),
        StructField("release_date", StringType()),
        StructField("description", StringType()),
        StructField("developer", StringType()),
        StructField("publisher", StringType()),
        StructField("final_price_number_discount", DoubleType()),
        StructField("final_price_number_original", DoubleType()),
        StructField("review_summary", StringType()),
        StructField("cleaned_cpu", StringType()),
        StructField("minimum_ram_GB", FloatType()),
        StructField("minimum_rom_GB", FloatType()),
    ]
)
CLEAN_COLUMNS = CLEAN_CATALOG.fieldNames()

# The four published tables: name -> columns, parent table first.
CATALOG_TABLES = {
    "games": ["game_id", "name", "game_tag", "release_date", "description"],
    "game_companies": ["game_id", "publisher_id", "developer", "publisher"],
    "game_details": [
        "game_id",
        "final_price_number_discount",
        "final_price_number_original",
        "review_summary",
    ],
    "system_requirements": ["game_id", "cleaned_cpu", "minimum_ram_GB", "minimum_rom_GB"],
}
PARENT_TABLE = "games"
PRIMARY_KEYS = {"games": "game_id", "game_companies": "publisher_id"}
FOREIGN_KEYS = {
    "game_companies": "game_id",
    "game_details": "game_id",
    "system_requirements": "game_id",
}

# Fields an HTML extraction pass produces, one struct per output row.
PARSED_PAGE = StructType(
    [
        StructField("page_id", LongType()),
        StructField("crawl_id", LongType()),
        StructField("url", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("kind", StringType()),
        StructField("row_pos", IntegerType()),
        StructField("name", StringType()),
        StructField("release_text", StringType()),
        StructField("original_price_text", StringType()),
        StructField("final_price_text", StringType()),
        StructField("link", StringType()),
        StructField("description_nodes", ArrayType(StringType())),
        StructField("review_summary", StringType()),
        StructField("developer", StringType()),
        StructField("publisher", StringType()),
        StructField("game_tag", StringType()),
        StructField("requirement_lines", ArrayType(StringType())),
        StructField("error", StringType()),
    ]
)

PAGE_LINKS = StructType(
    [
        StructField("page_id", LongType()),
        StructField("link_pos", IntegerType()),
        StructField("href", StringType()),
        StructField("link", StringType()),
        StructField("error", StringType()),
    ]
)

VIOLATIONS = StructType(
    [
        StructField("table_name", StringType()),
        StructField("key_column", StringType()),
        StructField("key", StringType()),
        StructField("reason", StringType()),
        StructField("n_rows", LongType()),
    ]
)
