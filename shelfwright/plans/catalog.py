"""Cleaning raw game records into the catalogue's wide table.

The order of the steps is part of the result: text is scrubbed before the
developer test, ids are numbered after it, and the hardware bounds are
applied after the ids, so ids may have gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright import schemas
from shelfwright.functions import catalog as rules
from shelfwright.functions.text import has_content, scrub_text
from shelfwright.operators.sequence import with_sequence

SCRUBBED_COLUMNS = ["name", "publisher", "developer", "description"]
UNNUMBERED_COLUMNS = [c for c in schemas.CLEAN_COLUMNS if c not in ("game_id", "publisher_id")]


def scrub_documents(df: DataFrame) -> DataFrame:
    """Scrub name, publisher, developer and description; ``game_tag`` is left alone."""
    return df.withColumns({c: scrub_text(F.col(c)) for c in SCRUBBED_COLUMNS})


def require_developer(df: DataFrame) -> DataFrame:
    """Keep rows whose (already scrubbed) developer has a non-space character."""
    return df.filter(has_content(F.col("developer")))


def with_hardware_sizes(df: DataFrame) -> DataFrame:
    """Add RAM and storage sizes read as the catalogue does, and the bounds flag."""
    ram = rules.first_number(F.col("minimum_ram"))
    rom = rules.first_number(F.col("minimum_rom"))
    return df.withColumns({"minimum_ram_GB": ram, "minimum_rom_GB": rom}).withColumn(
        "in_bounds", rules.within_bounds(F.col("minimum_ram_GB"), F.col("minimum_rom_GB"))
    )


def with_derived_fields(df: DataFrame) -> DataFrame:
    """CPU tier, review bucket, formatted release date and hardware sizes."""
    cpu_text = rules.clean_cpu_text(F.col("minimum_cpu"))
    return with_hardware_sizes(
        df.withColumns(
            {
                "cleaned_cpu": rules.cpu_tier(cpu_text),
                "review_summary": rules.review_bucket(F.col("review_summary")),
                "release_date": rules.format_release_date(
                    rules.parse_release_day(F.col("release_date"))
                ),
            }
        )
    )


def with_game_ids(numbered: DataFrame, seq_col: str = "seq") -> DataFrame:
    """``game_id`` and ``publisher_id`` from the name prefixes and the row number."""
    seq = F.col(seq_col)
    return numbered.withColumns(
        {
            "game_id": rules.sequence_id(F.col("name"), seq),
            "publisher_id": rules.sequence_id(F.col("publisher"), seq),
        }
    )


def number_and_clean(raw: DataFrame, order_by: list[str], keep: list[str] | None = None) -> DataFrame:
    """Shared cleaning chain for raw records ordered by a unique key.

    Scrub, require a developer, derive every field, number the survivors in
    ``order_by`` order, build ids, then apply the hardware bounds. ``keep``
    names extra input columns carried in front of the clean columns.
    """
    keep = keep or []
    kept = require_developer(scrub_documents(raw))
    derived = with_derived_fields(kept)
    numbered = with_game_ids(with_sequence(derived, order_by))
    return numbered.filter(F.col("in_bounds")).select(*keep, *schemas.CLEAN_COLUMNS)


def clean_without_ids(raw: DataFrame, keep: list[str]) -> DataFrame:
    """The clean catalogue's rows without ids, with the ``keep`` columns in front.

    Nothing is numbered, so rows can be cleaned as they arrive.
    """
    derived = with_derived_fields(require_developer(scrub_documents(raw)))
    return derived.filter(F.col("in_bounds")).select(*keep, *UNNUMBERED_COLUMNS)


def clean_catalog(docs: DataFrame) -> DataFrame:
    """The clean wide catalogue table from the raw record collection.

    Rows are numbered by ``doc_id``; repeated documents count again.
    """
    return number_and_clean(docs, ["doc_id"])


def assign_game_ids(docs: DataFrame) -> DataFrame:
    """doc_id, seq, game_id and publisher_id for the documents kept by the developer test."""
    kept = require_developer(scrub_documents(docs)).select("doc_id", "name", "publisher")
    return with_game_ids(with_sequence(kept, ["doc_id"])).select(
        "doc_id", "seq", "game_id", "publisher_id"
    )


def hardware_sizes(docs: DataFrame) -> DataFrame:
    """doc_id with RAM and storage sizes and whether both are inside the bounds."""
    return with_hardware_sizes(docs).select(
        "doc_id", "minimum_ram_GB", "minimum_rom_GB", "in_bounds"
    )


def true_hardware_sizes(docs: DataFrame) -> DataFrame:
    """RAM and disk space with their units respected, and where the catalogue's unit-blind reading differs."""
    ram, storage = rules.true_gigabytes(F.col("minimum_ram")), rules.true_gigabytes(F.col("minimum_rom"))
    blind = F.col("in_bounds")
    sized = with_hardware_sizes(docs).select(
        "doc_id", ram.alias("ram_gb"), storage.alias("storage_gb"), rules.within_bounds(ram, storage).alias("true"), blind.alias("blind")
    )
    effect = (
        F.when(F.col("true") & ~F.col("blind"), "wrongly_dropped")
        .when(F.col("blind") & ~F.col("true"), "wrongly_kept")
        .otherwise("none")
    )
    return sized.select("doc_id", "ram_gb", "storage_gb", F.col("true").alias("in_bounds"), effect.alias("effect"))


def cpu_tiers(docs: DataFrame) -> DataFrame:
    """doc_id, the cleaned CPU text and its Intel Core tier label."""
    cpu_text = rules.clean_cpu_text(F.col("minimum_cpu"))
    return docs.select(
        "doc_id", cpu_text.alias("cpu_text"), rules.cpu_tier(cpu_text).alias("cleaned_cpu")
    )


def review_buckets(docs: DataFrame) -> DataFrame:
    """doc_id with the folded review label."""
    return docs.select("doc_id", rules.review_bucket(F.col("review_summary")).alias("review_summary"))


def release_dates(docs: DataFrame) -> DataFrame:
    """doc_id, the parsed release day and its dd/MM/yyyy rendering."""
    day = rules.parse_release_day(F.col("release_date"))
    return docs.select(
        "doc_id",
        day.alias("release_day"),
        rules.format_release_date(day).alias("release_date"),
    )


def rejection_reason() -> F.Column:
    """The first cleaning rule that drops a scrubbed record with its sizes read, or NULL if none does."""
    ram, rom = F.col("minimum_ram_GB"), F.col("minimum_rom_GB")
    return (
        F.when(~has_content(F.col("developer")), F.lit("no_developer"))
        .when(rom.isNull(), F.lit("no_storage"))
        .when(ram.isNull(), F.lit("no_ram"))
        .when(rom > rules.MAX_STORAGE_GB, F.lit("storage_over_500"))
        .when(ram > rules.MAX_RAM_GB, F.lit("ram_over_16"))
    )


def quarantine_rejected(docs: DataFrame) -> DataFrame:
    """Documents the cleaning drops, each with the first rule that dropped it."""
    sized = with_hardware_sizes(scrub_documents(docs))
    return sized.select("doc_id", rejection_reason().alias("reason")).filter(F.col("reason").isNotNull())


def catalog_funnel_counts(docs: DataFrame) -> DataFrame:
    """One row counting documents that survive each cleaning stage."""
    sized = with_hardware_sizes(scrub_documents(docs))
    ram, rom = F.col("minimum_ram_GB"), F.col("minimum_rom_GB")
    dev = has_content(F.col("developer"))
    both = dev & ram.isNotNull() & rom.isNotNull()
    storage_ok = both & (rom <= rules.MAX_STORAGE_GB)
    clean = storage_ok & (ram <= rules.MAX_RAM_GB)

    def n(cond):
        return F.count_if(cond).cast("long")

    return sized.agg(
        F.count(F.lit(1)).cast("long").alias("n_docs"),
        n(dev).alias("n_with_developer"),
        n(both).alias("n_sized"),
        n(storage_ok).alias("n_storage_ok"),
        n(clean).alias("n_clean"),
    )


def split_catalog(clean: DataFrame) -> dict[str, DataFrame]:
    """The four related tables, parent ``games`` first, one row per clean row each."""
    return {name: clean.select(*cols) for name, cols in schemas.CATALOG_TABLES.items()}


# Equivalent DuckDB SQL for the clean catalogue, over a view named
# game_docs. Tests compare the Spark job with it.
CLEAN_CATALOG_SQL = r"""
WITH scrubbed AS (
  SELECT doc_id,
    regexp_replace(name, '[^a-zA-Z0-9 \t\n\x0B\f\r]', '', 'g') AS name,
    regexp_replace(publisher, '[^a-zA-Z0-9 \t\n\x0B\f\r]', '', 'g') AS publisher,
    regexp_replace(developer, '[^a-zA-Z0-9 \t\n\x0B\f\r]', '', 'g') AS developer,
    regexp_replace(description, '[^a-zA-Z0-9 \t\n\x0B\f\r]', '', 'g') AS description,
    game_tag, release_date, final_price_number_discount, final_price_number_original,
    review_summary, minimum_ram, minimum_rom, minimum_cpu
  FROM game_docs
), kept AS (
  SELECT *, row_number() OVER (ORDER BY doc_id) - 1 AS seq
  FROM scrubbed
  WHERE developer IS NOT NULL AND length(trim(developer, ' ')) > 0
), derived AS (
  SELECT *,
    right(left(name, 2) || CAST(seq AS VARCHAR), 10) AS game_id,
    right(left(publisher, 2) || CAST(seq AS VARCHAR), 10) AS publisher_id,
    trim(regexp_replace(coalesce(minimum_cpu, ''),
         '\([^)\n]*?\)|or better|or over|or|,|/|\\', '', 'g'), ' ') AS cpu_text,
    TRY_CAST(NULLIF(regexp_extract(minimum_ram, '([0-9]+)', 1), '') AS FLOAT) AS minimum_ram_GB,
    TRY_CAST(NULLIF(regexp_extract(minimum_rom, '([0-9]+)', 1), '') AS FLOAT) AS minimum_rom_GB,
    CASE WHEN regexp_full_match(release_date, '[0-9]{1,2} [A-Za-z]{3}, [0-9]{4}')
         THEN try_strptime(release_date, '%d %b, %Y') END AS release_day
  FROM kept
)
SELECT game_id, publisher_id, name, game_tag,
  strftime(release_day, '%d/%m/%Y') AS release_date,
  description, developer, publisher,
  final_price_number_discount, final_price_number_original,
  CASE WHEN review_summary IN ('Mix', '1 user reviews', '2 user reviews', '3 user reviews',
    '4 user reviews', '5 user reviews', '6 user reviews', '7 user reviews', '8 user reviews',
    '9 user reviews') THEN 'Mixed' ELSE review_summary END AS review_summary,
  CASE WHEN contains(lower(cpu_text), 'i3') THEN 'Intel Core i3'
       WHEN contains(lower(cpu_text), 'i5') THEN 'Intel Core i5'
       WHEN contains(lower(cpu_text), 'i7') THEN 'Intel Core i7'
       WHEN contains(lower(cpu_text), 'i9') THEN 'Intel Core i9'
       ELSE 'Intel Core i5' END AS cleaned_cpu,
  minimum_ram_GB, minimum_rom_GB
FROM derived
WHERE minimum_ram_GB IS NOT NULL AND minimum_rom_GB IS NOT NULL
  AND minimum_rom_GB <= 500 AND minimum_ram_GB <= 16
"""

_SCRUB = r"regexp_replace({c}, '[^a-zA-Z0-9 \t\n\x0B\f\r]', '', 'g')"

# Equivalent DuckDB SQL for the per-document rules, over the game_docs view.
SCRUB_TEXT_SQL = "SELECT doc_id, " + ", ".join(
    _SCRUB.format(c=c) + f" AS {c}" for c in SCRUBBED_COLUMNS
) + " FROM game_docs"

REQUIRE_DEVELOPER_SQL = (
    "SELECT doc_id, developer FROM (SELECT doc_id, "
    + _SCRUB.format(c="developer")
    + " AS developer FROM game_docs) WHERE developer IS NOT NULL AND length(trim(developer, ' ')) > 0"
)

CPU_TIER_SQL = r"""
SELECT doc_id, cpu_text,
  CASE WHEN contains(lower(cpu_text), 'i3') THEN 'Intel Core i3'
       WHEN contains(lower(cpu_text), 'i5') THEN 'Intel Core i5'
       WHEN contains(lower(cpu_text), 'i7') THEN 'Intel Core i7'
       WHEN contains(lower(cpu_text), 'i9') THEN 'Intel Core i9'
       ELSE 'Intel Core i5' END AS cleaned_cpu
FROM (SELECT doc_id, trim(regexp_replace(coalesce(minimum_cpu, ''),
        '\([^)\n]*?\)|or better|or over|or|,|/|\\', '', 'g'), ' ') AS cpu_text FROM game_docs)
"""

REVIEW_BUCKET_SQL = """
SELECT doc_id,
  CASE WHEN review_summary IN ('Mix', '1 user reviews', '2 user reviews', '3 user reviews',
    '4 user reviews', '5 user reviews', '6 user reviews', '7 user reviews', '8 user reviews',
    '9 user reviews') THEN 'Mixed' ELSE review_summary END AS review_summary
FROM game_docs
"""

RELEASE_DATE_FORMAT_SQL = """
SELECT doc_id, CAST(day AS DATE) AS release_day, strftime(day, '%d/%m/%Y') AS release_date
FROM (SELECT doc_id,
        CASE WHEN regexp_full_match(release_date, '[0-9]{1,2} [A-Za-z]{3}, [0-9]{4}')
             THEN try_strptime(release_date, '%d %b, %Y') END AS day
      FROM game_docs)
"""

HARDWARE_SIZES_SQL = """
SELECT doc_id, ram AS minimum_ram_GB, rom AS minimum_rom_GB,
  coalesce(ram IS NOT NULL AND rom IS NOT NULL AND rom <= 500 AND ram <= 16, false) AS in_bounds
FROM (SELECT doc_id,
        TRY_CAST(NULLIF(regexp_extract(minimum_ram, '([0-9]+)', 1), '') AS FLOAT) AS ram,
        TRY_CAST(NULLIF(regexp_extract(minimum_rom, '([0-9]+)', 1), '') AS FLOAT) AS rom
      FROM game_docs)
"""

ASSIGN_GAME_IDS_SQL = (
    "SELECT doc_id, seq, right(left(name, 2) || CAST(seq AS VARCHAR), 10) AS game_id, "
    "right(left(publisher, 2) || CAST(seq AS VARCHAR), 10) AS publisher_id FROM ("
    "SELECT doc_id, name, publisher, row_number() OVER (ORDER BY doc_id) - 1 AS seq FROM ("
    "SELECT doc_id, "
    + ", ".join(_SCRUB.format(c=c) + f" AS {c}" for c in ["name", "publisher", "developer"])
    + " FROM game_docs) WHERE developer IS NOT NULL AND length(trim(developer, ' ')) > 0)"
)

_SIZED = (
    "SELECT doc_id, " + _SCRUB.format(c="developer") + " AS developer, "
    "TRY_CAST(NULLIF(regexp_extract(minimum_ram, '([0-9]+)', 1), '') AS FLOAT) AS ram, "
    "TRY_CAST(NULLIF(regexp_extract(minimum_rom, '([0-9]+)', 1), '') AS FLOAT) AS rom "
    "FROM game_docs"
)

QUARANTINE_REJECTED_DOCUMENTS_SQL = f"""
SELECT doc_id, reason FROM (
  SELECT doc_id, CASE
    WHEN NOT (developer IS NOT NULL AND length(trim(developer, ' ')) > 0) THEN 'no_developer'
    WHEN rom IS NULL THEN 'no_storage'
    WHEN ram IS NULL THEN 'no_ram'
    WHEN rom > 500 THEN 'storage_over_500'
    WHEN ram > 16 THEN 'ram_over_16' END AS reason
  FROM ({_SIZED})) WHERE reason IS NOT NULL
"""

CATALOG_FUNNEL_COUNTS_SQL = f"""
SELECT count(*) AS n_docs,
  count(*) FILTER (WHERE dev) AS n_with_developer,
  count(*) FILTER (WHERE dev AND ram IS NOT NULL AND rom IS NOT NULL) AS n_sized,
  count(*) FILTER (WHERE dev AND ram IS NOT NULL AND rom IS NOT NULL AND rom <= 500) AS n_storage_ok,
  count(*) FILTER (WHERE dev AND ram IS NOT NULL AND rom IS NOT NULL AND rom <= 500 AND ram <= 16)
    AS n_clean
FROM (SELECT *, developer IS NOT NULL AND length(trim(developer, ' ')) > 0 AS dev FROM ({_SIZED}))
"""

SYSTEM_REQUIREMENTS_SLICE_SQL = (
    "SELECT game_id, cleaned_cpu, minimum_ram_GB, minimum_rom_GB FROM (" + CLEAN_CATALOG_SQL + ")"
)

CHECK_PRIMARY_KEY_SQL = f"""
WITH clean AS ({CLEAN_CATALOG_SQL}),
keys AS (
  SELECT 'games' AS table_name, game_id AS key FROM clean
  UNION ALL SELECT 'game_companies', publisher_id FROM clean)
SELECT table_name, key, CASE WHEN key IS NULL THEN 'null' ELSE 'duplicate' END AS reason,
  count(*) AS n_rows
FROM keys GROUP BY table_name, key HAVING key IS NULL OR count(*) > 1
"""

CHECK_FOREIGN_KEY_SQL = f"""
WITH clean AS ({CLEAN_CATALOG_SQL})
SELECT t.table_name, c.game_id, count(*) AS n_rows
FROM clean c, (VALUES ('game_companies'), ('game_details'), ('system_requirements')) t(table_name)
WHERE c.game_id IS NOT NULL AND c.game_id NOT IN (SELECT game_id FROM clean WHERE game_id IS NOT NULL)
GROUP BY t.table_name, c.game_id
"""

# The published tables and single columns, as projections of the SQL above.
GAMES_TABLE_SQL = f"SELECT game_id, name, game_tag, release_date, description FROM ({CLEAN_CATALOG_SQL})"
GAME_COMPANIES_TABLE_SQL = f"SELECT game_id, publisher_id, developer, publisher FROM ({CLEAN_CATALOG_SQL})"
GAME_DETAILS_TABLE_SQL = (
    "SELECT game_id, final_price_number_discount, final_price_number_original, review_summary "
    f"FROM ({CLEAN_CATALOG_SQL})"
)
GAME_ID_SQL = f"SELECT doc_id, seq, game_id FROM ({ASSIGN_GAME_IDS_SQL})"
PUBLISHER_ID_SQL = f"SELECT doc_id, seq, publisher_id FROM ({ASSIGN_GAME_IDS_SQL})"
RAM_GB_SQL = f"SELECT doc_id, minimum_ram_GB FROM ({HARDWARE_SIZES_SQL})"
STORAGE_GB_SQL = f"SELECT doc_id, minimum_rom_GB FROM ({HARDWARE_SIZES_SQL})"
RELEASE_DAY_SQL = f"SELECT doc_id, release_day FROM ({RELEASE_DATE_FORMAT_SQL})"
RELEASE_DATE_TEXT_SQL = f"SELECT doc_id, release_date FROM ({RELEASE_DATE_FORMAT_SQL})"
CPU_TEXT_SQL = f"SELECT doc_id, cpu_text FROM ({CPU_TIER_SQL})"
