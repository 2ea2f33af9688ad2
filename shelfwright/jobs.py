"""Runnable jobs: each takes a session and the folder holding the input tables.

These are the entry points a scheduler calls. Each returns a DataFrame (the
job's result, or what it wrote, read back); jobs that write take their
output folder from ``spark.checkpoint.dir`` unless one is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.functions import text
from shelfwright.functions import catalog as rules
from shelfwright.operators import domains
from shelfwright.operators import pages as page_ops
from shelfwright.operators.integrity import foreign_key_violations, primary_key_violations, union_all
from shelfwright.plans import analytics, catalog, companies, complete, crawl, documents, feeds, fields, incremental, recovery, reports
from shelfwright.plans.catalog import number_and_clean
from shelfwright.plans.crawl import RECORD_COLUMNS, CrawlPages
from shelfwright.plans.loads import CatalogLoads, load_runs
from shelfwright.plans.page_store import PageStore
from shelfwright.plans.publish import publish_catalog as publish
from shelfwright.schemas import FOREIGN_KEYS, PRIMARY_KEYS, RAW_COLUMNS
from shelfwright.session import materialize, scratch_path
from shelfwright.sinks import files
from shelfwright.sinks.catalog_store import ParquetCatalogStore
from shelfwright.sinks.documents import FileCollection
from shelfwright.sources.tables import (
    read_crawl_runs,
    read_feed_lines,
    read_game_docs,
    read_page_refetches,
    read_store_pages,
)


def _clean(spark: SparkSession, tables: str) -> DataFrame:
    return catalog.clean_catalog(read_game_docs(spark, tables))


# --- field rules over the record collection ---------------------------------


def scrub_text(spark: SparkSession, tables: str) -> DataFrame:
    """Scrubbed name, publisher, developer and description per document."""
    docs = read_game_docs(spark, tables)
    return catalog.scrub_documents(docs).select("doc_id", *catalog.SCRUBBED_COLUMNS)


def cpu_tier(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned CPU text and Intel Core tier per document."""
    return catalog.cpu_tiers(read_game_docs(spark, tables))


def review_bucket(spark: SparkSession, tables: str) -> DataFrame:
    """Review label with 'Mix' and tiny counts folded into 'Mixed'."""
    return catalog.review_buckets(read_game_docs(spark, tables))


def release_date_format(spark: SparkSession, tables: str) -> DataFrame:
    """Parsed release day and its dd/MM/yyyy rendering per document."""
    return catalog.release_dates(read_game_docs(spark, tables))


def hardware_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """RAM and storage in the catalogue's units, with the bounds flag."""
    return catalog.hardware_sizes(read_game_docs(spark, tables))


def require_developer(spark: SparkSession, tables: str) -> DataFrame:
    """Documents whose scrubbed developer still has content."""
    docs = read_game_docs(spark, tables)
    return catalog.require_developer(catalog.scrub_documents(docs)).select("doc_id", "developer")


def assign_game_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Row number, game_id and publisher_id for every document kept."""
    return catalog.assign_game_ids(read_game_docs(spark, tables))


# --- the clean catalogue and its checks --------------------------------------


def clean_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """The clean wide catalogue table."""
    return _clean(spark, tables)


def system_requirements_slice(spark: SparkSession, tables: str) -> DataFrame:
    """CPU tier, RAM and storage per clean catalogue row."""
    return catalog.split_catalog(_clean(spark, tables))["system_requirements"]


def check_primary_key(spark: SparkSession, tables: str) -> DataFrame:
    """Repeated or NULL keys of games.game_id and game_companies.publisher_id."""
    split = catalog.split_catalog(materialize(_clean(spark, tables)))
    found = union_all([primary_key_violations(split[t], k, t) for t, k in PRIMARY_KEYS.items()])
    return found.select("table_name", "key", "reason", "n_rows")


def check_foreign_key(spark: SparkSession, tables: str, parents: str | None = None) -> DataFrame:
    """Child rows whose game_id has no parent row in games, or none that fits the condition ``parents``."""
    split = catalog.split_catalog(materialize(_clean(spark, tables)))
    games = split["games"].filter(parents) if parents else split["games"]
    found = union_all([foreign_key_violations(split[t], games, k, t) for t, k in FOREIGN_KEYS.items()])
    return found.select("table_name", "key", "n_rows").withColumnRenamed("key", "game_id")


def quarantine_rejected_documents(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Documents the cleaning drops, with the first rule that dropped each,
    written to a quarantine table and read back."""
    path = output or scratch_path(spark, "quarantine")
    catalog.quarantine_rejected(read_game_docs(spark, tables)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def catalog_funnel_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Documents surviving each cleaning stage, as one row."""
    return catalog.catalog_funnel_counts(read_game_docs(spark, tables))


# --- the record collection ---------------------------------------------------


def dedupe_documents(spark: SparkSession, tables: str) -> DataFrame:
    """One row per group of exact copies in the record collection."""
    return documents.dedupe_documents(read_game_docs(spark, tables))


def read_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Insert time and rule problems of every document."""
    return documents.read_documents(read_game_docs(spark, tables))


# --- reports -----------------------------------------------------------------


def price_summary_by_tag(spark: SparkSession, tables: str) -> DataFrame:
    """Charged price summary per first tag."""
    return reports.price_summary_by_tag(_clean(spark, tables))


def discount_share_by_tag(spark: SparkSession, tables: str) -> DataFrame:
    """Discounted games and mean discount per tag."""
    return reports.discount_share_by_tag(_clean(spark, tables))


def top_publishers(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The publishers with most catalogue rows."""
    return reports.top_publishers(_clean(spark, tables), k)


def studio_roles(spark: SparkSession, tables: str) -> DataFrame:
    """Developed, published and self-published row counts per studio."""
    return reports.studio_roles(_clean(spark, tables))


def releases_per_year(spark: SparkSession, tables: str) -> DataFrame:
    """Games and mean charged price per release year."""
    return reports.releases_per_year(_clean(spark, tables))


def cpu_tier_share_by_tag(spark: SparkSession, tables: str) -> DataFrame:
    """CPU tier counts and shares within each tag."""
    return reports.cpu_tier_share_by_tag(_clean(spark, tables))


def hardware_medians_by_tag(spark: SparkSession, tables: str) -> DataFrame:
    """Lower medians of minimum RAM and storage per tag."""
    return reports.hardware_medians_by_tag(_clean(spark, tables))


def review_bucket_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and share per folded review label."""
    return reports.review_bucket_counts(_clean(spark, tables))


def approx_distinct_studios_per_tag(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct studios per tag."""
    return reports.approx_distinct_studios_per_tag(_clean(spark, tables))


def approx_price_quantiles_by_tag(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated charged-price quartiles per tag."""
    return reports.approx_price_quantiles_by_tag(_clean(spark, tables))


# --- stored pages --------------------------------------------------------------


def latest_page_fetches(spark: SparkSession, tables: str) -> DataFrame:
    """The stored response each (crawl run, URL) uses."""
    return page_ops.latest_page_fetches(read_store_pages(spark, tables))


def extract_listing_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Game rows of the stored top-sellers listing pages."""
    return page_ops.extract_listing_rows(read_store_pages(spark, tables))


def extract_detail_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Extracted fields of the stored game detail pages."""
    return page_ops.extract_detail_fields(read_store_pages(spark, tables))


def extract_links(spark: SparkSession, tables: str) -> DataFrame:
    """Every hyperlink on every usable stored page."""
    return page_ops.extract_links(read_store_pages(spark, tables))


def linked_domains(spark: SparkSession, tables: str) -> DataFrame:
    """Links, pages and hosts per linked domain, and whether the crawler may follow it."""
    links = materialize(extract_links(spark, tables).select("page_id", "link"))
    allowed = read_crawl_runs(spark, tables).select(F.col("allowed_domain").alias("domain"))
    return domains.linked_domains(links, allowed)


def page_content_store(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Every distinct response body of the crawl and its repairs stored once, with its fetches counted."""
    store = PageStore(spark, output or scratch_path(spark, "page_store"))
    store.load(read_store_pages(spark, tables), "store_pages", "page_id")
    store.load(read_page_refetches(spark, tables), "page_refetches", "refetch_id")
    return store.report()


# --- the crawl -------------------------------------------------------------------


def _crawl(spark: SparkSession, tables: str):

    return CrawlPages(read_store_pages(spark, tables), read_crawl_runs(spark, tables))


def seed_pages(spark: SparkSession, tables: str, first: int = 1, last: int = 179) -> DataFrame:
    """Top-sellers listing URLs each seed template starts from."""
    return crawl.seed_pages(read_crawl_runs(spark, tables), first, last)


def page_fetch_health(spark: SparkSession, tables: str) -> DataFrame:
    """Failed, truncated, repeated and late responses per run and page kind."""
    return crawl.page_fetch_health(read_store_pages(spark, tables), read_crawl_runs(spark, tables))


def parse_listing_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Listing price texts read as numbers the crawler's way."""

    rows = extract_listing_rows(spark, tables)
    final = rules.parse_price(F.col("final_price_text"))
    original = rules.fill_original_price(rules.parse_price(F.col("original_price_text")), final)
    return rows.select(
        "crawl_id",
        "page_no",
        "row_pos",
        final.alias("final_price"),
        original.alias("original_price"),
        (final.isNotNull() | original.isNotNull()).alias("has_price"),
    )


def description_text(spark: SparkSession, tables: str) -> DataFrame:
    """Detail page description nodes joined into one clean line."""

    rows = extract_detail_fields(spark, tables)
    return rows.select("crawl_id", "url", text.join_text_nodes(F.col("description_nodes")).alias("description"))


def pick_requirement_lines(spark: SparkSession, tables: str) -> DataFrame:
    """RAM, storage and CPU lines picked from a detail page's requirements."""

    rows = extract_detail_fields(spark, tables)
    lines = F.coalesce(F.col("requirement_lines"), F.array().cast("array<string>"))
    return rows.select(
        "crawl_id",
        "url",
        text.first_ram_line(lines).alias("minimum_ram"),
        text.first_storage_line(lines).alias("minimum_rom"),
        text.first_cpu_line(lines).alias("minimum_cpu"),
    )


def filter_domains(spark: SparkSession, tables: str) -> DataFrame:
    """Listing rows whose link stays on the run's allowed domain."""
    return crawl.filter_domains(extract_listing_rows(spark, tables), read_crawl_runs(spark, tables))


def dedupe_links(spark: SparkSession, tables: str) -> DataFrame:
    """Each game link once per run, at its first listing position."""
    return _crawl(spark, tables).links()


def join_listing_detail(spark: SparkSession, tables: str) -> DataFrame:
    """Followed links with the fields of their detail page of the same run."""
    return _crawl(spark, tables).joined()


def known_details_at_listing(spark: SparkSession, tables: str) -> DataFrame:
    """Each listed game with what its detail page said when it was listed."""
    pages = read_store_pages(spark, tables)
    parsed = page_ops.parse_once(pages)
    links = CrawlPages(pages, read_crawl_runs(spark, tables), parsed=parsed).links(extra=("fetched_at",))
    return crawl.known_details_at_listing(
        materialize(links.withColumnRenamed("fetched_at", "listed_at")), page_ops.detail_fetches(parsed)
    )


def key_candidates(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """How well each field, or two together, could identify a game, from summaries stored per run."""
    path = output or scratch_path(spark, "key_summaries")
    records = materialize(_crawl(spark, tables).records())
    fields.summarize_candidates(records).write.mode("overwrite").partitionBy("crawl_id").parquet(path)
    return fields.key_candidates(spark.read.parquet(path).withColumn("crawl_id", F.col("crawl_id").cast("long")))


def pages_to_records(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Raw game records of every crawl run, written to a raw records table."""
    records = _crawl(spark, tables).records()
    path = output or scratch_path(spark, "raw_records")
    records.write.mode("overwrite").partitionBy("crawl_id").parquet(path)
    written = spark.read.parquet(path)

    return written.select(*RECORD_COLUMNS)


def free_game_records(spark: SparkSession, tables: str) -> DataFrame:
    """Raw records of free games, at price zero."""
    return crawl.free_game_records(_crawl(spark, tables).joined())


def recover_missing_records(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Records that only repair fetches complete, added to the raw records table beside the crawl's own.

    Each source has a folder of its own, which a repeated run overwrites.
    """
    pages = _crawl(spark, tables)
    path = output or scratch_path(spark, "raw_records")
    pages.records().write.mode("overwrite").partitionBy("crawl_id").parquet(f"{path}/source=crawl")
    recovered = recovery.recover_missing_records(pages, read_page_refetches(spark, tables))
    recovered.write.mode("overwrite").parquet(f"{path}/source=repair")
    return spark.read.parquet(f"{path}/source=repair")


def field_coverage_per_run(spark: SparkSession, tables: str) -> DataFrame:
    """How often each field was found per run, and the change since the run before."""
    pages = _crawl(spark, tables)
    return crawl.field_coverage_per_run(pages.listing_rows(), pages.detail_rows())


def crawl_funnel_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows surviving each crawl stage, per run."""
    return crawl.crawl_funnel_counts(_crawl(spark, tables))


def missing_detail_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Followed links whose detail page is missing or failed in their run."""
    return crawl.missing_detail_pages(_crawl(spark, tables))


def unlisted_detail_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Detail pages no followed link of their run points to."""
    return crawl.unlisted_detail_pages(_crawl(spark, tables))


def hash_game_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Stable per-game keys for incremental loads."""
    return crawl.hash_game_keys(_crawl(spark, tables).links())


def price_changes_between_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Charged price changes between consecutive runs listing a game."""
    return crawl.price_changes_between_runs(_crawl(spark, tables).links())


def topseller_rank_history(spark: SparkSession, tables: str) -> DataFrame:
    """Each game's top-sellers rank in every run."""
    return crawl.topseller_rank_history(_crawl(spark, tables).links())


def listing_position_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Each game's movement in rank since the run that listed it before."""
    return crawl.listing_position_changes(topseller_rank_history(spark, tables))


def sale_periods(spark: SparkSession, tables: str) -> DataFrame:
    """Each game's stretches of runs below its original price."""
    return crawl.sale_periods(_crawl(spark, tables).links())


def sale_rank_effect(spark: SparkSession, tables: str) -> DataFrame:
    """Each sale with the game's top-sellers rank before, during and after it."""
    links = materialize(_crawl(spark, tables).links())
    return crawl.sale_rank_effect(crawl.sale_periods(links), crawl.topseller_rank_history(links))


def true_listing_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Listing prices as true amounts with their currency, and where the crawler misread them."""
    return crawl.true_listing_prices(_crawl(spark, tables).links())


def explain_missing_games(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each game listed in a run reached the catalogue and, if not, which rule lost it."""
    return crawl.game_fates(_crawl(spark, tables))


def new_and_dropped_games_per_run(spark: SparkSession, tables: str) -> DataFrame:
    """Games listed, new and dropped per run."""
    return crawl.new_and_dropped_games_per_run(_crawl(spark, tables).links())


# --- publishing and sinks ------------------------------------------------------------


def _docs_records(spark: SparkSession, tables: str) -> DataFrame:

    return read_game_docs(spark, tables).select(*RAW_COLUMNS)


def publish_catalog(
    spark: SparkSession, tables: str, output: str | None = None, on_violation: str = "report"
) -> DataFrame:
    """Validate keys, then append the four catalogue tables; returns the violations."""
    store = ParquetCatalogStore(output or scratch_path(spark, "catalog"))
    return publish(_clean(spark, tables), store, on_violation=on_violation)


def publish_company_tables(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Companies with one stable id each, and the catalogue rows they developed or published."""
    clean = number_and_clean(read_game_docs(spark, tables), ["doc_id"], keep=["doc_id"])
    store = ParquetCatalogStore(output or scratch_path(spark, "companies"))
    return companies.publish_companies(clean, store, load_id="game_docs")


def publish_raw_archive(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The record collection landed as Parquet partitioned by insert day, read back."""
    path = output or scratch_path(spark, "raw_archive")
    return documents.publish_raw_archive(read_game_docs(spark, tables), path)


def write_jsonl(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Append every record to a JSON-lines folder; returns this append read back."""
    folder = files.write_jsonl(_docs_records(spark, tables), output or scratch_path(spark, "jsonl"))
    return files.read_jsonl(spark, folder)


def write_csv(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Append every record as headerless CSV; returns this append read back."""
    folder = files.write_csv(_docs_records(spark, tables), output or scratch_path(spark, "csv"))
    return files.read_csv(spark, folder)


def write_documents(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Insert every record as a new document; returns the inserted documents."""
    collection = FileCollection(output or scratch_path(spark, "documents"))
    result = collection.insert(_docs_records(spark, tables), fail_on_reject=True)
    return result.inserted.select(*RAW_COLUMNS)


def export_csv(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """CSV export with a header; returns it read back (no rows when nothing was written)."""
    path = output or scratch_path(spark, "export_csv")
    records = _docs_records(spark, tables)
    if not files.export_csv(records, path):
        return records.limit(0)
    return files.read_csv(spark, path, header=True)


def export_json_array(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """JSON-array export; returns the elements read back."""
    path = output or scratch_path(spark, "export_json")
    records = _docs_records(spark, tables)
    if not files.export_json_array(records, path):
        return records.limit(0)
    return files.read_json_array(spark, path)


def export_feeds(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Both end-of-run feeds (CSV with header, JSON arrays); returns the JSON read back."""
    base = output or scratch_path(spark, "feeds")
    records = materialize(_docs_records(spark, tables))
    files.export_csv(records, f"{base}/csv")
    if not files.export_json_array(records, f"{base}/json"):
        return records.limit(0)
    return files.read_json_array(spark, f"{base}/json")


def fan_out_records(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Every record to JSON lines, CSV and a document collection, in that order.

    The input is materialised once so the three sinks see the same rows.
    Records the collection refuses stay in the first two sinks, are written
    to a rejects table, and are left out of the end-of-run feeds (CSV with a
    header and JSON arrays) written after the collection.
    """
    base = output or scratch_path(spark, "fan_out")
    records = materialize(_docs_records(spark, tables))
    files.write_jsonl(records, f"{base}/jsonl")
    files.write_csv(records, f"{base}/csv")
    result = FileCollection(f"{base}/documents").insert(records)
    result.rejects.write.mode("overwrite").json(f"{base}/rejects")
    # The end-of-run feeds carry only the records the collection accepted.
    accepted = result.inserted.select(*RAW_COLUMNS)
    files.export_csv(accepted, f"{base}/feeds/csv")
    files.export_json_array(accepted, f"{base}/feeds/json")
    counts = [
        ("jsonl", files.read_jsonl(spark, f"{base}/jsonl").count()),
        ("csv", files.read_csv(spark, f"{base}/csv").count()),
        ("documents", FileCollection(f"{base}/documents").read(spark).count()),
    ]
    return spark.createDataFrame(counts, "sink string, n_rows bigint")


# --- the crawl, end to end --------------------------------------------------------------


def crawl_to_catalog(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Stored pages to the four published catalogue tables, every run.

    Raw records are written, cleaned with rows numbered in (crawl_id, url_key)
    order, then split, validated and published; key violations are reported
    beside the tables. Returns the clean rows with crawl_id and url_key.
    """
    base = output or scratch_path(spark, "crawl_catalog")
    records = _crawl(spark, tables).records()
    records.write.mode("overwrite").partitionBy("crawl_id").parquet(f"{base}/raw_records")
    raw = spark.read.parquet(f"{base}/raw_records")
    clean = materialize(number_and_clean(raw, ["crawl_id", "url_key"], keep=["crawl_id", "url_key"]))
    violations = publish(clean, ParquetCatalogStore(f"{base}/catalog"), on_violation="report")
    violations.write.mode("overwrite").parquet(f"{base}/violations")
    return clean


def catalog_load_history(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Every run loaded into the catalogue and then once more, with what each load added and violated."""
    base = output or scratch_path(spark, "catalog_loads")
    clean = crawl_to_catalog(spark, tables, f"{base}/flow")
    clean.withColumn("crawl", F.col("crawl_id")).write.mode("overwrite").partitionBy("crawl").parquet(f"{base}/by_run")
    runs = sorted(row.crawl_id for row in clean.select("crawl_id").distinct().collect())
    loads = CatalogLoads(spark, f"{base}/catalog")
    load_runs(loads, f"{base}/by_run", runs + runs)
    return loads.history()


def upsert_latest_records(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """One current record per game, newest run winning, merged by url_key."""
    path = output or scratch_path(spark, "latest_records")
    records = materialize(_crawl(spark, tables).records())
    return incremental.latest_view(incremental.upsert_into(spark, path, records))


def complete_catalog(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """One current row per game, with the repaired, free and non-Latin ones that the plain catalogue loses."""
    path = output or scratch_path(spark, "complete_catalog")
    games = materialize(complete.game_versions(_crawl(spark, tables), read_page_refetches(spark, tables)))
    return complete.catalog_view(incremental.upsert_into(spark, path, games, complete.merge_newest))


def record_history(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Every version of each game's raw record, merged into a history table."""
    path = output or scratch_path(spark, "record_history")
    records = materialize(_crawl(spark, tables).records())
    return incremental.history_view(incremental.upsert_into(spark, path, records, incremental.merge_history))


def incremental_catalog_load(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Runs loaded one after another into an append-only catalogue keyed by game_key."""
    records = materialize(_crawl(spark, tables).records())
    return incremental.incremental_load(spark, output or scratch_path(spark, "game_catalog"), records)


# --- feeds ----------------------------------------------------------------------------


def feed_file_report(spark: SparkSession, tables: str) -> DataFrame:
    """Lines, valid and bad lines, repeats and lateness of every landed feed file."""
    return feeds.feed_file_report(read_feed_lines(spark, tables), read_crawl_runs(spark, tables))


def repair_feed_lines(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Quarantined feed lines, repaired where only their prices were written as text.

    Repaired records go to a folder of their own in the raw records table, all other
    lines to the quarantine table; a repeated run replaces both.
    """
    path = output or scratch_path(spark, "feed_repair")
    lines = materialize(feeds.repair_lines(feeds.classify(feeds.first_delivery(read_feed_lines(spark, tables)))))
    records = lines.filter("repaired").select(*feeds.RECORD_COLUMNS)
    records.write.mode("overwrite").parquet(f"{path}/raw_records/source=feed_repair")
    lines.filter("NOT repaired").select(*feeds.QUARANTINE_COLUMNS).write.mode("overwrite").parquet(f"{path}/quarantine")
    return lines


def feed_field_drift(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Fields and types of the feed's records per run; the records are stored with all their fields."""
    path = output or scratch_path(spark, "whole_records")
    fields.whole_records(read_feed_lines(spark, tables)).write.mode("overwrite").parquet(path)
    return fields.feed_field_drift(spark.read.parquet(path))


# --- analytics -------------------------------------------------------------------------


def studio_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Studios clustered by developer-publisher links."""
    return analytics.studio_groups(materialize(_clean(spark, tables)))


def studio_group_report(spark: SparkSession, tables: str) -> DataFrame:
    """Catalogue rows, games and mean price of each studio group."""
    return analytics.studio_group_report(materialize(_clean(spark, tables)))


def near_duplicate_links(spark: SparkSession, tables: str) -> DataFrame:
    """Links connecting documents with nearly identical descriptions."""
    return analytics.near_duplicate_links(read_game_docs(spark, tables))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents with nearly identical descriptions."""
    return analytics.near_duplicate_groups(read_game_docs(spark, tables))


def true_hardware_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """RAM and disk space in true gigabytes, and what the unit-blind reading gets wrong."""
    return catalog.true_hardware_sizes(read_game_docs(spark, tables))


def predict_review_bucket(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted reception label where the label is missing or a tiny review count."""
    return analytics.predict_review_bucket(read_game_docs(spark, tables))


def page_parse_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Stored listing and detail pages that could not be parsed, with the error."""
    return page_ops.parse_errors(page_ops.parse_pages(read_store_pages(spark, tables)))


def feed_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Feed lines that are not a valid record (first delivery of each line)."""
    return feeds.quarantined(feeds.classify(feeds.first_delivery(read_feed_lines(spark, tables))))


# --- single operators over the whole tables ---------------------------------------------
#
# Each job below returns one operator's own output, so it can be run and
# checked on its own: scans, each field rule, each filter, each published
# table, and each key.


def scan_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Stored pages read with their explicit schema."""
    return read_store_pages(spark, tables)


def scan_records(spark: SparkSession, tables: str) -> DataFrame:
    """The raw record collection read with its explicit schema."""
    return read_game_docs(spark, tables)


def _listing_field(spark: SparkSession, tables: str, column) -> DataFrame:
    return extract_listing_rows(spark, tables).select("crawl_id", "page_no", "row_pos", column)


def listing_title(spark: SparkSession, tables: str) -> DataFrame:
    """Title of each listing row, unstripped."""
    return _listing_field(spark, tables, "name")


def listing_release_text(spark: SparkSession, tables: str) -> DataFrame:
    """Release text of each listing row, stripped, '' when absent."""
    from shelfwright.functions.text import strip_text

    return _listing_field(
        spark, tables, F.coalesce(strip_text(F.col("release_text")), F.lit("")).alias("release_text")
    )


def listing_original_price(spark: SparkSession, tables: str) -> DataFrame:
    """Original price text of each listing row."""
    return _listing_field(spark, tables, "original_price_text")


def listing_final_price(spark: SparkSession, tables: str) -> DataFrame:
    """Charged price text of each listing row."""
    return _listing_field(spark, tables, "final_price_text")


def listing_link(spark: SparkSession, tables: str) -> DataFrame:
    """Absolute link of each listing row."""
    return _listing_field(spark, tables, "link")


def _detail_field(spark: SparkSession, tables: str, column) -> DataFrame:
    return extract_detail_fields(spark, tables).select("crawl_id", "url", column)


def detail_description(spark: SparkSession, tables: str) -> DataFrame:
    """Description text nodes of each detail page."""
    return _detail_field(spark, tables, "description_nodes")


def detail_review(spark: SparkSession, tables: str) -> DataFrame:
    """Review label of each detail page, unstripped."""
    return _detail_field(spark, tables, "review_summary")


def detail_developer(spark: SparkSession, tables: str) -> DataFrame:
    """First developer of each detail page."""
    return _detail_field(spark, tables, "developer")


def detail_publisher(spark: SparkSession, tables: str) -> DataFrame:
    """First link of any summary column of each detail page."""
    return _detail_field(spark, tables, "publisher")


def detail_first_tag(spark: SparkSession, tables: str) -> DataFrame:
    """First popular tag of each detail page, stripped."""
    return _detail_field(spark, tables, "game_tag")


def detail_requirement_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Minimum requirement lines of each detail page."""
    return _detail_field(spark, tables, "requirement_lines")


def raw_records(spark: SparkSession, tables: str) -> DataFrame:
    """Raw game records of every crawl run (the crawler's item), without writing them."""
    return _crawl(spark, tables).records()


def require_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Joined crawl rows with review, CPU, storage and RAM values present."""
    from shelfwright.operators.filters import require_fields as keep_complete

    return keep_complete(crawl.raw_fields(_crawl(spark, tables).joined())).select(*RECORD_COLUMNS)


def require_any_price(spark: SparkSession, tables: str) -> DataFrame:
    """Joined crawl rows with at least one price (zero counts)."""
    from shelfwright.operators.filters import require_any_price as keep_priced

    return keep_priced(crawl.raw_fields(_crawl(spark, tables).joined())).select(*RECORD_COLUMNS)


def _before_bounds(spark: SparkSession, tables: str) -> DataFrame:
    from shelfwright.operators.sequence import with_sequence

    kept = catalog.require_developer(catalog.scrub_documents(read_game_docs(spark, tables)))
    return catalog.with_game_ids(with_sequence(catalog.with_derived_fields(kept), ["doc_id"]))


def bound_storage(spark: SparkSession, tables: str) -> DataFrame:
    """Numbered catalogue rows with storage known and at most 500."""
    from shelfwright.operators.filters import bound_storage as keep_storage

    return keep_storage(_before_bounds(spark, tables)).select("doc_id", *catalog_columns())


def bound_ram(spark: SparkSession, tables: str) -> DataFrame:
    """Numbered catalogue rows with RAM known and at most 16."""
    from shelfwright.operators.filters import bound_ram as keep_ram

    return keep_ram(_before_bounds(spark, tables)).select("doc_id", *catalog_columns())


def drop_raw_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Numbered catalogue rows without the raw RAM and storage text."""
    return _before_bounds(spark, tables).drop("minimum_ram", "minimum_rom", "in_bounds")


def catalog_columns() -> list[str]:
    from shelfwright.schemas import CLEAN_COLUMNS

    return CLEAN_COLUMNS


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return catalog.split_catalog(_clean(spark, tables))[name]


def table_games(spark: SparkSession, tables: str) -> DataFrame:
    """The games table: identity and description columns."""
    return _table(spark, tables, "games")


def table_game_companies(spark: SparkSession, tables: str) -> DataFrame:
    """The game_companies table: developer and publisher per game."""
    return _table(spark, tables, "game_companies")


def table_game_details(spark: SparkSession, tables: str) -> DataFrame:
    """The game_details table: prices and review label."""
    return _table(spark, tables, "game_details")


def table_system_requirements(spark: SparkSession, tables: str) -> DataFrame:
    """The system_requirements table: CPU tier, RAM and storage."""
    return _table(spark, tables, "system_requirements")


def parse_price(spark: SparkSession, tables: str) -> DataFrame:
    """Both listing price texts of each listing row read as numbers."""
    from shelfwright.functions.catalog import parse_price as read_price

    rows = extract_listing_rows(spark, tables)
    return rows.select(
        "crawl_id", "page_no", "row_pos",
        "final_price_text", read_price(F.col("final_price_text")).alias("final_price"),
        "original_price_text", read_price(F.col("original_price_text")).alias("original_price"),
    )


def strip_text(spark: SparkSession, tables: str) -> DataFrame:
    """Listing titles and release texts with surrounding Unicode white space removed."""
    from shelfwright.functions.text import strip_text as strip

    rows = extract_listing_rows(spark, tables)
    return rows.select(
        "crawl_id", "page_no", "row_pos",
        strip(F.col("name")).alias("name"), strip(F.col("release_text")).alias("release_text"),
    )


def join_text_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Description text nodes joined into one line."""
    return description_text(spark, tables)


def _requirement_pick(spark: SparkSession, tables: str, column: str) -> DataFrame:
    return pick_requirement_lines(spark, tables).select("crawl_id", "url", column)


def first_ram_line(spark: SparkSession, tables: str) -> DataFrame:
    """First requirement line mentioning RAM."""
    return _requirement_pick(spark, tables, "minimum_ram")


def first_storage_line(spark: SparkSession, tables: str) -> DataFrame:
    """First requirement line mentioning storage or available space."""
    return _requirement_pick(spark, tables, "minimum_rom")


def first_cpu_line(spark: SparkSession, tables: str) -> DataFrame:
    """First requirement line mentioning Core i."""
    return _requirement_pick(spark, tables, "minimum_cpu")


def fill_original_price(spark: SparkSession, tables: str) -> DataFrame:
    """Original price of each listing row, falling back to the charged price."""
    return parse_listing_prices(spark, tables).select(
        "crawl_id", "page_no", "row_pos", "final_price", "original_price"
    )


def default_review(spark: SparkSession, tables: str) -> DataFrame:
    """Review label of each detail page, 'Mix' when the page has none."""
    from shelfwright.functions.catalog import default_review as with_default

    return extract_detail_fields(spark, tables).select(
        "crawl_id", "url", with_default(F.col("review_summary")).alias("review_summary")
    )


def clean_cpu_text(spark: SparkSession, tables: str) -> DataFrame:
    """CPU text without notes, 'or' phrases, commas and slashes."""
    return cpu_tier(spark, tables).select("doc_id", "cpu_text")


def parse_release_date(spark: SparkSession, tables: str) -> DataFrame:
    """Release day parsed from 'd MMM, yyyy' texts."""
    return release_date_format(spark, tables).select("doc_id", "release_day")


def format_release_date(spark: SparkSession, tables: str) -> DataFrame:
    """Release day rendered as dd/MM/yyyy."""
    return release_date_format(spark, tables).select("doc_id", "release_date")


def ram_gb(spark: SparkSession, tables: str) -> DataFrame:
    """Minimum RAM read as a number of gigabytes."""
    return hardware_sizes(spark, tables).select("doc_id", "minimum_ram_GB")


def storage_gb(spark: SparkSession, tables: str) -> DataFrame:
    """Minimum storage read as a number of gigabytes."""
    return hardware_sizes(spark, tables).select("doc_id", "minimum_rom_GB")


def game_id(spark: SparkSession, tables: str) -> DataFrame:
    """game_id of every document kept by the developer test."""
    return assign_game_ids(spark, tables).select("doc_id", "seq", "game_id")


def publisher_id(spark: SparkSession, tables: str) -> DataFrame:
    """publisher_id of every document kept by the developer test."""
    return assign_game_ids(spark, tables).select("doc_id", "seq", "publisher_id")
