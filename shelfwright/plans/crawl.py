"""From stored crawl pages to the crawler's raw game records, and run reports.

The crawler followed links one request at a time; here the same effects are
relational: rows of all listing pages are filtered to the run's allowed domain,
deduplicated per normalised link (an aggregation), and joined to the detail pages of
the same run (an equi-join on (crawl_id, url_key)).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.functions import catalog as rules
from shelfwright.functions.text import (
    first_cpu_line,
    first_ram_line,
    first_storage_line,
    join_text_nodes,
    scrub_text,
    strip_text,
)
from shelfwright.functions.urls import DEFAULT_LAYOUT, StoreLayout, host_in_domain, page_kind, url_host, url_key
from shelfwright.operators import pages as page_ops
from shelfwright.operators.filters import require_any_price, require_fields
from shelfwright.operators.sequence import with_sequence
from shelfwright.plans.catalog import rejection_reason, with_hardware_sizes

DEFAULT_FIRST_PAGE = 1
DEFAULT_LAST_PAGE = 179

LISTING_FIELDS = ["name", "release_text", "original_price_text", "final_price_text", "link"]
DETAIL_FIELDS = [
    "description_nodes",
    "review_summary",
    "developer",
    "publisher",
    "game_tag",
    "requirement_lines",
]
RECORD_COLUMNS = [
    "crawl_id",
    "url_key",
    "page_no",
    "row_pos",
    "name",
    "release_date",
    "final_price_number_discount",
    "final_price_number_original",
    "review_summary",
    "developer",
    "publisher",
    "description",
    "game_tag",
    "minimum_ram",
    "minimum_rom",
    "minimum_cpu",
]


def _page_range(first, last) -> F.Column:
    """Array of page numbers first..last, empty when first > last."""
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


def seed_pages(runs: DataFrame, first: int = DEFAULT_FIRST_PAGE, last: int = DEFAULT_LAST_PAGE) -> DataFrame:
    """Listing URLs each distinct seed template starts from, for pages first..last."""
    templates = runs.select("seed_template").distinct()
    seeded = templates.select(
        "seed_template", F.explode(_page_range(F.lit(first), F.lit(last))).alias("page_no")
    )
    url = F.replace(F.col("seed_template"), F.lit("{page}"), F.col("page_no").cast("string"))
    return seeded.select("seed_template", F.col("page_no").cast("int").alias("page_no"), url.alias("url"))


class CrawlPages:
    """The parsed pages of a crawl, parsed once and shared by every step.

    Listing and detail pages are parsed in a single pass over the scan and the
    small extracted rows are materialised, so later steps never touch HTML.
    """

    def __init__(
        self,
        pages: DataFrame,
        runs: DataFrame,
        layout: StoreLayout = DEFAULT_LAYOUT,
        parsed: DataFrame | None = None,
    ):
        """``parsed`` may hold rows already extracted by ``parse_pages``;
        otherwise ``pages`` is parsed here. ``pages`` is read again only by
        reports on failed fetches."""
        self.pages = pages
        self.runs = runs
        self.layout = layout
        self.parsed = page_ops.keep_latest(page_ops.parse_once(pages, layout) if parsed is None else parsed)

    # Listing side ---------------------------------------------------------
    def listing_rows(self) -> DataFrame:
        """Rows of extract_listing_rows."""
        return page_ops.listing_rows(self.parsed, self.layout)

    def marked_listing_rows(self, extra: tuple[str, ...] = ()) -> DataFrame:
        """Listing rows with ``followed``: whether their link stays in the run's allowed domain."""
        rows = page_ops.listing_rows(self.parsed, self.layout, extra=list(extra))
        domains = self.runs.select("crawl_id", "allowed_domain")
        followed = host_in_domain(F.col("link"), F.col("allowed_domain"))
        return rows.join(domains, "crawl_id", "left").withColumn("followed", followed).drop("allowed_domain")

    def in_domain(self, extra: tuple[str, ...] = ()) -> DataFrame:
        return self.marked_listing_rows(extra).filter("followed").drop("followed")

    def links(self, extra: tuple[str, ...] = ()) -> DataFrame:
        return dedupe_links(self.in_domain(extra), extra)

    # Detail side ----------------------------------------------------------
    def detail_rows(self) -> DataFrame:
        """Rows of extract_detail_fields, with fetch time and page id."""
        return page_ops.detail_rows(self.parsed, extra=["fetched_at", "page_id"])

    def joined(self) -> DataFrame:
        return join_listing_detail(self.links(), self.detail_rows())

    def records(self) -> DataFrame:
        return raw_records(self.joined())


def filter_domains(listing: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep listing rows whose link host is the run's allowed domain or a subdomain."""
    domains = runs.select("crawl_id", "allowed_domain")
    kept = listing.join(domains, "crawl_id").filter(host_in_domain(F.col("link"), F.col("allowed_domain")))
    return kept.drop("allowed_domain")


def dedupe_links(listing: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per (crawl_id, url_key): the lowest (page_no, row_pos) listing row, with its ``extra`` columns.

    A partial aggregation keeps the first position per key in each task, so
    a link listed on many pages is shuffled once per task, not per listing.
    """
    keyed = listing.withColumn("url_key", url_key(F.col("link")))
    first = F.min(F.struct("page_no", "row_pos", *LISTING_FIELDS, *extra))
    return keyed.groupBy("crawl_id", "url_key").agg(
        first.alias("_first"), F.count(F.lit(1)).cast("long").alias("n_listed")
    ).select(
        "crawl_id",
        "url_key",
        "_first.page_no",
        "_first.row_pos",
        *[F.col(f"_first.{c}").alias(c) for c in (*LISTING_FIELDS, *extra)],
        "n_listed",
    )


def latest_detail_per_key(details: DataFrame) -> DataFrame:
    """One detail row per (crawl_id, url_key): the latest fetch, ties to the greatest page_id."""
    latest = F.max(F.struct("fetched_at", "page_id", "url", *DETAIL_FIELDS))
    return details.groupBy("crawl_id", "url_key").agg(latest.alias("_d")).select(
        "crawl_id",
        "url_key",
        F.col("_d.url").alias("detail_url"),
        F.col("_d.fetched_at").alias("detail_fetched_at"),
        *[F.col(f"_d.{c}").alias(c) for c in DETAIL_FIELDS],
    )


def join_listing_detail(
    links: DataFrame, details: DataFrame, how: str = "inner", extra: tuple[str, ...] = ()
) -> DataFrame:
    """Attach each followed link to its detail page of the same run.

    A link without a page gives no row, or with ``how="left"`` one without detail fields.
    ``extra`` columns of the links are carried along.

    Both sides are aggregated on (crawl_id, url_key) first, so they arrive
    partitioned on the join key and the join adds no further shuffle.
    """
    detail = latest_detail_per_key(details)
    joined = links.join(detail, ["crawl_id", "url_key"], how)
    return joined.select(
        "crawl_id",
        "url_key",
        "page_no",
        "row_pos",
        "name",
        "release_text",
        "original_price_text",
        "final_price_text",
        "detail_url",
        *DETAIL_FIELDS,
        *extra,
    )


def known_details_at_listing(links: DataFrame, details: DataFrame) -> DataFrame:
    """Each followed link with the newest detail page fetched before it was listed, from any run.

    ``links`` carry ``listed_at``; ``details`` are all usable fetches of detail pages with
    ``url_key``. A fetch is counted to the first listing after it and only the newest one
    per listing is kept, in each task before the shuffle, so a page fetched all the time
    costs little. What remains is one row per game and run, over which the newest is
    carried forward.
    """
    listed = links.select("url_key", "crawl_id", "listed_at")
    times = listed.groupBy("url_key").agg(F.sort_array(F.collect_set("listed_at")).alias("times"))
    fields = ["review_summary", "developer", "publisher", "game_tag"]
    fetch = F.struct(
        F.col("fetched_at").alias("detail_fetched_at"),
        F.col("page_id").alias("detail_page_id"),
        F.col("crawl_id").alias("detail_crawl_id"),
        *fields,
    )
    next_listing = F.get(F.filter("times", lambda t: t >= F.col("fetched_at")), F.lit(0))
    newest = details.join(times, "url_key").select("url_key", next_listing.alias("listed_at"), fetch.alias("fetch")).filter(
        "listed_at is not null"
    ).groupBy("url_key", "listed_at").agg(F.max("fetch").alias("fetch"))
    so_far = Window.partitionBy("url_key").orderBy("listed_at").rangeBetween(Window.unboundedPreceding, 0)
    known = listed.join(newest, ["url_key", "listed_at"], "left").withColumn("fetch", F.max("fetch").over(so_far))
    return known.select(
        "crawl_id", "url_key", "listed_at",
        *[F.col(f"fetch.{name}").alias(name) for name in ("detail_page_id", "detail_crawl_id", "detail_fetched_at", *fields)],
    )


def _present(c: F.Column) -> F.Column:
    return c.isNotNull() & (c != "")


def raw_fields(joined: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The crawler's field rules, before its completeness checks; ``extra`` columns are carried along."""
    final = rules.parse_price(F.col("final_price_text"))
    lines = F.coalesce(F.col("requirement_lines"), F.array().cast("array<string>"))
    return joined.select(
        "crawl_id",
        "url_key",
        "page_no",
        "row_pos",
        "name",
        F.coalesce(strip_text(F.col("release_text")), F.lit("")).alias("release_date"),
        final.alias("final_price_number_discount"),
        rules.fill_original_price(rules.parse_price(F.col("original_price_text")), final).alias(
            "final_price_number_original"
        ),
        rules.default_review(F.col("review_summary")).alias("review_summary"),
        "developer",
        "publisher",
        join_text_nodes(F.col("description_nodes")).alias("description"),
        "game_tag",
        first_ram_line(lines).alias("minimum_ram"),
        first_storage_line(lines).alias("minimum_rom"),
        first_cpu_line(lines).alias("minimum_cpu"),
        *extra,
    )


def is_complete(df: DataFrame) -> F.Column:
    """The crawler's completeness rule: review, CPU, storage and RAM present."""
    return (
        _present(F.col("review_summary"))
        & _present(F.col("minimum_cpu"))
        & _present(F.col("minimum_rom"))
        & _present(F.col("minimum_ram"))
    )


def has_price() -> F.Column:
    return F.col("final_price_number_discount").isNotNull() | F.col("final_price_number_original").isNotNull()


def raw_records(joined: DataFrame) -> DataFrame:
    """Raw game records: field rules, then the completeness and price checks."""
    return require_any_price(require_fields(raw_fields(joined))).select(*RECORD_COLUMNS)


def free_game_records(joined: DataFrame) -> DataFrame:
    """Raw records of free games, priced at zero."""
    priced = joined.filter(rules.is_free(F.col("final_price_text"))).withColumn("final_price_text", F.lit("0"))
    return require_fields(raw_fields(priced)).select(*RECORD_COLUMNS)


def true_listing_prices(links: DataFrame) -> DataFrame:
    """Each followed link's prices as true amounts with their currency.

    An original price that cannot be read takes amount and currency from the charged one.
    ``misread`` marks charged prices that the crawler's reading of dots and commas changed.
    """
    priced = links.select(
        "crawl_id",
        "url_key",
        rules.true_price(F.col("final_price_text")).alias("final"),
        rules.true_price(F.col("original_price_text")).alias("listed"),
        rules.parse_price(F.col("final_price_text")).alias("crawled"),
    ).withColumn("original", F.when(F.col("listed.amount").isNull(), F.col("final")).otherwise(F.col("listed")))
    return priced.select(
        "crawl_id",
        "url_key",
        F.col("final.amount").alias("final_amount"),
        F.col("final.currency").alias("final_currency"),
        F.col("original.amount").alias("original_amount"),
        F.col("original.currency").alias("original_currency"),
        (~F.col("final.amount").eqNullSafe(F.col("crawled"))).alias("misread"),
    )


def game_fates(crawl: CrawlPages) -> DataFrame:
    """For every game listed in a run, ``published`` or the first rule that kept it out of the catalogue.

    A game is judged by its first listing in the run. Links are joined to their detail
    pages once, and every rule is a test on the joined row.
    """
    listed = crawl.marked_listing_rows().filter(url_host(F.col("link")).isNotNull())
    links = dedupe_links(listed.withColumn("off_site", ~F.coalesce("followed", F.lit(False))), ("off_site",))
    fields = raw_fields(
        join_listing_detail(links, crawl.detail_rows(), "left", ("off_site",)), extra=("detail_url", "off_site")
    )
    lost = (
        F.when(F.col("off_site"), F.lit("off_site"))
        .when(F.col("detail_url").isNull(), F.lit("no_detail_page"))
        .when(~is_complete(fields), F.lit("incomplete"))
        .when(~has_price(), F.lit("no_price"))
    )
    judged = with_hardware_sizes(fields.withColumns({"lost": lost, "developer": scrub_text(F.col("developer"))}))
    fate = F.coalesce("lost", rejection_reason(), F.lit("published"))
    return judged.select("crawl_id", "url_key", "name", fate.alias("fate"))


# --- run reports ---------------------------------------------------------------


def crawl_funnel_counts(crawl: CrawlPages) -> DataFrame:
    """Per crawl run, rows surviving each stage from listing rows to raw records.

    One count over the listing rows and one over the followed links give all stages.
    """
    n = F.count(F.lit(1))
    listed = crawl.marked_listing_rows().groupBy("crawl_id").agg(
        n.alias("n_listing_rows"), F.count_if("followed").alias("n_in_domain")
    )
    fields = raw_fields(join_listing_detail(crawl.links(), crawl.detail_rows(), "left"), extra=("detail_url",))
    complete = F.col("detail_url").isNotNull() & is_complete(fields)
    followed = fields.groupBy("crawl_id").agg(
        n.alias("n_links"),
        F.count("detail_url").alias("n_with_detail"),
        F.count_if(complete).alias("n_complete"),
        F.count_if(complete & has_price()).alias("n_records"),
    )
    stages = ["n_links", "n_with_detail", "n_complete", "n_records"]
    return listed.join(followed, "crawl_id", "left").fillna(0, subset=stages).select(
        "crawl_id", "n_listing_rows", "n_in_domain", *stages
    )


def field_coverage_per_run(listing: DataFrame, details: DataFrame) -> DataFrame:
    """Per crawl run and extracted field: how often it was found, and the change since the run before.

    A sudden drop shows that the store changed its markup. The window holds one
    field's rates, one per run.
    """

    def filled(df: DataFrame, name: str) -> F.Column:
        found = F.size(name) > 0 if df.schema[name].dataType.typeName() == "array" else F.length(strip_text(F.col(name))) > 0
        return F.count_if(found)

    def counts(df: DataFrame, fields: list[str]) -> DataFrame:
        per_run = df.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("n_rows"), *[filled(df, f).alias(f) for f in fields])
        return per_run.unpivot(["crawl_id", "n_rows"], fields, "field", "n_filled")

    rates = counts(listing, LISTING_FIELDS).unionByName(counts(details, DETAIL_FIELDS)).withColumn(
        "fill_rate", F.col("n_filled") / F.col("n_rows")
    )
    before = F.lag("fill_rate").over(Window.partitionBy("field").orderBy("crawl_id"))
    return rates.withColumn("prev_fill_rate", before).select(
        "crawl_id", "field", "n_rows", "n_filled", "fill_rate", "prev_fill_rate",
        (F.col("fill_rate") - F.col("prev_fill_rate")).alias("change"),
    )


def missing_detail_pages(crawl: CrawlPages) -> DataFrame:
    """Followed links with no usable detail fetch in their run, and why."""
    keyed = crawl.pages.select(
        "crawl_id",
        url_key(F.col("url")).alias("url_key"),
        page_ops.is_usable().alias("_ok"),
    )
    per_run = keyed.groupBy("crawl_id", "url_key").agg(F.max(F.col("_ok").cast("int")).alias("_ok"))
    usable_runs = per_run.filter(F.col("_ok") == 1).groupBy("url_key").agg(
        F.count(F.lit(1)).alias("_n_ok_runs")
    )
    links = crawl.links().select("crawl_id", "url_key")
    status = links.join(per_run, ["crawl_id", "url_key"], "left").filter(
        F.coalesce(F.col("_ok"), F.lit(0)) == 0
    )
    return status.join(usable_runs, "url_key", "left").select(
        "crawl_id",
        "url_key",
        F.when(F.col("_ok").isNull(), F.lit("not_fetched")).otherwise(F.lit("failed")).alias("reason"),
        (F.coalesce(F.col("_n_ok_runs"), F.lit(0)) > 0).alias("in_other_run"),
    )


def unlisted_detail_pages(crawl: CrawlPages) -> DataFrame:
    """Detail pages of a run that no followed link of the same run points to."""
    details = crawl.detail_rows().select("crawl_id", "url", "url_key", "fetched_at")
    links = crawl.links().select("crawl_id", "url_key")
    return details.join(links, ["crawl_id", "url_key"], "left_anti").select(
        "crawl_id", "url", "url_key", "fetched_at"
    )


def hash_game_keys(links: DataFrame) -> DataFrame:
    """Stable game key (SHA-256 of the url_key) and the number of runs listing it."""
    return links.groupBy("url_key").agg(F.count_distinct("crawl_id").cast("long").alias("n_runs")).select(
        "url_key", F.sha2(F.col("url_key"), 256).alias("game_key"), "n_runs"
    )


def price_changes_between_runs(links: DataFrame) -> DataFrame:
    """Each change of a game's charged price between consecutive runs listing it.

    The window is per url_key and holds one row per run listing the game, so
    its size is bounded by the number of runs.
    """
    priced = links.select("url_key", "crawl_id", rules.parse_price(F.col("final_price_text")).alias("price"))
    w = Window.partitionBy("url_key").orderBy("crawl_id")
    steps = priced.withColumns(
        {"to_crawl_id": F.lead("crawl_id").over(w), "new_price": F.lead("price").over(w)}
    )
    changed = steps.filter(F.col("to_crawl_id").isNotNull() & ~F.col("price").eqNullSafe(F.col("new_price")))
    return changed.select(
        "url_key",
        F.col("crawl_id").alias("from_crawl_id"),
        "to_crawl_id",
        F.col("price").alias("old_price"),
        "new_price",
    )


def listing_position_changes(history: DataFrame) -> DataFrame:
    """How far each game moved in rank since the previous run that listed it (positive: it rose)."""
    runs = Window.partitionBy("url_key").orderBy("crawl_id")
    previous = history.withColumns({
        "prev_crawl_id": F.lag("crawl_id").over(runs),
        "prev_rank": F.lag("rank").over(runs),
    })
    return previous.select(
        "crawl_id", "url_key", "rank", "prev_crawl_id", "prev_rank", (F.col("prev_rank") - F.col("rank")).alias("moved")
    )


def sale_periods(links: DataFrame) -> DataFrame:
    """Stretches of successive listings of a game below its original price, with the deepest discount.

    A window holds one game's listings, at most one per crawl run.
    """
    final = rules.parse_price(F.col("final_price_text"))
    original = rules.fill_original_price(rules.parse_price(F.col("original_price_text")), final)
    runs = Window.partitionBy("url_key").orderBy("crawl_id")
    listed = links.select("url_key", "crawl_id", final.alias("final"), original.alias("original"))
    marked = listed.withColumn("on_sale", F.coalesce(F.col("original") > F.col("final"), F.lit(False))).withColumns({
        "stretch": F.count_if(~F.col("on_sale")).over(runs),
        "last_listed": F.max("crawl_id").over(Window.partitionBy("url_key")),
    })
    return marked.filter("on_sale").groupBy("url_key", "stretch").agg(
        F.min("crawl_id").alias("first_crawl_id"),
        F.max("crawl_id").alias("last_crawl_id"),
        F.count(F.lit(1)).alias("n_runs"),
        F.min("final").alias("lowest_price"),
        F.max(100 * (1 - F.col("final") / F.col("original"))).alias("max_discount_pct"),
        (F.max("last_listed") > F.max("crawl_id")).alias("ended"),
    ).drop("stretch")


def sale_rank_effect(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Each sale with the game's rank in the listing before it, its best rank during it, and the one after it.

    Ranks are joined to sales by game: both sides hold at most one row per run and game.
    """
    ranks = history.select("url_key", "crawl_id", "rank")
    run, first, last = F.col("crawl_id"), F.col("first_crawl_id"), F.col("last_crawl_id")
    placed = sales.join(ranks, "url_key").groupBy("url_key", "first_crawl_id", "last_crawl_id", "max_discount_pct").agg(
        F.max_by("rank", F.when(run < first, run)).alias("rank_before"),
        F.min(F.when(run.between(first, last), F.col("rank"))).alias("best_rank"),
        F.min_by("rank", F.when(run > last, run)).alias("rank_after"),
    )
    return placed.withColumn("gain", F.col("rank_before") - F.col("best_rank"))


def topseller_rank_history(links: DataFrame) -> DataFrame:
    """Each game's top-sellers rank within its run, from 1 with no gaps.

    Rows are numbered globally in (crawl_id, page_no, row_pos) order with the
    range-partitioned sequence, and each run's first number is subtracted; no
    window ever holds a whole run.
    """
    numbered = with_sequence(
        links.select("crawl_id", "url_key", "page_no", "row_pos"), ["crawl_id", "page_no", "row_pos"]
    )
    starts = numbered.groupBy("crawl_id").agg(F.min("seq").alias("_start"))
    return numbered.join(starts, "crawl_id").select(
        "crawl_id",
        "url_key",
        (F.col("seq") - F.col("_start") + 1).cast("long").alias("rank"),
        "page_no",
        "row_pos",
    )


def new_and_dropped_games_per_run(links: DataFrame) -> DataFrame:
    """Per run: games listed, newly listed, and listed in the previous run but not this one."""
    listed = links.select("crawl_id", "url_key")
    runs = listed.select("crawl_id").distinct()
    # One row per run with listing rows; tiny, so an unpartitioned window is fine.
    next_run = runs.withColumn("_next_run", F.lead("crawl_id").over(Window.orderBy("crawl_id")))
    per_key = Window.partitionBy("url_key").orderBy("crawl_id")
    marked = listed.withColumns(
        {"_next_key_run": F.lead("crawl_id").over(per_key), "_first": F.min("crawl_id").over(Window.partitionBy("url_key"))}
    ).join(next_run, "crawl_id")
    dropped = (
        marked.filter(
            F.col("_next_run").isNotNull()
            & (F.col("_next_key_run").isNull() | (F.col("_next_key_run") != F.col("_next_run")))
        )
        .groupBy(F.col("_next_run").alias("crawl_id"))
        .agg(F.count(F.lit(1)).cast("long").alias("n_dropped"))
    )
    counts = marked.groupBy("crawl_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_listed"),
        F.count_if(F.col("_first") == F.col("crawl_id")).cast("long").alias("n_new"),
    )
    return counts.join(dropped, "crawl_id", "left").select(
        "crawl_id", "n_listed", "n_new", F.coalesce(F.col("n_dropped"), F.lit(0)).cast("long").alias("n_dropped")
    )


def page_fetch_health(pages: DataFrame, runs: DataFrame, layout: StoreLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per (crawl_id, page kind): failed, truncated, repeated and late responses.

    One scan of the stored pages: each row is reduced to small flags and a
    SHA-256 of its body in the scan, a first aggregation groups identical
    responses (equal url, fetched_at and body), and a second one rolls the
    groups up per run and kind. The HTML itself is never shuffled.
    """
    ok = page_ops.is_usable()
    truncated = ok & ~F.lower(F.regexp_replace(F.col("html"), r"(?U)\s+\z", "")).endswith("</html>")
    next_start = runs.select(
        "crawl_id", F.lead("started_at").over(Window.orderBy("crawl_id")).alias("_next_start")
    )
    rows = pages.join(next_start, "crawl_id", "left").select(
        "crawl_id",
        "url",
        "fetched_at",
        F.sha2("html", 256).alias("_h"),
        page_kind(F.col("url"), layout).alias("page_kind"),
        ok.cast("long").alias("_ok"),
        F.coalesce(truncated, F.lit(False)).cast("long").alias("_trunc"),
        F.coalesce(F.col("fetched_at") >= F.col("_next_start"), F.lit(False)).cast("long").alias("_late"),
    )
    groups = rows.groupBy("crawl_id", "page_kind", "url", "fetched_at", "_h").agg(
        F.count(F.lit(1)).alias("_c"),
        F.sum("_ok").alias("_ok"),
        F.sum("_trunc").alias("_trunc"),
        F.sum("_late").alias("_late"),
    )
    return groups.groupBy("crawl_id", "page_kind").agg(
        F.sum("_c").cast("long").alias("n_rows"),
        F.sum("_ok").cast("long").alias("n_ok"),
        F.sum(F.col("_c") - F.col("_ok")).cast("long").alias("n_error"),
        F.sum("_trunc").cast("long").alias("n_truncated"),
        F.sum(F.col("_c") - 1).cast("long").alias("n_repeat"),
        F.sum("_late").cast("long").alias("n_late"),
    )


# Equivalent DuckDB SQL over the crawl_runs view, an independent check used by tests.
SEED_PAGES_SQL = """
SELECT seed_template, CAST(p AS INTEGER) AS page_no,
  replace(seed_template, '{page}', CAST(p AS VARCHAR)) AS url
FROM (SELECT DISTINCT seed_template FROM crawl_runs) t, range(1, 180) r(p)
"""

# Equivalent DuckDB SQL over the store_pages and crawl_runs views. Hosts,
# paths and query arguments are read with the same rules as the Spark job.
PAGE_FETCH_HEALTH_SQL = r"""
WITH parts AS (
  SELECT *,
    lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)', 1)) AS host,
    regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1) AS path,
    regexp_extract(regexp_extract(url, '\?([^#]*)', 1), '(?:^|&)filter=([^&]*)', 1) AS f,
    regexp_extract(regexp_extract(url, '\?([^#]*)', 1), '(?:^|&)page=([^&]*)', 1) AS p
  FROM store_pages),
kinds AS (
  SELECT *, CASE
      WHEN host = 'store.gamemart.test' AND path = '/search/' AND f = 'topsellers'
           AND regexp_full_match(p, '[0-9]+') AND TRY_CAST(p AS INTEGER) > 0 THEN 'listing'
      WHEN host = 'store.gamemart.test' AND starts_with(path, '/app/') THEN 'detail'
      ELSE 'other' END AS page_kind,
    status = 200 AND html IS NOT NULL AS ok
  FROM parts),
runs AS (SELECT crawl_id, lead(started_at) OVER (ORDER BY crawl_id) AS next_start FROM crawl_runs),
copies AS (
  SELECT crawl_id, page_kind, count(*) - 1 AS extra
  FROM kinds GROUP BY crawl_id, url, fetched_at, html, page_kind)
SELECT k.crawl_id, k.page_kind, count(*) AS n_rows,
  count(*) FILTER (WHERE ok) AS n_ok,
  count(*) FILTER (WHERE NOT ok) AS n_error,
  count(*) FILTER (WHERE ok AND NOT ends_with(lower(regexp_replace(html, '\s+$', '')), '</html>')) AS n_truncated,
  (SELECT coalesce(sum(extra), 0) FROM copies c WHERE c.crawl_id = k.crawl_id AND c.page_kind = k.page_kind)
    AS n_repeat,
  count(*) FILTER (WHERE r.next_start IS NOT NULL AND k.fetched_at >= r.next_start) AS n_late
FROM kinds k LEFT JOIN runs r ON r.crawl_id = k.crawl_id
GROUP BY k.crawl_id, k.page_kind
"""
