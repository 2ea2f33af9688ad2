"""Reports over the clean catalogue: prices, discounts, studios, tiers, labels.

Every report is one aggregation with map-side partial aggregation, so a tag,
publisher or label holding a large share of the rows is reduced inside each
task before the shuffle. Shares and medians are computed on the aggregated
rows, never on raw rows gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRICE = "final_price_number_discount"
ORIGINAL = "final_price_number_original"


def with_grand_total(groups: DataFrame, count_col: str, total_col: str = "_total") -> DataFrame:
    """Attach the sum of ``count_col`` over all groups as a column.

    The total is a one-row aggregate, broadcast to every task.
    """
    total = groups.agg(F.sum(count_col).alias(total_col)).withColumn("_one", F.lit(1))
    return (
        groups.withColumn("_one", F.lit(1))
        .join(F.broadcast(total), "_one")
        .drop("_one")
    )


def price_summary_by_tag(clean: DataFrame) -> DataFrame:
    """Row count and min / max / mean charged price per first tag."""
    price = F.col(PRICE)
    return clean.groupBy("game_tag").agg(
        F.count(F.lit(1)).cast("long").alias("n_games"),
        F.count(price).cast("long").alias("n_priced"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        F.avg(price).alias("avg_price"),
    )


def discount_share_by_tag(clean: DataFrame) -> DataFrame:
    """How many games per tag are discounted, and the mean discount in percent."""
    orig, final = F.col(ORIGINAL), F.col(PRICE)
    discounted = orig.isNotNull() & final.isNotNull() & (orig > final)
    pct = F.when(discounted, F.lit(100.0) * (F.lit(1.0) - final / orig))
    return clean.groupBy("game_tag").agg(
        F.count(F.lit(1)).cast("long").alias("n_games"),
        F.count_if(F.coalesce(discounted, F.lit(False))).cast("long").alias("n_discounted"),
        F.avg(pct).alias("avg_discount_pct"),
    )


def top_publishers(clean: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` publishers with most catalogue rows, ranked from 1.

    Ties are broken by publisher name; ``orderBy(...).limit(k)`` runs as a
    distributed top-k, so only ``k`` rows per task reach the final merge.
    """
    counts = (
        clean.filter(F.col("publisher").isNotNull())
        .groupBy("publisher")
        .agg(F.count(F.lit(1)).cast("long").alias("n_games"))
    )
    top = counts.orderBy(F.col("n_games").desc(), F.col("publisher").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n_games").desc(), F.col("publisher").asc()))
    return top.select(rank.cast("int").alias("rank"), "publisher", "n_games")


def studio_roles(clean: DataFrame) -> DataFrame:
    """Per studio: rows it develops, publishes, and both develops and publishes."""
    dev, pub = F.col("developer"), F.col("publisher")
    is_self = F.coalesce(dev == pub, F.lit(False)).cast("long")
    roles = F.array(
        F.struct(dev.alias("studio"), F.lit(1).alias("d"), F.lit(0).alias("p"), is_self.alias("s")),
        F.struct(pub.alias("studio"), F.lit(0).alias("d"), F.lit(1).alias("p"), F.lit(0).alias("s")),
    )
    exploded = clean.select(F.inline(roles)).filter(F.col("studio").isNotNull())
    return exploded.groupBy("studio").agg(
        F.sum("d").cast("long").alias("n_developed"),
        F.sum("p").cast("long").alias("n_published"),
        F.sum("s").cast("long").alias("n_self"),
    )


def releases_per_year(clean: DataFrame) -> DataFrame:
    """Rows and mean charged price per release year (NULL year is its own group)."""
    year = F.substring(F.col("release_date"), 7, 4).try_cast("int")
    return clean.groupBy(year.alias("release_year")).agg(
        F.count(F.lit(1)).cast("long").alias("n_games"),
        F.avg(PRICE).alias("avg_price"),
    )


def cpu_tier_share_by_tag(clean: DataFrame) -> DataFrame:
    """Rows per (tag, CPU tier) and their share of the tag's rows."""
    counts = clean.groupBy("game_tag", "cleaned_cpu").agg(
        F.count(F.lit(1)).cast("long").alias("n_games")
    )
    # At most four tiers per tag, so this window sees tiny partitions.
    tag_total = F.sum("n_games").over(Window.partitionBy("game_tag"))
    return counts.withColumn("share", F.col("n_games") / tag_total)


def review_bucket_counts(clean: DataFrame) -> DataFrame:
    """Rows per review label and their share of all clean rows."""
    counts = clean.groupBy("review_summary").agg(F.count(F.lit(1)).cast("long").alias("n_games"))
    return with_grand_total(counts, "n_games").select(
        "review_summary", "n_games", (F.col("n_games") / F.col("_total")).alias("share")
    )


def hardware_medians_by_tag(clean: DataFrame) -> DataFrame:
    """Row count and exact lower medians of minimum RAM and storage per tag.

    RAM and storage are stacked as (metric, value) rows and counted per
    (tag, metric, value) first; the running count then runs over distinct
    values only, so a tag holding most rows still needs one small window
    partition, not all of its rows in one task. One final aggregation per
    tag picks both medians; a NULL tag is a group of its own throughout.
    """
    stacked = clean.select(
        "game_tag",
        F.inline(
            F.array(
                F.struct(F.lit("ram").alias("metric"), F.col("minimum_ram_GB").alias("value")),
                F.struct(F.lit("rom").alias("metric"), F.col("minimum_rom_GB").alias("value")),
            )
        ),
    )
    counts = stacked.groupBy("game_tag", "metric", "value").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("game_tag", "metric")
    running = counts.withColumns(
        {
            "_cum": F.sum("_c").over(w.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)),
            "_n": F.sum("_c").over(w),
        }
    )
    at_median = running.filter(F.col("_cum") * 2 >= F.col("_n"))
    ram, rom = F.col("metric") == "ram", F.col("metric") == "rom"
    return at_median.groupBy("game_tag").agg(
        F.max(F.when(ram, F.col("_n"))).cast("long").alias("n_games"),
        F.min(F.when(ram, F.col("value"))).alias("median_ram_GB"),
        F.min(F.when(rom, F.col("value"))).alias("median_rom_GB"),
    )


def approx_distinct_studios_per_tag(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate of distinct studios (developers and publishers) per tag.

    HyperLogLog++ sketches merge across tasks, so memory per group is fixed
    whatever the group's size. ``rsd`` is the sketch's relative standard
    deviation.
    """
    exploded = clean.select(
        "game_tag", F.posexplode(F.array("developer", "publisher")).alias("_pos", "_studio")
    )
    return exploded.groupBy("game_tag").agg(
        F.count_if(F.col("_pos") == 0).cast("long").alias("n_games"),
        F.approx_count_distinct("_studio", rsd).cast("long").alias("est_studios"),
    )


def approx_price_quantiles_by_tag(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles of the charged price per tag from mergeable quantile sketches.

    The rank error is at most ``1 / accuracy`` of the group's size.
    """
    priced = clean.filter(F.col(PRICE).isNotNull())
    q = F.percentile_approx(PRICE, [0.25, 0.5, 0.75], accuracy)
    return priced.groupBy("game_tag").agg(
        F.count(F.lit(1)).cast("long").alias("n_priced"), q.alias("_q")
    ).select(
        "game_tag",
        "n_priced",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
    )


# Equivalent DuckDB SQL for each report, over the clean catalogue built from
# the game_docs view. Tests compare the Spark jobs with it.
def _over_clean(body: str) -> str:
    from shelfwright.plans.catalog import CLEAN_CATALOG_SQL

    return f"WITH clean AS ({CLEAN_CATALOG_SQL})\n{body}"


PRICE_SUMMARY_BY_TAG_SQL = _over_clean(
    """SELECT game_tag, count(*) AS n_games, count(final_price_number_discount) AS n_priced,
  min(final_price_number_discount) AS min_price, max(final_price_number_discount) AS max_price,
  avg(final_price_number_discount) AS avg_price
FROM clean GROUP BY game_tag"""
)

DISCOUNT_SHARE_BY_TAG_SQL = _over_clean(
    """SELECT game_tag, count(*) AS n_games,
  count(*) FILTER (WHERE d) AS n_discounted,
  avg(CASE WHEN d THEN 100.0 * (1 - final_price_number_discount / final_price_number_original) END)
    AS avg_discount_pct
FROM (SELECT *, coalesce(final_price_number_original > final_price_number_discount, false) AS d
      FROM clean) GROUP BY game_tag"""
)

TOP_PUBLISHERS_SQL = _over_clean(
    """SELECT CAST(row_number() OVER (ORDER BY n_games DESC, publisher) AS INTEGER) AS rank,
  publisher, n_games
FROM (SELECT publisher, count(*) AS n_games FROM clean WHERE publisher IS NOT NULL
      GROUP BY publisher)
ORDER BY n_games DESC, publisher LIMIT 20"""
)

STUDIO_ROLES_SQL = _over_clean(
    """SELECT studio, sum(d) AS n_developed, sum(p) AS n_published, sum(s) AS n_self FROM (
  SELECT developer AS studio, 1 AS d, 0 AS p,
         CASE WHEN developer = publisher THEN 1 ELSE 0 END AS s FROM clean
  UNION ALL SELECT publisher, 0, 1, 0 FROM clean) WHERE studio IS NOT NULL GROUP BY studio"""
)

RELEASES_PER_YEAR_SQL = _over_clean(
    """SELECT TRY_CAST(substr(release_date, 7, 4) AS INTEGER) AS release_year, count(*) AS n_games,
  avg(final_price_number_discount) AS avg_price FROM clean GROUP BY 1"""
)

CPU_TIER_SHARE_BY_TAG_SQL = _over_clean(
    """SELECT game_tag, cleaned_cpu, count(*) AS n_games,
  count(*) / sum(count(*)) OVER (PARTITION BY game_tag) AS share
FROM clean GROUP BY game_tag, cleaned_cpu"""
)

REVIEW_BUCKET_COUNTS_SQL = _over_clean(
    """SELECT review_summary, count(*) AS n_games, count(*) / sum(count(*)) OVER () AS share
FROM clean GROUP BY review_summary"""
)

HARDWARE_MEDIANS_BY_TAG_SQL = _over_clean(
    """SELECT game_tag, count(*) AS n_games,
  CAST(quantile_disc(minimum_ram_GB, 0.5) AS FLOAT) AS median_ram_GB,
  CAST(quantile_disc(minimum_rom_GB, 0.5) AS FLOAT) AS median_rom_GB
FROM clean GROUP BY game_tag"""
)
