"""What fields records carry, and which of them could identify a game.

Both reports keep a summary per crawl run, so a new run is added without reading the
records of older ones again.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.functions.feeds import parse_record
from shelfwright.plans.crawl import RECORD_COLUMNS
from shelfwright.plans.feeds import first_delivery

CANDIDATE_FIELDS = [name for name in RECORD_COLUMNS if name not in ("crawl_id", "page_no", "row_pos")]
#: Sketches of 2**14 registers: a standard error of 0.8 %.
SKETCH_BITS = 14


def whole_records(lines: DataFrame) -> DataFrame:
    """Feed lines that hold one JSON object, with all its fields as a VARIANT ``record``, known or not."""
    parsed = first_delivery(lines).select("file_name", "line_no", "crawl_id", parse_record(F.col("line")).alias("record"))
    return parsed.filter("record is not null")


def feed_field_drift(records: DataFrame) -> DataFrame:
    """Per crawl run, field and JSON type: how many records have it, and whether it's new.

    The windows hold one row per run, or per run that has a field with that type.
    """
    kind = F.schema_of_variant("value")
    json_type = (
        F.when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind == "VOID", "null")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind.startswith("OBJECT"), "object")
        .otherwise("number")
    )
    fields = records.lateralJoin(records.sparkSession.tvf.variant_explode(F.col("record").outer()))
    counts = fields.select("crawl_id", F.col("key").alias("field"), json_type.alias("json_type")).groupBy(
        "crawl_id", "field", "json_type"
    ).agg(F.count(F.lit(1)).alias("n_records"))
    runs = records.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("n_objects")).withColumn(
        "first_run", F.min("crawl_id").over(Window.partitionBy())
    )
    first_seen = F.min("crawl_id").over(Window.partitionBy("field", "json_type"))
    return counts.withColumn("first_seen", first_seen).join(runs, "crawl_id").select(
        "crawl_id", "field", "json_type", "n_records", "n_objects",
        ((F.col("first_seen") == F.col("crawl_id")) & (F.col("crawl_id") != F.col("first_run"))).alias("is_new"),
    )


def summarize_candidates(records: DataFrame) -> DataFrame:
    """Per crawl run and candidate: rows with and without a NULL, and a sketch of the distinct values.

    A candidate is one field or two together. Sketches of several runs can be merged, and
    their size doesn't depend on the number of records.
    """
    groups = [(name,) for name in CANDIDATE_FIELDS] + list(combinations(CANDIDATE_FIELDS, 2))
    values = F.array(
        *[
            F.struct(
                F.lit("+".join(group)).alias("candidate"),
                F.when(~F.greatest(*[F.col(n).isNull() for n in group], F.lit(False)), F.xxhash64(*group)).alias("value"),
            )
            for group in groups
        ]
    )
    return records.select("crawl_id", F.inline(values)).groupBy("crawl_id", "candidate").agg(
        F.count("value").alias("n_rows"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.hll_sketch_agg("value", SKETCH_BITS).alias("sketch"),
    )


def key_candidates(summaries: DataFrame) -> DataFrame:
    """Estimated distinct values of each candidate, in each run and in all runs up to it.

    The window merges one candidate's sketches, one per run.
    """
    so_far = Window.partitionBy("candidate").orderBy("crawl_id").rowsBetween(Window.unboundedPreceding, 0)
    return summaries.select(
        "crawl_id", "candidate", "n_rows", "n_null",
        F.hll_sketch_estimate("sketch").alias("est_run"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).alias("est_total"),
    )
