"""Deterministic row numbers without a single-partition window.

``row_number() over (order by k)`` with no partitioning pulls every row into
one task. Instead rows are range-partitioned and sorted on the order key,
each row gets its index inside its partition, and a tiny table of
per-partition counts (one row per partition, so its size is bounded by the
partition count, not the data) turns that into a global position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.session import materialize

# monotonically_increasing_id() puts the partition index in the upper 31 bits
# and the row index inside the partition in the lower 33 bits.
_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def with_sequence(
    df: DataFrame, order_by: list[str], seq_col: str = "seq", partitions: int | None = None
) -> DataFrame:
    """Add ``seq_col``: 0-based position of each row in ``order_by`` order.

    ``order_by`` must identify rows uniquely (add a tie-breaker if needed), so
    the numbering is the same whatever the input partitioning. The numbered
    rows are written once to the checkpoint folder, so the counts and the
    final rows come from the same copy.
    """
    ranged = (
        df.repartitionByRange(partitions, *order_by)
        if partitions
        else df.repartitionByRange(*order_by)
    )
    tagged = materialize(
        ranged.sortWithinPartitions(*order_by).withColumn(
            "_mono", F.monotonically_increasing_id()
        )
    )
    part = F.shiftright(F.col("_mono"), _ROW_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    numbered = tagged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return numbered.withColumn(
        seq_col, (F.col("_offset") + F.col("_mono").bitwiseAND(F.lit(_ROW_MASK))).cast("long")
    ).drop("_part", "_offset", "_mono")
