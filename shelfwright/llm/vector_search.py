"""Exact top-k search by inner product, as tiled matrix products.

Queries are cut into groups of bounded size and candidates into shards. Every
pair of a query group and a shard is one cell of a grid, and one task multiplies
the group with the shard tile by tile. Each tile gives up only its best ``k``
candidates per query, which are merged into the cell's running top lists. The
lists of all shards are then merged in a tree, 16 at a time, so no task ever
gathers more than 16 short lists per query.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.groups import group_starts
from shelfwright.llm.vectors import all_finite, matrix

GROUP_QUERIES = 8192
SHARD_ROWS = 65536
TILE_CELLS = 1 << 22
FAN_IN = 16
_LOWEST = np.iinfo(np.int64).min


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    group_queries: int = GROUP_QUERIES,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best candidates of every query.

    Both inputs have ``vec_id`` (long) and ``vector`` (array of whole numbers as
    doubles). A candidate with the query's own id is left out, ties go to the
    smaller ``vec_id``, and queries with fewer candidates return all of them.
    Vectors that are null or hold null or non-finite components, and rows without
    an id, take no part; only vectors of equal length are compared. Repeated candidates
    count once each; a query that occurs more than once is asked once, with its smallest
    vector if they differ. Scores beyond 64 bits are cut to the largest or smallest long.
    """
    queries, candidates = (
        side.select("vec_id", F.col("vector").cast("array<double>").alias("vector")).filter(
            F.col("vec_id").isNotNull() & all_finite(F.col("vector"))
        )
        for side in (queries, candidates)
    )
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    groups = ceil(queries.count() / group_queries) or 1
    shards = max(ceil(candidates.count() / shard_rows), queries.sparkSession.sparkContext.defaultParallelism)

    def place(parts: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")

    def every(parts: int):
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    asked = queries.select(place(groups).alias("group"), every(shards).alias("shard"), F.lit(0).alias("side"), "*")
    offered = candidates.select(every(groups).alias("group"), place(shards).alias("shard"), F.lit(1).alias("side"), "*")
    cells = asked.unionByName(offered).withColumn("width", F.size("vector"))
    lists = (
        cells.repartition("group", "shard", "width")
        .sortWithinPartitions("group", "shard", "width", "side", "vec_id")
        .mapInArrow(lambda it: _search_cells(it, k), "query_id long, shard int, vec_id long, score long")
    )
    order = F.struct((-F.col("score")).alias("low"), "vec_id", "score")
    while shards > 1:
        shards = ceil(shards / FAN_IN)
        merged = lists.groupBy("query_id", F.floor(F.col("shard") / FAN_IN).cast("int").alias("shard")).agg(
            F.slice(F.sort_array(F.collect_list(order)), 1, k).alias("best")
        )
        lists = merged.select("query_id", "shard", F.inline("best")).drop("low")
    best = lists.groupBy("query_id").agg(F.sort_array(F.collect_list(order)).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", "hit.score"
    )


def _search_cells(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Hold one cell's queries and stream its candidates past them."""
    cell, ids, rows, lists = None, None, None, None
    for batch in batches:
        columns = [batch.column(n).to_numpy(zero_copy_only=False) for n in ("group", "shard", "width", "side")]
        starts = np.flatnonzero(group_starts(*columns)).tolist()
        for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
            part, here = batch.slice(start, stop - start), tuple(int(c[start]) for c in columns)
            if here[:3] != cell:
                if lists is not None:
                    yield from _told(ids, cell[1], *lists)
                cell, ids, rows, lists = here[:3], np.zeros(0, np.int64), np.zeros((0, here[2])), None
            part_ids = part.column("vec_id").to_numpy()
            part_rows = matrix(part.column("vector"), here[2])
            if here[3] == 0:
                ids, rows = np.concatenate((ids, part_ids)), np.concatenate((rows, part_rows))
            elif len(ids):
                lists = lists or (np.full((len(ids), k), _LOWEST), np.zeros((len(ids), k), np.int64))
                step = max(1, TILE_CELLS // len(part_ids))
                for q in range(0, len(ids), step):
                    tile = _best_of_tile(ids[q : q + step], rows[q : q + step], part_ids, part_rows, k)
                    for held, new in zip(lists, _merge([x[q : q + step] for x in lists], tile, k)):
                        held[q : q + step] = new
    if lists is not None:
        yield from _told(ids, cell[1], *lists)


def _best_of_tile(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the best ``k`` candidates per query; candidates come sorted by id."""
    n = len(ids)
    bound = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * max(1, rows.shape[1])
    own = query_ids[:, None] == ids[None, :]
    if bound * n < 2**52:
        # Whole numbers this small are exact in doubles. Score and place form one number without ties.
        place = (queries @ rows.T).astype(np.int64) * n + (n - 1 - np.arange(n))
        place[own] = _LOWEST
        top = np.argpartition(place, n - k, axis=1)[:, n - k :] if k < n else np.broadcast_to(np.arange(n), own.shape)
        chosen = np.take_along_axis(place, top, 1)
        return np.where(chosen == _LOWEST, _LOWEST, chosen // n), ids[top]
    whole = [np.array([[int(x) for x in row] for row in side], object).reshape(side.shape) for side in (queries, rows)]
    scores = np.clip(whole[0] @ whole[1].T, _LOWEST + 1, np.iinfo(np.int64).max).astype(np.int64)
    scores[own] = _LOWEST
    top = np.argsort(~scores, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(scores, top, 1), ids[top]


def _merge(
    held: list[np.ndarray], new: tuple[np.ndarray, np.ndarray], k: int
) -> tuple[np.ndarray, np.ndarray]:
    scores, ids = (np.concatenate(pair, axis=1) for pair in zip(held, new))
    order = np.lexsort((ids, ~scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _told(queries: np.ndarray, shard: int, scores: np.ndarray, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
    row, place = np.nonzero(scores != _LOWEST)
    yield pa.record_batch(
        [queries[row], np.full(len(row), shard, np.int32), ids[row, place], scores[row, place]],
        names=["query_id", "shard", "vec_id", "score"],
    )
