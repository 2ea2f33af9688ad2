"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the unit sphere again and again along random directions. A
vector close to a split goes to both sides (spill overlap), so near neighbours
rarely part, and what one tree misses another finds. Thresholds are medians of a
bounded sample; every vector is then routed down every tree and compared, in
double precision, with the vectors that share a leaf.

The number of trees follows from the data: they are drawn until a stated share of
test pairs meets. Dense groups, which splits would cut at every level, are found in
the sample and compared whole.

Equal vectors are compared once. A leaf too large for one task is cut into parts
and every pair of parts is compared in a task of its own, so a crowded leaf costs
time but is never capped. A linked pair that meets in several leaves counts only
in the first, which both ends can tell from the leaves they carry; pairs are
summed where they are found and only a spanning forest leaves the task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log2, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.groups import bounded_choice, group_starts, whole_groups
from shelfwright.llm.vectors import all_finite, matrix
from shelfwright.operators.components import component_stars
from shelfwright.session import materialize

THRESHOLD = 0.9
#: Share of pairs at the threshold that must meet in some leaf.
RECALL = 0.999
LEAF_ROWS = 512
SAMPLE_ROWS = 16384
PART_ROWS = 2048
FITTED_LEVELS = 12
#: Trees of one depth; if they do not reach the recall, shallower ones are drawn.
MOST_TREES = 64
TEST_PAIRS = 2048
#: Sampled vectors that a dense group must hold.
GROUP_SAMPLE = 32


@dataclass
class Tree:
    """A direction per level and, per node in heap order, the split threshold.

    Below the fitted levels, where the sample thins out, all nodes of a level
    share the threshold of the whole sample, so the size does not grow with the data.
    """

    directions: np.ndarray
    thresholds: np.ndarray
    level_thresholds: np.ndarray
    overlap: float

    def route(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, node) of every lowest node that each unit vector falls into."""
        row, node = np.arange(len(unit)), np.ones(len(unit), np.int64)
        for level, direction in enumerate(self.directions):
            split = self.thresholds[node] if level < FITTED_LEVELS else self.level_thresholds[level]
            side = (unit @ direction)[row] - split
            low, high = side <= self.overlap, side > -self.overlap
            row, node = np.concatenate((row[low], row[high])), np.concatenate((2 * node[low], 2 * node[high] + 1))
        return row, node

    def joins(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each row of ``a`` shares a lowest node with the same row of ``b``."""
        (row, node), (other, other_node) = self.route(a), self.route(b)
        depth = len(self.directions) + 1
        met = np.zeros(len(a), bool)
        met[row[np.isin((row << depth) + node, (other << depth) + other_node)]] = True
        return met


@dataclass
class Forest:
    """Dense groups, each a leaf of its own, and trees for the vectors outside their cores.

    The core of a group are the vectors linked with its centre. Whatever a core
    vector links with lies within twice that angle of the centre, which is the
    group's leaf, so all links of the core are found there.
    """

    centres: np.ndarray
    trees: list[Tree]
    threshold: float

    def leaves(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) of every leaf that each unit vector falls into, by row and leaf."""
        near = unit @ self.centres.T
        row, group = np.nonzero(near >= _reach(self.threshold))
        rows, leaves = [row], [group - len(self.centres)]
        outside = np.flatnonzero(~_core(near, self.threshold).any(axis=1))
        for k, tree in enumerate(self.trees):
            row, node = tree.route(unit[outside])
            rows.append(outside[row])
            leaves.append(node + (k << 48))
        row, leaf = np.concatenate(rows), np.concatenate(leaves)
        order = np.lexsort((leaf, row))
        return row[order], leaf[order]


def _core(near: np.ndarray, threshold: float) -> np.ndarray:
    return near >= threshold + 1e-9


def _reach(threshold: float) -> float:
    """Cosine of twice the angle whose cosine is ``threshold``."""
    return 2 * threshold**2 - 1 - 1e-9


def fit_forest(sample: np.ndarray, rows: int, threshold: float, leaf_rows: int, recall: float, seed: int = 7) -> Forest:
    """Groups and trees for ``rows`` unit vectors, of which ``sample`` is a choice.

    Trees are drawn until the share ``recall`` of test pairs meets in some leaf.
    The pairs are as far apart as links can be, so closer ones are found more often.
    """
    width = sample.shape[1]
    if rows <= leaf_rows:
        return Forest(np.zeros((0, width)), [_fit_tree(sample, 0, 0, None)], threshold)
    rng = np.random.default_rng(seed)
    centres = _dense_groups(sample, threshold, max(GROUP_SAMPLE, leaf_rows * len(sample) / rows))
    outside = sample[~_core(sample @ centres.T, threshold).any(axis=1)]
    # Overlap makes each side hold more than half, so a few more levels are needed than log2 says.
    levels = ceil(1.25 * log2(max(1, rows * len(outside) / len(sample) / leaf_rows)))
    # A quarter of the usual distance, along a random direction, between vectors at the threshold.
    overlap = 0.27 * sqrt(max(0, 2 - 2 * threshold) / width)
    kinds = _test_pairs(outside, threshold, rng) if levels else []
    for depth in range(levels, 0, -1):
        trees, apart = [], [np.ones(len(a), bool) for a, _ in kinds]
        while len(trees) < MOST_TREES:
            trees.append(_fit_tree(outside, depth, overlap, rng))
            apart = [left & ~trees[-1].joins(a, b) for left, (a, b) in zip(apart, kinds)]
            if all(left.sum() <= (1 - recall) * len(left) for left in apart):
                return Forest(centres, trees, threshold)
    return Forest(centres, [_fit_tree(outside, 0, 0, rng)], threshold)


def _dense_groups(sample: np.ndarray, threshold: float, least: float) -> np.ndarray:
    """Centres of groups that hold ``least`` sampled vectors or more, largest first.

    Splits would cut such a group again and again. A group is left to the trees if
    its leaf would hold mostly other vectors.
    """
    rest, centres = sample.astype(np.float32), []
    links = _count_links(rest, rest, threshold)
    while threshold >= 0 and len(rest) and links.max() >= least:
        linked = rest @ rest[np.argmax(links)] >= threshold
        linked[np.argmax(links)] = True
        centre = rest[linked].mean(axis=0, dtype=np.float64)
        centre /= np.linalg.norm(centre)
        core = rest @ centre >= threshold
        if (sample @ centre >= _reach(threshold)).sum() <= 4 * core.sum():
            centres.append(centre)
        core |= linked
        links = links[~core] - _count_links(rest[~core], rest[core], threshold)
        rest = rest[~core]
    return np.array(centres).reshape(-1, sample.shape[1])


def _count_links(rows: np.ndarray, others: np.ndarray, threshold: float) -> np.ndarray:
    """With how many of ``others`` each row is linked."""
    counts = [(rows[i : i + 512] @ others.T >= threshold).sum(axis=1) for i in range(0, len(rows), 512)]
    return np.concatenate([np.zeros(0, np.int64), *counts])


def _test_pairs(sample: np.ndarray, threshold: float, rng: np.random.Generator) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sampled vectors with a made-up partner exactly at the threshold, and with the farthest one they link with."""
    a = sample[rng.permutation(len(sample))[:TEST_PAIRS]]
    turn = rng.normal(size=a.shape)
    turn -= (turn * a).sum(axis=1, keepdims=True) * a
    turn /= np.maximum(np.linalg.norm(turn, axis=1, keepdims=True), 1e-12)
    made = _unit(threshold * a + sqrt(max(0, 1 - threshold**2)) * turn)
    near = a.astype(np.float32) @ sample.astype(np.float32).T
    near[near < threshold] = 2
    farthest = near.argmin(axis=1)
    found = near[np.arange(len(a)), farthest] < 1 - 1e-5
    return [(a, made), (a[found], sample[farthest[found]])]


def _fit_tree(sample: np.ndarray, levels: int, overlap: float, rng: np.random.Generator | None) -> Tree:
    """Draw random directions and take each node's threshold from the sampled unit vectors that reach it."""
    if not levels:
        return Tree(np.zeros((0, sample.shape[1])), np.zeros(1), np.zeros(0), overlap)
    directions = _unit(rng.normal(size=(levels, sample.shape[1])))
    projected = directions @ sample.T
    level_thresholds = np.median(projected, axis=1)
    thresholds = np.zeros(1 << min(levels, FITTED_LEVELS))
    node = np.ones(len(sample), np.int64)
    for level in range(min(levels, FITTED_LEVELS)):
        thresholds[1 << level : 2 << level] = level_thresholds[level]
        # The middle row of every node, with rows in order of node and projection.
        order = np.lexsort((projected[level], node))
        first = np.flatnonzero(group_starts(node[order]))
        size = np.diff(np.append(first, len(node)))
        low, high = (projected[level][order[first + k]] for k in ((size - 1) // 2, size // 2))
        thresholds[node[order[first]]] = (low + high) / 2
        node = 2 * node + (projected[level] > thresholds[node])
    return Tree(directions, thresholds, level_thresholds, overlap)


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    leaf_rows: int = LEAF_ROWS,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    Two vectors are linked if their cosine is at least ``threshold``. ``n_links``
    counts the other rows linked directly, ``component_id`` is the smallest
    ``vec_id`` reachable by links, and ``kept`` marks the row that bears it.
    Vectors that are null, zero or hold null or non-finite components, and rows
    without an id, link with nothing. Only vectors of equal length are compared.
    A repeated row counts as another row. Of the pairs just at the threshold, about
    the share ``recall`` is found, whatever the number of rows; of closer ones, more.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    usable = F.col("vec_id").isNotNull() & all_finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    distinct = materialize(
        rows.filter(usable).groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    )
    widths = [r[0] for r in distinct.select(F.size("embedding")).distinct().collect()]
    found = [
        _compare_width(distinct.filter(F.size("embedding") == width), width, threshold, recall, leaf_rows, part_rows)
        for width in widths
    ]
    links = distinct.select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("root"))
    for part in found:
        links = links.unionByName(part)
    links = materialize(links)
    counted = links.groupBy("id").agg(F.sum("links").alias("links"))
    stars = component_stars(links.select(F.col("id").alias("src"), F.col("root").alias("dst")))
    classes = (
        distinct.join(counted, "id")
        .join(stars, "id", "left")
        .select("embedding", F.col("links") + F.col("copies") - 1, F.coalesce("component", "id"))
        .toDF("embedding", "n_links", "component_id")
    )
    matched = rows.filter(usable).join(classes, "embedding").select("vec_id", "n_links", "component_id")
    alone = rows.filter(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return matched.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _compare_width(
    distinct: DataFrame, width: int, threshold: float, recall: float, leaf_rows: int, part_rows: int
) -> DataFrame:
    """(id, links, root) found in every leaf, for vectors of one length."""
    n = distinct.count()
    sample = np.array([r[0] for r in bounded_choice(distinct, ["id"], SAMPLE_ROWS).select("embedding").collect()], float)
    forest = fit_forest(_unit(sample.reshape(-1, width)), n, threshold, leaf_rows, recall)
    vector = distinct.schema["embedding"].dataType.simpleString()
    members = distinct.mapInArrow(
        lambda it: _route(it, forest, width), f"leaf long, id long, copies long, leaves array<long>, embedding {vector}"
    )
    # Only crowded leaves are listed, so joining them in rarely moves the vectors.
    rows_in = distinct.mapInArrow(lambda it: _leaf_codes(it, forest, width), "leaf long").groupBy("leaf").count()
    crowded = materialize(
        rows_in.filter(F.col("count") > part_rows).select("leaf", F.ceil(F.col("count") / part_rows).cast("int").alias("parts"))
    )
    parts = F.coalesce("parts", F.lit(1))
    pairs = (
        members.join(crowded, "leaf", "left")
        .withColumn("part", F.pmod(F.xxhash64("id", "leaf"), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumn("a", F.least("part", "other"))
        .withColumn("b", F.greatest("part", "other"))
        .drop("parts", "other")
    )
    return (
        pairs.repartition("leaf", "a", "b")
        .sortWithinPartitions("leaf", "a", "b")
        .mapInArrow(lambda it: _compare_leaves(it, width, threshold), "id long, links long, root long")
    )


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=0) if len(rows) else rows
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _route(batches: Iterator[pa.RecordBatch], forest: Forest, width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row, leaf = forest.leaves(_unit(matrix(batch.column("embedding"), width)))
        first = np.searchsorted(row, np.arange(batch.num_rows + 1))
        leaves = pa.ListArray.from_arrays(first.astype(np.int32), leaf)
        for start in range(0, len(row), 8192):
            took = pa.array(row[start : start + 8192])
            yield pa.record_batch(
                [leaf[start : start + 8192], batch.column("id").take(took), batch.column("copies").take(took),
                 leaves.take(took), batch.column("embedding").take(took)],
                names=["leaf", "id", "copies", "leaves", "embedding"],
            )


def _leaf_codes(batches: Iterator[pa.RecordBatch], forest: Forest, width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch([forest.leaves(_unit(matrix(batch.column("embedding"), width)))[1]], names=["leaf"])


def _compare_leaves(batches: Iterator[pa.RecordBatch], width: int, threshold: float) -> Iterator[pa.RecordBatch]:
    keys = ["leaf", "a", "b"]
    for table in whole_groups(batches, keys):
        starts = np.flatnonzero(group_starts(*(table.column(k).to_numpy() for k in keys))).tolist()
        for start, stop in zip(starts, [*starts[1:], table.num_rows]):
            if stop - start > 1:
                yield _compare_leaf(table.slice(start, stop - start), width, threshold)


def _compare_leaf(group: pa.Table, width: int, threshold: float) -> pa.RecordBatch:
    """Links among the vectors of one leaf, or between two parts of it."""
    unit, part = _unit(matrix(group.column("embedding"), width)), group.column("part").to_numpy()
    ids, copies = group.column("id").to_numpy(), group.column("copies").to_numpy()
    near = unit @ unit.T >= threshold
    np.fill_diagonal(near, False)
    if group.column("a")[0] != group.column("b")[0]:
        near &= part[:, None] != part[None, :]
    linked = np.flatnonzero(near.any(axis=1))
    near, ids, copies = near[np.ix_(linked, linked)], ids[linked], copies[linked]
    root = _smallest_met(near)
    leaf, leaves = group.column("leaf")[0].as_py(), group.column("leaves").take(pa.array(linked)).to_pylist()
    links = np.zeros(len(ids), np.int64)
    order = np.argsort(root, kind="stable")
    for members in np.split(order, np.flatnonzero(np.diff(root[order])) + 1):
        met = _met_before([leaves[m] for m in members.tolist()], leaf)
        links[members] = (near[np.ix_(members, members)] & ~met) @ copies[members]
    return pa.record_batch([ids, links, ids[root]], names=["id", "links", "root"])


def _smallest_met(near: np.ndarray) -> np.ndarray:
    """For each row, the first row that links connect it to; reads every row of ``near`` once."""
    root = np.full(len(near), -1)
    for first in range(len(near)):
        reached = np.array([first]) if root[first] < 0 else np.zeros(0, np.int64)
        while len(reached):
            root[reached] = first
            reached = np.flatnonzero(near[reached].any(axis=0) & (root < 0))
    return root


def _met_before(leaves: list[list[int]], leaf: int) -> np.ndarray:
    """For each pair of rows, whether they already share a leaf that comes before this one."""
    earlier = [[code for code in codes if code < leaf] for codes in leaves]
    column = {code: k for k, code in enumerate(set().union(*earlier))}
    member = np.zeros((len(leaves), len(column)), np.float32)
    for row, codes in zip(member, earlier):
        row[[column[code] for code in codes]] = 1
    return member @ member.T > 0
