"""The trie of conversation prefixes, built in range shards.

Conversations that begin with the same turns share the nodes of a trie. Equal
conversations are first counted together. The rest is sorted by turns and cut into
shards of bounded size. Each shard numbers its distinct turns and builds ternary search
trees over these numbers, inserting the median conversation first so that the trees are
balanced. One walk from the last node to the first adds up members, leaves and savings.

Only nodes on the path of a shard's first or last conversation can occur in another
shard too. They are merged at the end, after taking off what neighbouring shards have
both counted.

Long conversations are cut into segments, each with a trie of its own below the node
where the segment before it ends, so no row or task ever holds a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.llm.groups import group_starts
from shelfwright.operators.sequence import with_sequence
from shelfwright.session import materialize

#: Turns of a conversation kept in one row, and turns in one shard (one row at least).
SEGMENT_TURNS, SHARD_TURNS = 128, 100_000

_KEY = ["depth", "key_a", "key_b"]
_ADDED = ["n_convs", "n_ends", "n_children", "n_leaves", "saved"]
_NODE = (
    "depth long, key_a long, key_b long, parent_a long, parent_b long, parent_conv long, conv_id long, n_convs long, "
    "n_ends long, n_children long, n_leaves long, saved long, shared boolean, is_root boolean"
)
_PATH = "path array<struct<a: long, b: long, size: long>>"
_SHARD = f"{_NODE}, shard long, {_PATH}"
_PATH_TYPE = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64()), ("size", pa.int64())]))


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    segment_turns: int = SEGMENT_TURNS,
    shard_turns: int = SHARD_TURNS,
) -> DataFrame:
    """One row per distinct sequence of first turns of any conversation, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may name
    (by ``conv_id``) some that have no turns. Turns are ordered by ``turn``, null first, and
    turns with equal numbers in a fixed order that depends only on their content. Null roles
    and texts count as empty, rows without ``conv_id`` are left out, repeated rows are
    separate turns, and other columns are ignored. Without any conversation there are no rows.

    Returns, per node: ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id`` (null
    for the root), ``n_convs``, ``n_children``, ``n_leaves`` below or at the node,
    ``saved_tokens`` (bytes of text that needn't be stored or read again, summed over the
    node and all below it) and ``ends_sha256``, a digest of the members that end here, in
    order, joined by commas. Nodes are told apart by 128-bit hashes of their turns.
    """
    segments = materialize(_segments(turns, conversations, segment_turns))
    pieces = segments.groupBy("segment", "entry_a", "entry_b", "exit_a", "exit_b", F.size("turns").alias("length")).agg(
        F.count(F.lit(1)).alias("n_convs"),
        F.count_if("ends").alias("n_ends"),
        F.min("conv_id").alias("conv_id"),
        F.any_value("turns").alias("turns"),
    )
    below = ["n_children", "n_leaves", "saved"]
    if segments.filter("segment > 0").isEmpty():
        pieces = pieces.withColumns({name: F.lit(0).cast("long") for name in below})
    else:
        pieces = materialize(pieces)
        local = pieces.withColumns({name: F.lit(0).cast("long") for name in below})
        more = _below_segments(segments, local, segment_turns, shard_turns)
        pieces = pieces.join(more, ["segment", "exit_a", "exit_b"], "left").fillna(0, below)
    nodes, shared = _nodes(pieces, segment_turns, shard_turns)
    nodes = materialize(nodes.filter(~F.col("is_root") | (F.col("depth") == 0)))

    # A parent that may lie in several shards is known only now.
    parents = shared.filter(~F.col("is_root") | (F.col("depth") == 0)).select(
        (F.col("depth") + 1).alias("depth"),
        F.col("key_a").alias("parent_a"),
        F.col("key_b").alias("parent_b"),
        F.col("conv_id").alias("parent_conv"),
    )
    is_open = F.col("parent_conv").isNull() & (F.col("depth") > 0)
    found = nodes.filter(is_open).drop("parent_conv").join(parents, ["depth", "parent_a", "parent_b"])
    nodes = nodes.filter(~is_open).unionByName(found)
    return nodes.join(_digest_ends(segments, segment_turns), _KEY, "left").select(
        "conv_id",
        "depth",
        F.col("parent_conv").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )


def number_turns(turns: DataFrame, order_by: list[str]) -> DataFrame:
    """Add ``position``, from 1, to the turns of each ``conv_id`` in the order of ``order_by``.

    All turns are numbered in one range sort, which splits long conversations too.
    """
    numbered = with_sequence(turns, ["conv_id", *order_by])
    first = numbered.groupBy("conv_id").agg(F.min("seq").alias("first"))
    return numbered.join(first, "conv_id").withColumn("position", F.col("seq") - F.col("first") + 1).drop("seq", "first")


def _segments(turns: DataFrame, conversations: DataFrame | None, segment_turns: int) -> DataFrame:
    """Conversations cut into rows of at most ``segment_turns`` turns.

    A prefix is known by the exclusive or of hashes that depend on each turn and its place.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    hashed = turns.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.xxhash64(role, text).alias("hash_a"),
        F.xxhash64(F.lit(1), role, text).alias("hash_b"),
        F.octet_length(text).cast("long").alias("size"),
    )
    placed = number_turns(hashed, ["turn", "hash_a", "hash_b"]).select(
        "conv_id",
        F.floor((F.col("position") - 1) / segment_turns).alias("segment"),
        "position",
        F.xxhash64("position", "hash_a", "hash_b").alias("a"),
        F.xxhash64(F.lit(1), "position", "hash_a", "hash_b").alias("b"),
        "size",
    )
    cut = placed.groupBy("conv_id", "segment").agg(
        F.sort_array(F.collect_list(F.struct("position", "a", "b", "size"))).alias("turns"),
        F.bit_xor("a").alias("a"),
        F.bit_xor("b").alias("b"),
    ).withColumn("turns", F.transform("turns", lambda t: F.struct(t["a"].alias("a"), t["b"].alias("b"), t["size"].alias("size"))))
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).filter("conv_id is not null").distinct()
        silent = named.join(placed.select("conv_id").distinct(), "conv_id", "left_anti")
        empty = F.array().cast(cut.schema["turns"].dataType)
        zero = F.lit(0).cast("long")
        cut = cut.unionByName(silent.select("conv_id", zero.alias("segment"), empty.alias("turns"), zero.alias("a"), zero.alias("b")))
    order = Window.partitionBy("conv_id").orderBy("segment")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    entry = {f"entry_{x}": F.coalesce(F.bit_xor(x).over(before), F.lit(0)).cast("long") for x in "ab"}
    cut = cut.withColumns({**entry, "ends": F.lead("segment").over(order).isNull()})
    return cut.withColumns({f"exit_{x}": F.col(f"entry_{x}").bitwiseXOR(F.col(x)) for x in "ab"}).drop("a", "b")


def _below_segments(segments: DataFrame, pieces: DataFrame, segment_turns: int, shard_turns: int) -> DataFrame:
    """What hangs below the node where a segment ends: children, and leaves and savings of all later segments.

    Each later segment's trie is counted for one of its conversations, its smallest. That
    conversation passes through all nodes above, so summing over conversations counts every
    trie once per node.
    """
    _, shared = _nodes(pieces.filter("segment > 0"), segment_turns, shard_turns)
    tries = materialize(
        shared.filter("is_root").select(
            F.floor(F.col("depth") / segment_turns).alias("segment"),
            F.col("key_a").alias("entry_a"), F.col("key_b").alias("entry_b"), "conv_id", "n_children", "n_leaves", "saved",
        )
    )
    later = Window.partitionBy("conv_id").orderBy(F.desc("segment")).rowsBetween(Window.unboundedPreceding, -1)
    own = segments.select("conv_id", "segment", "exit_a", "exit_b", "ends").join(
        tries.select("conv_id", "segment", "n_leaves", "saved"), ["conv_id", "segment"], "left"
    )
    passed = own.withColumns({name: F.sum(name).over(later) for name in ("n_leaves", "saved")}).filter(~F.col("ends"))
    sums = passed.groupBy("segment", "exit_a", "exit_b").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))
    next_turns = tries.select(
        (F.col("segment") - 1).alias("segment"), F.col("entry_a").alias("exit_a"), F.col("entry_b").alias("exit_b"), "n_children"
    )
    return sums.join(next_turns, ["segment", "exit_a", "exit_b"])


def _nodes(pieces: DataFrame, segment_turns: int, shard_turns: int) -> tuple[DataFrame, DataFrame]:
    """All nodes of the pieces' tries, and those among them that several shards may hold."""
    order = ["segment", "entry_a", "entry_b", "turns"]
    built = materialize(
        pieces.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
            lambda batches: _build_shards(batches, segment_turns, shard_turns), _SHARD
        )
    )
    ends = built.filter("path is not null")
    # Two rows per shard, in the order of the shards: a shard's last path stands before the next one's first.
    order = Window.orderBy("shard")
    before = {f"before_{name}": F.lag(name).over(order) for name in ("depth", "key_a", "key_b", "path")}
    touching = ends.withColumns(before).filter(
        "shard % 2 = 0 and before_depth = depth and before_key_a = key_a and before_key_b = key_b"
    )
    twice = touching.select("depth", "key_a", "key_b", "path", "before_path").mapInArrow(_counted_twice, _NODE)
    nodes = built.filter("path is null").drop("shard", "path")
    shared = materialize(
        nodes.filter("shared").unionByName(twice).groupBy(*_KEY, "is_root").agg(
            *[F.max(name).alias(name) for name in ("parent_a", "parent_b", "parent_conv")],
            F.min("conv_id").alias("conv_id"),
            *[F.sum(name).alias(name) for name in _ADDED],
        )
    )
    return nodes.filter("not shared").drop("shared").unionByName(shared), shared


def _build_shards(
    batches: Iterator[pa.RecordBatch], segment_turns: int, shard_turns: int
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId() << 32
    for batch in batches:
        ends = np.cumsum(pc.list_value_length(batch.column("turns")).to_numpy(zero_copy_only=False))
        start = done = 0
        while start < batch.num_rows:
            stop = max(int(np.searchsorted(ends, done + shard_turns, side="right")), start + 1)
            yield _Shard(batch.slice(start, stop - start), segment_turns).nodes(shard)
            start, done, shard = stop, int(ends[stop - 1]), shard + 2


class _Shard:
    """Ternary search trees over the pieces of one shard, one tree per segment that they continue.

    ``first`` leads to a node's next turns, which form a search tree by ``low`` and ``high``.
    """

    def __init__(self, batch: pa.RecordBatch, segment_turns: int):
        turns = batch.column("turns")
        self.a, self.b, self.size = (x.to_numpy(zero_copy_only=False).tolist() for x in turns.flatten().flatten())
        self.stops = np.cumsum(pc.list_value_length(turns).to_numpy(zero_copy_only=False)).tolist()
        self.codes = _numbered(np.array(self.a, np.int64), np.array(self.b, np.int64)).tolist()
        self.pieces = {name: batch.column(name).to_pylist() for name in ("conv_id", *_ADDED)}
        self.code, self.first, self.low, self.high, self.parent, self.turn = [], [], [], [], [], []
        self.depth, self.key_a, self.key_b = [], [], []
        self.end_of = [0] * batch.num_rows

        columns = [batch.column(name).to_numpy() for name in ("segment", "entry_a", "entry_b")]
        starts = np.flatnonzero(group_starts(*columns)).tolist()
        for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
            segment, key_a, key_b = (int(column[start]) for column in columns)
            root = self._add(-1, -1, -1, segment * segment_turns, key_a, key_b)
            spans = [(start, stop)]
            while spans:
                low, high = spans.pop()
                if low < high:
                    median = (low + high) // 2
                    self.end_of[median] = self._insert(root, median)
                    spans += [(low, median), (median + 1, high)]

    def _add(self, code: int, parent: int, turn: int, depth: int, key_a: int, key_b: int) -> int:
        for column, value in (
            (self.code, code), (self.first, -1), (self.low, -1), (self.high, -1), (self.parent, parent),
            (self.turn, turn), (self.depth, depth), (self.key_a, key_a), (self.key_b, key_b),
        ):
            column.append(value)
        return len(self.code) - 1

    def _insert(self, node: int, piece: int) -> int:
        """Follow the piece's turns from ``node``, adding what is missing; returns the last node."""
        codes, code = self.codes, self.code
        for turn in range(self.stops[piece - 1] if piece else 0, self.stops[piece]):
            wanted, side, at = codes[turn], self.first, node
            while side[at] >= 0:
                at = side[at]
                if code[at] == wanted:
                    break
                side = self.low if wanted < code[at] else self.high
            else:
                a, b = self.key_a[node] ^ self.a[turn], self.key_b[node] ^ self.b[turn]
                side[at] = self._add(wanted, node, turn, self.depth[node] + 1, a, b)
                at = side[at]
            node = at
        return node

    def nodes(self, shard: int) -> pa.RecordBatch:
        """All nodes with their totals, and the paths of the first and last piece."""
        total = len(self.code)
        n_convs, n_ends, n_children, n_leaves, saved = ([0] * total for _ in _ADDED)
        members: list[int | None] = [None] * total
        shared = [parent < 0 for parent in self.parent]
        for piece, node in enumerate(self.end_of):
            own = [self.pieces[name][piece] for name in _ADDED]
            n_convs[node], n_ends[node], n_children[node], n_leaves[node], saved[node] = own
            members[node] = self.pieces["conv_id"][piece]
            # A node with turns in a later segment is looked up by them.
            shared[node] |= own[0] > own[1]
        for node in (self.end_of[0], self.end_of[-1]):
            while node >= 0:
                shared[node] = True
                node = self.parent[node]
        # Nodes come after their parents, so walking backwards meets every node after all below it.
        for node in range(total - 1, -1, -1):
            up = self.parent[node]
            if not n_children[node] and n_ends[node] == n_convs[node]:
                n_leaves[node] = 1
            if up >= 0:
                saved[node] += (n_convs[node] - 1) * self.size[self.turn[node]]
                n_convs[up] += n_convs[node]
                n_children[up] += 1
                n_leaves[up] += n_leaves[node]
                saved[up] += saved[node]
                members[up] = members[node] if members[up] is None else min(members[up], members[node])
        rows = [
            self.depth, self.key_a, self.key_b,
            [self.key_a[up] if up >= 0 else None for up in self.parent],
            [self.key_b[up] if up >= 0 else None for up in self.parent],
            [members[up] if up >= 0 and not shared[up] else None for up in self.parent],
            members, n_convs, n_ends, n_children, n_leaves, saved, shared, [up < 0 for up in self.parent],
            [None] * total, [None] * total,
        ]
        for side, piece in enumerate((0, len(self.end_of) - 1)):
            root = node = self.end_of[piece]
            while node >= 0:
                root, node = node, self.parent[node]
            span = slice(self.stops[piece - 1] if piece else 0, self.stops[piece])
            path = [{"a": a, "b": b, "size": s} for a, b, s in zip(self.a[span], self.b[span], self.size[span])]
            end = [self.depth[root], self.key_a[root], self.key_b[root], *[None] * 11, shard + side, path]
            for column, value in zip(rows, end):
                column.append(value)
        return _as_batch(rows, [*_NODE_NAMES, "shard", "path"])


def _numbered(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number distinct pairs in their order."""
    order = np.lexsort((b, a))
    numbers = np.empty(len(a), np.int64)
    if len(a):
        numbers[order] = np.cumsum(group_starts(a[order], b[order]))
    return numbers


_NODE_NAMES = [field.split()[0] for field in _NODE.split(", ")]


def _as_batch(columns: list[list], names: list[str]) -> pa.RecordBatch:
    kinds = {"shared": pa.bool_(), "is_root": pa.bool_(), "path": _PATH_TYPE}
    return pa.record_batch([pa.array(c, kinds.get(n, pa.int64())) for c, n in zip(columns, names)], names=names)


def _counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections for nodes that a shard's first path shares with the last path before it."""
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            path, before = row["path"], row["before_path"]
            common = next((i for i, (x, y) in enumerate(zip(path, before)) if x != y), min(len(path), len(before)))
            size = sum(turn["size"] for turn in path[:common])
            # The path before ended in a leaf there, but goes on here.
            leaf = -1 if common == len(before) else 0
            key_a, key_b = row["key_a"], row["key_b"]
            for i in range(common + 1):
                children = -1 if i < common else 0
                rows.append((row["depth"] + i, key_a, key_b, None, None, None, None, 0, 0, children, leaf, size, True, i == 0))
                if i < common:
                    key_a, key_b = key_a ^ path[i]["a"], key_b ^ path[i]["b"]
                    size -= path[i - 1]["size"] if i else 0
        yield _as_batch(list(zip(*rows)) or [[]] * len(_NODE_NAMES), _NODE_NAMES)


def _digest_ends(segments: DataFrame, segment_turns: int) -> DataFrame:
    """Digest of the conversations that end at each node.

    Any number may end at one node. Their ids pass by in order and are never gathered,
    but a digest can only be taken in one task.
    """
    ends = segments.filter("ends").select(
        (F.col("segment") * segment_turns + F.size("turns")).alias("depth"),
        F.col("exit_a").alias("key_a"), F.col("exit_b").alias("key_b"), "conv_id",
    )
    return ends.repartition(*_KEY).sortWithinPartitions(*_KEY, "conv_id").mapInArrow(
        _digest_sorted, "depth long, key_a long, key_b long, ends_sha256 string"
    )


def _digest_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, digest = None, None
    for batch in batches:
        columns = [batch.column(name).to_numpy() for name in _KEY]
        ids = batch.column("conv_id").to_pylist()
        starts = np.flatnonzero(group_starts(*columns)).tolist() if ids else []
        done = []
        for start, stop in zip(starts, [*starts[1:], len(ids)]):
            here = tuple(int(column[start]) for column in columns)
            if here == key:
                digest.update(b",")
            else:
                if key is not None:
                    done.append((*key, digest.hexdigest()))
                key, digest = here, hashlib.sha256()
            digest.update(",".join(map(str, ids[start:stop])).encode())
        yield _digests(done)
    if key is not None:
        yield _digests([(*key, digest.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=[*_KEY, "ends_sha256"])
