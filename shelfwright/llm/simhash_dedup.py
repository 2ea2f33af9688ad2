"""SimHash near-duplicates through a hierarchical index in Gray order.

Fingerprints are compared once per distinct value. The upper nodes of the index
are shared masked bit patterns: leaving out as many of the eight bytes as bits
may differ, two near fingerprints agree in all remaining bytes for at least one
choice of mask. Every fingerprint is filed under its pattern for each mask, and
a node holds only fingerprints that differ in the bytes left out, at most
65,536 for two bytes however many documents there are.

Within a node fingerprints are sorted by Gray rank, so that neighbours share
most bits. Runs of neighbours form lower nodes with the bits they all share.
The search adds up the differing bits from the upper node down and drops a
whole run as soon as they exceed the limit. Links leave a node as a spanning
forest, never as all pairs, and are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.groups import group_starts, smallest_linked, whole_groups
from shelfwright.llm.wordhash import blocks
from shelfwright.operators.components import component_stars
from shelfwright.session import materialize

SHINGLE = 3
MOST_BITS = 2
SEED = 42
RUN = 32


def near_copies(docs: DataFrame, shingle: int = SHINGLE, most_bits: int = MOST_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    ``fingerprint`` is a 64-bit SimHash over shingles of ``shingle`` words, as 16
    hex digits. Documents whose fingerprints differ in at most ``most_bits`` bits
    are linked; ``component_id`` is the smallest ``doc_id`` reachable by links.
    Null and empty texts have fingerprint zero. Rows with a null ``doc_id`` get a
    fingerprint and no component, and link with nothing.
    """
    printed = materialize(fingerprints(docs, shingle))
    distinct = materialize(
        printed.filter(F.col("doc_id").isNotNull()).groupBy("code").agg(F.min("doc_id").alias("first_id"))
    )
    stars = component_stars(_links(distinct, most_bits))
    classes = distinct.join(stars, F.col("first_id") == F.col("id"), "left").select(
        "code", F.coalesce("component", "first_id").alias("component_id")
    )
    return printed.join(classes, "code", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def keep_first_copies(docs: DataFrame, shingle: int = SHINGLE, most_bits: int = MOST_BITS) -> DataFrame:
    """The rows of ``docs`` without the near-copies of a document with a smaller ``doc_id``."""
    copies = near_copies(docs, shingle, most_bits).filter(F.col("component_id") != F.col("doc_id"))
    return docs.join(copies.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, code) with the SimHash of every text as a signed long."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(lambda it: _print_texts(it, shingle), "doc_id long, code long")


def _print_texts(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "text"):
        codes = np.array([simhash(text or "", shingle) for text in batch.column("text").to_pylist()], np.uint64)
        yield pa.record_batch([batch.column("doc_id"), codes.view(np.int64)], names=["doc_id", "code"])


def simhash(text: str, shingle: int = SHINGLE) -> int:
    """Each bit is the majority among the XXH64 hashes of all shingles, repeats included."""
    words = text.encode().lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(words) - width + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def gray_rank(code: Column) -> Column:
    """Position of a code in the order in which neighbours differ by one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def _links(distinct: DataFrame, most_bits: int) -> DataFrame:
    """(src, dst) links that connect all fingerprints within ``most_bits`` of each other."""
    nodes = []
    for i, left_out in enumerate(combinations(range(8), most_bits)):
        mask = sum(0xFF << 8 * byte for byte in range(8) if byte not in left_out)
        signed = mask - (1 << 64) if mask >> 63 else mask
        nodes.append(F.struct(F.lit(i).alias("mask"), F.col("code").bitwiseAND(F.lit(signed)).alias("pattern")))
    filed = (
        distinct.withColumn("rank", gray_rank(F.col("code")))
        .select("first_id", "code", "rank", F.explode(F.array(*nodes)).alias("node"))
        .select("node.mask", "node.pattern", "rank", "code", "first_id")
    )
    return (
        filed.repartition("mask", "pattern")
        .sortWithinPartitions("mask", "pattern", "rank")
        .mapInArrow(lambda it: _search_nodes(it, most_bits), "src long, dst long")
    )


def _search_nodes(batches: Iterator[pa.RecordBatch], most_bits: int) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, ["mask", "pattern"]):
        new = group_starts(table.column("mask").to_numpy(), table.column("pattern").to_numpy())
        node = np.cumsum(new) - 1
        shared = np.bincount(node)[node] > 1
        node, codes = node[shared], table.column("code").to_numpy()[shared].view(np.uint64)
        ids = table.column("first_id").to_numpy()[shared]
        a, b = near_pairs(codes, node, most_bits)
        root = smallest_linked(len(ids), a, b)
        linked = root != np.arange(len(ids))
        yield pa.record_batch([ids[linked], ids[root[linked]]], names=["src", "dst"])


def near_pairs(codes: np.ndarray, node: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of codes in the same node that differ in at most ``most_bits`` bits.

    Codes come sorted by node, then Gray rank.
    """
    if not len(codes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = np.arange(len(codes))
    starts = np.flatnonzero(group_starts(node))
    inside = place - np.repeat(starts, np.diff(np.append(starts, len(codes))))
    runs = np.flatnonzero(inside % RUN == 0)
    size = np.diff(np.append(runs, len(codes)))
    common = np.bitwise_and.reduceat(codes, runs)
    fixed = ~(common ^ np.bitwise_or.reduceat(codes, runs))
    found = []
    # Runs of one node, each with itself and the runs after it; sizes of nodes bound the number of steps.
    for step in range(int(np.bincount(node[runs] - node[0]).max())):
        left = np.arange(len(runs) - step)
        right = left + step
        left = left[node[runs[left]] == node[runs[right]]]
        right = left + step
        differ = np.bitwise_count((common[left] ^ common[right]) & fixed[left] & fixed[right])
        near = differ <= most_bits
        for x, y in _chunks(left[near], right[near]):
            i = runs[x][:, None, None] + np.arange(RUN)[:, None]
            j = runs[y][:, None, None] + np.arange(RUN)
            real = (i < (runs[x] + size[x])[:, None, None]) & (j < (runs[y] + size[y])[:, None, None]) & (i < j)
            i, j = np.broadcast_arrays(i, j)
            i, j = i[real], j[real]
            close = np.bitwise_count(codes[i] ^ codes[j]) <= most_bits
            found.append((i[close], j[close]))
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (place[:0], place[:0])


def _chunks(a: np.ndarray, b: np.ndarray, size: int = 2048) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for start in range(0, len(a), size):
        yield a[start : start + size], b[start : start + size]
