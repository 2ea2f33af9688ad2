"""Word and word-sequence hashes of whole Arrow string columns, computed in numpy.

A word is a run of bytes without space, tab, line feed, vertical tab, form feed
or carriage return. Hashes depend only on the words, so equal passages hash
alike wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute

BLOCK_BYTES = 4 << 20
U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD6E8FEB86659FD93
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_powers = {base: (np.ones(1, U64), np.ones(1, U64)) for base in (_BASE, _STEP)}


def blocks(batches: Iterator[pa.RecordBatch], text: str, most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of at most ``most`` bytes of text (one row at least)."""
    for batch in batches:
        ends = np.cumsum(pa.compute.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False))
        start = done = 0
        while start < batch.num_rows:
            stop = max(int(np.searchsorted(ends, done + most, side="right")), start + 1)
            yield batch.slice(start, stop - start)
            start, done = stop, int(ends[stop - 1])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> U64(32))) * U64(_STEP)
    x = (x ^ (x >> U64(32))) * U64(_STEP)
    return x ^ (x >> U64(32))


def _power_tables(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd ``base`` and of its inverse modulo 2**64, up to exponent ``n``."""
    if len(_powers[base][0]) <= n:
        tables = []
        for factor in (base, pow(base, -1, 1 << 64)):
            table = np.full(n + 1, factor, U64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=U64))
        _powers[base] = (tables[0], tables[1])
    return _powers[base]


def _span_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of ``values[start:end]`` for every span, from one running sum."""
    up, down = _power_tables(base, len(values))
    total = np.zeros(len(values) + 1, U64)
    np.cumsum(values * up[: len(values)], dtype=U64, out=total[1:])
    return (total[ends] - total[starts]) * down[starts]


class Words:
    """The words of a string column: byte spans, hashes, and where each row's words begin.

    ``first[i]:first[i + 1]`` are the words of row ``i``; null rows have none.
    """

    def __init__(self, column: pa.Array):
        column = column.fill_null("").cast(pa.string())
        offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
        raw = column.buffers()[2]
        self.data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
        self.offsets = (offsets - offsets[0]).astype(np.int64)
        inside = ~_SPACE[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
        after = np.concatenate((inside[1:], [False])) if len(inside) else inside
        self.starts = np.flatnonzero(inside & (~before | edge[:-1]))
        self.ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        sums = _span_sums(self.data.astype(U64) + U64(1), self.starts, self.ends, _BASE)
        self.hashes = mix(sums + (self.ends - self.starts).astype(U64))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(word index, hash) of every run of ``size`` words that lies within one row."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, U64)
        at = np.arange(n)
        row_end = np.repeat(self.first[1:], np.diff(self.first))[:n]
        at = at[at + size <= row_end]
        return at, mix(_span_sums(self.hashes, at, at + size, _STEP))
