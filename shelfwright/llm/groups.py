"""Streaming over Arrow batches that arrive sorted by a grouping key."""

from __future__ import annotations

from collections.abc import Iterator

from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``keys`` so that no group is split between two of them.

    Only the last group seen so far is held back, so memory is bounded by one
    batch and the largest group.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = np.ones(batch.num_rows, bool)
        joins = bool(held)
        for name in keys:
            column = batch.column(name).to_numpy(zero_copy_only=False)
            last &= column == column[-1]
            joins &= bool(held) and held[-1].column(name)[-1].as_py() == column[-1]
        cut = int(np.argmax(last))
        if cut or (held and not joins):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def group_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any column."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` items, the smallest item that the links ``a``-``b`` connect it to."""
    label = np.arange(n)
    while True:
        low = label.copy()
        np.minimum.at(low, a, label[b])
        np.minimum.at(low, b, label[a])
        low = low[low]
        if np.array_equal(low, label):
            return label
        label = low


def bounded_choice(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """Slightly fewer than ``rows`` rows of ``df``, or all if it has fewer; chosen by a hash of ``keys``.

    The choice depends on the rows alone, not on how they are laid out: it aims so far
    below ``rows`` that the final limit, which would cut whatever comes last, is reached
    only where very many rows share their keys. Tasks filter before they send anything
    on, so what is gathered stays bounded for any number of tasks.
    """
    total = df.count()
    if total <= rows:
        return df
    share = max(1.0, rows - 6 * sqrt(rows)) / total
    chance = F.pmod(F.xxhash64(*keys), F.lit(1 << 40))
    return df.filter(chance < int(share * (1 << 40))).limit(rows)
