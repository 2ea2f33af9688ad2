"""Text quality classifier: a generalised additive model with pairwise interactions.

Every text becomes a dozen numbers about its words and characters. Each number is
cut into bins and has a lookup table with one score per bin; some pairs of numbers
have a two-dimensional table. Training cycles through the features and, for each,
adds a small step towards a shallow tree fitted to what the model still gets
wrong, so no feature takes credit early for what others explain. A score is the
sum of the looked-up values, turned into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.groups import bounded_choice, group_starts
from shelfwright.llm.wordhash import U64, Words, blocks
from shelfwright.session import materialize

FEATURES = [
    "log_words", "word_bytes", "letter_share", "capital_share", "digit_share", "symbol_share",
    "letterless_words", "distinct_words", "repeated_pairs", "stops_per_word", "lines_per_word",
]
TRAINING_ROWS = 20_000
THRESHOLD = 0.3
BINS, PAIR_BINS, PAIRS, ROUNDS, RATE = 32, 8, 8, 150, 0.15


@dataclass
class AdditiveModel:
    """Bin edges per feature, their tables, and pair tables over coarser bins."""

    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(x), self.base)
        for column, edges, table in zip(x.T, self.edges, self.tables):
            total += table[np.searchsorted(edges, column, side="right")]
        coarse = _binned(x, self.pair_edges)
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[coarse[i], coarse[j]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def score_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document.

    A model is fitted on at most ``training_rows`` labelled documents whose
    CRC-32 of the id's decimal text is not divisible by five; the others are
    ``held_out``. ``score`` is the probability that ``labels.quality`` is 1 and
    ``predicted`` is 1 from ``THRESHOLD`` on. Only the text enters a score. Null
    and empty texts score like a text without words. Without usable labels every
    score is 0.5.
    """
    features = materialize(text_features(docs))
    model = fit_quality(features, labels, training_rows)
    scored = features.mapInArrow(lambda it: _score_features(it, model), "doc_id long, score double")
    return scored.select(
        "doc_id",
        F.coalesce(_fold() == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def keep_good_texts(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``THRESHOLD``, all columns kept.

    Texts are scored where they are read, so none is shuffled.
    """
    model = fit_quality(text_features(docs), labels, training_rows)
    plain = docs.select(F.struct(*docs.columns).alias("row"), F.col("text").cast("string").alias("text"))

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            keep = model.score(describe_texts(batch.column("text"))) >= THRESHOLD
            yield batch.select(["row"]).filter(pa.array(keep))

    return plain.mapInArrow(good, plain.select("row").schema).select("row.*")


def text_features(docs: DataFrame) -> DataFrame:
    """(doc_id, features) with the numbers named in ``FEATURES``."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            rows = describe_texts(batch.column("text"))
            ends = np.arange(0, rows.size + 1, len(FEATURES), dtype=np.int32)
            yield pa.record_batch(
                [batch.column("doc_id"), pa.ListArray.from_arrays(ends, rows.ravel())], names=["doc_id", "features"]
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(described, "doc_id long, features array<double>")


def fit_quality(features: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit on a bounded, reproducible choice of labelled documents outside the held-out fold."""
    known = labels.filter(F.col("quality").isin(0, 1)).select(F.col("doc_id").cast("long").alias("doc_id"), "quality")
    labelled = materialize(features.join(known.filter(_fold() != 0), "doc_id"))
    rows = bounded_choice(labelled, ["doc_id"], training_rows).select("features", "quality").collect()
    x = np.array([r["features"] for r in rows], float).reshape(-1, len(FEATURES))
    return fit_additive_model(x, np.array([r["quality"] for r in rows], float))


def _fold():
    return F.crc32(F.col("doc_id").cast("string")) % 5


def _score_features(batches: Iterator[pa.RecordBatch], model: AdditiveModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = batch.column("features").flatten().to_numpy().reshape(-1, len(FEATURES))
        yield pa.record_batch([batch.column("doc_id"), model.score(x)], names=["doc_id", "score"])


def _byte_classes(chosen: bytes | range) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chosen)] = True
    return table


_CAPITAL = _byte_classes(range(ord("A"), ord("Z") + 1))
_LETTER = _CAPITAL | _byte_classes(range(ord("a"), ord("z") + 1)) | _byte_classes(range(0x80, 0x100))
_DIGIT = _byte_classes(b"0123456789")
_STOP = _byte_classes(b".,;:!?")
_SYMBOL = _byte_classes(range(0x21, 0x7F)) & ~_LETTER & ~_DIGIT & ~_STOP & ~_byte_classes(b"'\"()-")


def describe_texts(column: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text."""
    words = Words(column)
    n_words, n_bytes = np.diff(words.first), np.diff(words.offsets)

    def count(table: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(table[words.data]), words.offsets))

    def per(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return part / np.maximum(whole, 1)

    row = np.repeat(np.arange(len(n_words)), n_words)
    letters = count(_LETTER)
    seen = np.zeros(len(words.data) + 1, np.int32)
    np.cumsum(_LETTER[words.data], out=seen[1:])
    letterless = np.bincount(row[seen[words.ends] == seen[words.starts]], minlength=len(n_words))
    pair_at, pairs = words.windows(2)
    return np.column_stack([
        np.log1p(n_words),
        per(np.bincount(row, words.ends - words.starts, len(n_words)), n_words),
        per(letters, n_bytes),
        per(count(_CAPITAL), letters),
        per(count(_DIGIT), n_bytes),
        per(count(_SYMBOL), n_bytes),
        per(letterless, n_words),
        per(_distinct(row, words.hashes, len(n_words)), n_words),
        1 - per(_distinct(row[pair_at], pairs, len(n_words)), np.maximum(n_words - 1, 0)),
        per(count(_STOP), n_words),
        per(count(_byte_classes(b"\n")), n_words),
    ])


def _distinct(row: np.ndarray, hashes: np.ndarray, rows: int) -> np.ndarray:
    """Number of different hashes in each row, told apart by their upper 40 bits."""
    keys = np.sort(row.astype(U64) << U64(40) | hashes >> U64(24))
    return np.bincount((keys[group_starts(keys)] >> U64(40)).astype(np.int64), minlength=rows)


def _binned(x: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [np.searchsorted(e, column, side="right") for column, e in zip(x.T, edges)]


def _cut_points(x: np.ndarray, bins: int) -> list[np.ndarray]:
    return [np.unique(np.quantile(column, np.arange(1, bins) / bins)) for column in x.T]


def fit_additive_model(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Cyclic boosting of single features, then of the pairs that explain most of what is left."""
    width = x.shape[1]
    if len(np.unique(y)) < 2:
        base = 0.0 if not len(y) else 3.0 * (2 * y[0] - 1)
        none = [np.zeros(0)] * width
        return AdditiveModel(none, [np.zeros(1)] * width, none, [], [], base)
    base = float(np.log(y.mean() / (1 - y.mean())))
    edges, pair_edges = _cut_points(x, BINS), _cut_points(x, PAIR_BINS)
    fine, coarse = _binned(x, edges), _binned(x, pair_edges)
    tables = [np.zeros(len(e) + 1) for e in edges]
    total = np.full(len(y), base)
    for _ in range(ROUNDS):
        for bins, table in zip(fine, tables):
            step = RATE * _tree(*_sums(bins, len(table), y, total), depth=2)
            table += step
            total += step[bins]
    shapes = {(i, j): (len(pair_edges[i]) + 1, len(pair_edges[j]) + 1) for i, j in combinations(range(width), 2)}
    flat = {p: coarse[p[0]] * s[1] + coarse[p[1]] for p, s in shapes.items()}

    def step_of(pair: tuple[int, int]) -> np.ndarray:
        gradient, weight = _sums(flat[pair], np.prod(shapes[pair]), y, total)
        return _cross_tree(gradient.reshape(shapes[pair]), weight.reshape(shapes[pair]))

    def gain(pair: tuple[int, int]) -> float:
        return float(((y - 1 / (1 + np.exp(-total))) * step_of(pair).ravel()[flat[pair]]).sum())

    pairs = sorted(shapes, key=gain, reverse=True)[:PAIRS]
    pair_tables = [np.zeros(shapes[p]) for p in pairs]
    for _ in range(ROUNDS // 3):
        for pair, table in zip(pairs, pair_tables):
            step = RATE * step_of(pair)
            table += step
            total += step.ravel()[flat[pair]]
    return AdditiveModel(edges, tables, pair_edges, pairs, pair_tables, base)


def _sums(bins: np.ndarray, n: int, y: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per bin, the sum of errors and of their weights at the present scores."""
    p = 1 / (1 + np.exp(-total))
    return np.bincount(bins, y - p, n), np.bincount(bins, p * (1 - p), n)


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Best constant for a leaf, held back where little data speaks for it."""
    return np.clip(gradient / (weight + 1.0), -4, 4)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Values per bin of a tree that splits the bins greedily ``depth`` times."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    if not depth or len(gradient) < 2:
        return np.full(len(gradient), _leaf(g[-1], w[-1]))
    gains = g[:-1] ** 2 / (w[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1)
    cut = int(np.argmax(gains)) + 1
    return np.concatenate([_tree(gradient[s], weight[s], depth - 1) for s in (slice(cut), slice(cut, None))])


def _cross_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Values per cell of the tree that cuts both features once, into four quadrants."""
    g, w = (np.pad(a.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for a in (gradient, weight))

    def quadrants(a: np.ndarray) -> list[np.ndarray]:
        right, below = a[:, -1:], a[-1:, :]
        return [a, right - a, below - a, a[-1, -1] - right - below + a]

    gains = sum(x**2 / (y + 1) for x, y in zip(quadrants(g), quadrants(w)))
    i, j = np.unravel_index(np.argmax(gains), gains.shape)
    values = [_leaf(x[i, j], y[i, j]) for x, y in zip(quadrants(g), quadrants(w))]
    table = np.empty(gradient.shape)
    table[:i, :j], table[:i, j:], table[i:, :j], table[i:, j:] = values
    return table
