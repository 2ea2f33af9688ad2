"""Removal of passages that repeat across documents, by hashes of blocks and windows.

The whole corpus is cut into short blocks at content-defined anchors: the anchor of
a window (a fixed number of consecutive words) is the smallest hash among the word
groups in it, and a block is a run of windows with the same anchor. Equal passages
are therefore cut into equal blocks, and every window lies in exactly one block.

A block that stands in an earlier document is copied whole. A block that agrees
with others in the anchor but not as a whole may share part of its windows with
them; only there are single windows looked up. The words covered by copied windows
are the duplicate spans. The result is the same as comparing every window with every
earlier document.

Only hashes are compared across tasks. Before each exchange, every task settles
the repeats it can see in its own slice of the corpus and passes on at most two
open rows per anchor, so a passage that a third of all documents share reaches the
deciding task once or twice per slice, not once per document. Two rows with
different keys are enough to tell the deciding task that an anchor has several.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.groups import group_starts, whole_groups
from shelfwright.llm.wordhash import U64, Words, blocks, mix
from shelfwright.session import materialize

WINDOW = 13
GROUP = 4

# What is known about a block or window of a document.
OPEN, COPIED, CHECK = 0, 1, 2

_KEYS = "slot long, key long, doc_id long, state byte"
_NAMES = ["slot", "key", "doc_id", "state"]


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text`` and ``n_chars`` (if there) brought up to date.

    A word goes if it lies in ``window`` consecutive words that also start in a
    document with a smaller ``doc_id``. White space around kept words stays as it
    was. Every row is returned, those left without words with an empty text.
    Null texts stay null, rows with a null ``doc_id`` stay as they are, rows that
    share a ``doc_id`` count as one document, other columns pass through.
    """
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    packed = docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *rest).alias("rest"))
    cut = find_repeats(packed, window).mapInArrow(lambda it: _cut_texts(it, window), packed.schema)
    columns = {"n_chars": F.length("text").cast("long")}
    plain = {c: F.col("rest").getField(c) for c in rest}
    return cut.select(
        *[(F.col(c) if c in ("doc_id", "text") else columns.get(c, plain[c])).alias(c) for c in docs.columns]
    )


def digest_kept_words(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256) for every document, by the rule of ``remove_repeats``.

    The digest is over the kept words joined by single spaces. Null and empty
    texts have no words and the digest of the empty string.
    """
    found = find_repeats(docs.select("doc_id", "text"), window)
    return found.mapInArrow(
        lambda it: _digests(it, window), "doc_id long, n_words long, n_removed long, kept_sha256 string"
    )


def find_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with the hashes of each document's copied blocks and copied windows.

    The arrays ``copied_blocks`` and ``copied_windows`` are null for documents
    that share nothing with an earlier one.
    """
    texts = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", "text")
    parsed = materialize(_settle(texts.mapInArrow(lambda it: _block_keys(it, window), _KEYS)))
    by_doc = parsed.groupBy("doc_id").agg(
        F.collect_set(F.when(F.col("state") == COPIED, F.col("key"))).alias("copied_blocks"),
        F.collect_set(F.when(F.col("state") == CHECK, F.col("key"))).alias("checked"),
    )
    at_ends = texts.join(by_doc.filter(F.size("checked") > 0).select("doc_id", "checked"), "doc_id")
    copied = _settle(at_ends.mapInArrow(lambda it: _window_keys(it, window), _KEYS))
    windows = copied.groupBy("doc_id").agg(F.collect_set("key").alias("copied_windows"))
    found = by_doc.drop("checked").join(windows, "doc_id", "left")
    return docs.join(found, "doc_id", "left")


def _settle(keys: DataFrame) -> DataFrame:
    """(doc_id, key, state) of every key found copied or in need of a check, over all slices."""
    met = keys.repartition("slot").sortWithinPartitions("slot", "key", "doc_id")
    return met.mapInArrow(_meet, "doc_id long, key long, state byte")


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle the open rows of each slot; settled rows pass through."""
    for table in whole_groups(batches, ["slot"]):
        slot, key, doc, state = (table.column(n).to_numpy() for n in _NAMES)
        is_open = state == OPEN
        yield _found(key[~is_open], doc[~is_open], state[~is_open])
        yield _found(*_compare(slot[is_open], key[is_open], doc[is_open])[1:])


def _found(key: np.ndarray, doc: np.ndarray, state: np.ndarray) -> pa.RecordBatch:
    told = state != OPEN
    return pa.record_batch([doc[told], key[told], state[told].astype(np.int8)], names=["doc_id", "key", "state"])


def _compare(slot: np.ndarray, key: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct rows with their state.

    Later documents with the same key copy it. If a slot holds several keys, the
    first document of each needs a check of single windows.
    """
    order = np.lexsort((doc, key, slot))
    slot, key, doc = slot[order], key[order], doc[order]
    new_slot, new_key, new = group_starts(slot), group_starts(slot, key), group_starts(slot, key, doc)
    keys_in_slot = np.bincount(np.cumsum(new_slot) - 1, weights=new_key) if len(slot) else np.zeros(0)
    several = np.repeat(keys_in_slot > 1, np.diff(np.append(np.flatnonzero(new_slot), len(slot))))
    state = np.where(~new_key, COPIED, np.where(several, CHECK, OPEN))
    return slot[new], key[new], doc[new], state[new]


def _slice_keys(slot: np.ndarray, key: np.ndarray, doc: np.ndarray) -> pa.RecordBatch:
    """Settle what one slice of the corpus shows, leaving one open row per slot, or two if it holds several keys.

    The two have different keys: whoever meets them knows that the first document
    of every key in the slot needs a check, also of keys that other slices hold
    alone. Settled rows get a slot of their own, so that they spread evenly.
    """
    slot, key, doc, state = _compare(slot, key, doc)
    firsts, new_slot = np.flatnonzero(group_starts(slot, key)), group_starts(slot)
    second = firsts[1:][new_slot[firsts[:-1]] & ~new_slot[firsts[1:]]]
    reopened = new_slot & (state == CHECK)
    reopened[second] = True
    own = mix(key.astype(U64) + mix(doc.astype(U64))).astype(np.int64)
    columns = [np.where(state == OPEN, slot, own), key, doc, state]
    again = [slot[reopened], key[reopened], doc[reopened], np.full(reopened.sum(), OPEN)]
    merged = [np.concatenate(pair) for pair in zip(columns, again)]
    return pa.record_batch([*merged[:3], merged[3].astype(np.int8)], names=_NAMES)


class _Parsed:
    """The windows of some texts and the blocks they are cut into."""

    def __init__(self, batch: pa.RecordBatch, window: int):
        self.words = words = Words(batch.column("text"))
        self.at, self.windows = words.windows(window)
        groups = np.zeros(len(words.hashes), U64)
        group_at, group_hashes = words.windows(min(GROUP, window))
        groups[group_at] = group_hashes
        anchor = groups[self.at]
        for j in range(1, window - min(GROUP, window) + 1):
            np.minimum(anchor, groups[self.at + j], out=anchor)
        self.row = np.searchsorted(words.first, self.at, side="right") - 1
        # A run of one anchor longer than a window (repetitive text) is cut further, so a block's end windows cover it.
        place = np.arange(len(self.at))
        start = np.maximum.accumulate(np.where(group_starts(anchor, self.row), place, 0))
        first = np.flatnonzero((place - start) % window == 0)
        self.count = np.diff(np.append(first, len(place)))
        self.anchors, self.block_row = anchor[first].view(np.int64), self.row[first]
        ends = self.windows[first] * U64(3) + self.windows[first + self.count - 1]
        self.blocks = mix(ends + self.count.astype(U64)).view(np.int64)

    def copied_words(self, batch: pa.RecordBatch, window: int) -> np.ndarray:
        """Whether each word lies in a window found in an earlier document."""
        copied = np.repeat(_listed(self.blocks, self.block_row, batch.column("copied_blocks")), self.count)
        copied |= _listed(self.windows.view(np.int64), self.row, batch.column("copied_windows"))
        n = len(self.words.hashes) + 1
        cover = np.bincount(self.at[copied], minlength=n) - np.bincount(self.at[copied] + window, minlength=n)
        return np.cumsum(cover)[:-1] > 0


def _listed(hashes: np.ndarray, row: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each hash stands in the list that belongs to its row."""
    in_row = mix(np.arange(len(lists) + 1).astype(U64))
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(U64)
    owner = pa.compute.list_parent_indices(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    return np.isin(hashes.view(U64) ^ in_row[row], values ^ in_row[owner])


def _block_keys(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "text"):
        parsed = _Parsed(batch, window)
        docs = batch.column("doc_id").to_numpy(zero_copy_only=False)[parsed.block_row]
        yield _slice_keys(parsed.anchors, parsed.blocks, docs)


def _window_keys(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "text"):
        parsed = _Parsed(batch, window)
        chosen = np.repeat(_listed(parsed.blocks, parsed.block_row, batch.column("checked")), parsed.count)
        docs = batch.column("doc_id").to_numpy(zero_copy_only=False)[parsed.row[chosen]]
        hashes = parsed.windows[chosen].view(np.int64)
        yield _slice_keys(hashes, hashes, docs)


def _digests(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "text"):
        parsed = _Parsed(batch, window)
        kept, first = ~parsed.copied_words(batch, window), parsed.words.first
        digests = []
        for i, text in enumerate(batch.column("text").to_pylist()):
            words = compress((text or "").encode().split(), kept[first[i] : first[i + 1]].tolist())
            digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
        n_kept = np.diff(np.concatenate(([0], np.cumsum(kept)))[first])
        n_words = np.diff(first)
        yield pa.record_batch(
            [batch.column("doc_id"), n_words, n_words - n_kept, pa.array(digests, pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept_sha256"],
        )


def _cut_texts(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "text"):
        parsed = _Parsed(batch, window)
        copied, words = parsed.copied_words(batch, window), parsed.words
        texts = batch.column("text").to_pylist()
        for i in np.unique(np.searchsorted(words.first, np.flatnonzero(copied), side="right") - 1).tolist():
            a, b = words.first[i], words.first[i + 1]
            # Each piece runs from a word to the next one; the first takes in leading white space.
            edges = np.concatenate((words.offsets[i : i + 1], words.starts[a + 1 : b], words.offsets[i + 1 : i + 2]))
            gone = np.flatnonzero(np.diff(np.concatenate(([1], copied[a:b].astype(np.int8), [1]))))
            spans = edges[gone].reshape(-1, 2).tolist()
            texts[i] = b"".join(words.data[s:e].tobytes() for s, e in spans).decode()
        yield pa.record_batch(
            [batch.column("doc_id"), pa.array(texts, pa.string()), batch.column("rest")], names=["doc_id", "text", "rest"]
        )
