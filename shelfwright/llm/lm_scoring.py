"""Language-model scoring of documents by cross-entropy difference.

Two bigram models with the same order, smoothing and vocabulary are counted, one
on target documents and one on the whole corpus as background. A document's score
is the mean over its words of the background loss minus the target loss, so text
that reads like the target scores high, however common its words are.

Every word and pair of words of the corpus has a count of its own, so the models
grow with the corpus and are never gathered in one place. Documents are put into
groups of bounded size. A group adds up its words and pairs and sends each
once, as a hash, to the shelf that counts this range of hashes; the shelf sends
back the corpus's counts in the order asked, and the group scores its documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.wordhash import Words, blocks

#: Weight of the next simpler model in a probability, in words.
SMOOTHING = 50.0
#: Bytes of text that one group of documents holds on average.
GROUP_BYTES = 8 << 20
_WORD = r"[^\x20\x09-\x0D]+"
_SCORES = "doc_id long, n_words long, target_loss double, background_loss double, score double"


def score_against_target(docs: DataFrame, target_ids: DataFrame, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """(doc_id, n_words, target_loss, background_loss, score) for every document.

    ``target_ids`` holds the ``doc_id`` of the target documents; ids that are null,
    repeated or of no document change nothing. Losses are in nats per word, ``score``
    is their difference. Texts without words (null and empty ones) have losses and a
    score of 0. Repeated rows count, and are returned, as often as they occur; a row
    without ``doc_id`` belongs to the background only. A text is scored by one task,
    however long it is.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    chosen = target_ids.select(F.col("doc_id").cast("long").alias("doc_id")).filter("doc_id IS NOT NULL").distinct()
    sizes = texts.select("doc_id", F.octet_length("text").alias("size"), F.regexp_count("text", F.lit(_WORD)).alias("words"))
    marked = sizes.join(chosen.withColumn("target", F.lit(True)), "doc_id", "left")
    size, *totals = marked.agg(
        *(F.coalesce(F.sum(c), F.lit(0)) for c in (F.col("size"), F.when(F.col("target"), F.col("words")), F.col("words")))
    ).first()
    groups = size // group_bytes + 1
    width = -(-(1 << 64) // groups)

    # Rows without an id need no mark, so their texts spread them over the groups.
    place = F.pmod(F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id")), F.lit(groups))
    rows = texts.withColumn("marks", F.lit(False)).unionByName(
        chosen.select("doc_id", F.lit(None).cast("string").alias("text"), F.lit(True).alias("marks"))
    )
    grouped = rows.withColumn("part", place)

    def ask(rows: pa.Table) -> pa.Table:
        found = _Group(rows)
        all_counts = np.bincount(found.key_of, minlength=len(found.keys))
        target = np.bincount(found.key_of[found.in_target], minlength=len(found.keys))
        shelf = found.keys // np.uint64(width) if groups > 1 else np.zeros(len(found.keys), np.uint64)
        starts = np.flatnonzero(np.diff(shelf, prepend=shelf[:1] + np.uint64(1)))
        spans = list(zip(starts, [*starts[1:], len(shelf)]))
        return pa.table(
            {
                "shelf": pa.array(shelf[starts].astype(np.int64)),
                "part": pa.array([rows.column("part")[0].as_py()] * len(spans), pa.int64()),
                "keys": pa.array([_packed(found.keys[a:b]) for a, b in spans], pa.binary()),
                "counts": pa.array([_packed(target[a:b], all_counts[a:b]) for a, b in spans], pa.binary()),
            }
        )

    asked = grouped.groupBy("part").applyInArrow(ask, "shelf long, part long, keys binary, counts binary")
    answers = asked.groupBy("shelf").applyInArrow(_add_up, "shelf long, part long, counts binary")

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        found = _Group(rows)
        replies = sorted(zip(answers.column("shelf").to_pylist(), answers.column("counts").to_pylist()))
        counts = np.concatenate([np.zeros((2, 0), np.int64), *(_unpacked(data, 2) for _, data in replies)], axis=1)
        n = np.concatenate([np.zeros(0, np.int64), *found.lengths])
        doc = np.repeat(np.arange(len(n)), n)
        losses = [np.bincount(doc, loss, len(n)) / np.maximum(n, 1) for loss in found.losses(counts, totals)]
        return pa.table(
            [found.doc_ids, n, *losses, losses[1] - losses[0]],
            names=["doc_id", "n_words", "target_loss", "background_loss", "score"],
        )

    return grouped.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(score, _SCORES)


class _Group:
    """The documents of one group, with their words and pairs as places in the sorted list ``keys``.

    ``key_of`` lists the places of all words, then of all pairs; ``second`` is the
    word at which each pair ends.
    """

    def __init__(self, rows: pa.Table):
        marks = rows.column("marks")
        targets = rows.filter(marks).column("doc_id").to_numpy()
        texts = rows.filter(pa.compute.invert(marks)).select(["doc_id", "text"])
        self.doc_ids = texts.column("doc_id").combine_chunks()
        self.lengths: list[np.ndarray] = []
        words, pairs, second, in_target, done = [], [], [], [], 0
        for batch in blocks(texts.to_batches(), "text", 1 << 20):
            found = Words(batch.column("text"))
            at, pair = found.windows(2)
            self.lengths.append(np.diff(found.first))
            chosen = np.isin(batch.column("doc_id").fill_null(0).to_numpy(), targets)
            chosen &= batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
            words.append(found.hashes)
            pairs.append(pair)
            second.append(at + 1 + done)
            in_target.append(np.repeat(chosen, self.lengths[-1]))
            done += len(found.hashes)
        self.second = np.concatenate([np.zeros(0, np.int64), *second])
        target = np.concatenate([np.zeros(0, bool), *in_target])
        self.in_target = np.concatenate([target, target[self.second]])
        hashes = np.concatenate([np.zeros(0, np.uint64), *words, *pairs])
        del words, pairs
        self.keys, self.key_of = np.unique(hashes, return_inverse=True)
        self.n_words = done

    def losses(self, counts: np.ndarray, totals: list[int]) -> list[np.ndarray]:
        """Negative log probability of every word after the one before it, by each model.

        A pair's share is smoothed with the word's share in the same model, and that
        with its share in the whole corpus, where every word occurs.
        """
        word, pair = self.key_of[: self.n_words], self.key_of[self.n_words :]
        share = counts[1][word] / max(totals[1], 1)
        losses = []
        for count, total in zip(counts, totals):
            p = (count[word] + SMOOTHING * share) / (total + SMOOTHING)
            p[self.second] = (count[pair] + SMOOTHING * p[self.second]) / (count[word[self.second - 1]] + SMOOTHING)
            losses.append(-np.log(p))
        return losses


def _add_up(asked: pa.Table) -> pa.Table:
    """Counts over all groups for the hashes of one shelf, returned to every group in the order it asked."""
    keys = [_unpacked(data.as_py(), 1)[0].view(np.uint64) for data in asked.column("keys")]
    counts = np.concatenate([_unpacked(data.as_py(), 2) for data in asked.column("counts")], axis=1)
    distinct, key_of = np.unique(np.concatenate(keys), return_inverse=True)
    # Sums of whole numbers are exact in doubles up to 2**53.
    sums = [np.bincount(key_of, count, len(distinct)).astype(np.int64) for count in counts]
    ends = np.cumsum([len(k) for k in keys])
    replies = [_packed(*(s[key_of[end - len(k) : end]] for s in sums)) for k, end in zip(keys, ends)]
    return pa.table({"shelf": asked.column("shelf"), "part": asked.column("part"), "counts": pa.array(replies, pa.binary())})


def _packed(*columns: np.ndarray) -> bytes:
    """64-bit numbers with their first bytes together, then their second ones, ..., which compresses well."""
    return np.stack(columns).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes, columns: int) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64).reshape(columns, -1)
