"""Packing of token sequences into training sequences of bounded size.

Vector bin packing: every sequence has limits on its tokens, its number of pieces
and the tokens that bear loss. The next piece is the one whose demands point most
in the direction of what the sequence has left (the largest dot product), so a
sequence runs out of all three together. Examples may be cut: what is longer than
a sequence fills whole ones, a last piece is cut to close a gap, and a sequence
that cannot be filled is cut back to a power of two, a length that needs no padding.

Every task packs the examples it reads from a bounded pool, so nothing is shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.bpe_automaton import WORD_PATTERN, automaton, byte_letters
from shelfwright.llm.wordhash import blocks

POOL = 256
#: Longer texts, in letters, are encoded by the token automaton: it gives the same ids and has no limit on white space.
FAST_LETTERS = 200_000


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold at most."""

    tokens: int = 1024
    pieces: int = 128
    loss_tokens: int = 1024


@dataclass
class Piece:
    """Tokens ``start`` to ``end`` of an example; those from ``loss_start`` on bear loss."""

    example: int
    start: int
    end: int
    loss_start: int

    def loss(self) -> int:
        return max(0, self.end - max(self.start, self.loss_start))


class Packer:
    """Packs pieces handed to it into sequences, holding at most a bounded pool."""

    def __init__(self, limits: Limits):
        self.limits = limits
        self.full = np.array([limits.tokens, limits.pieces, limits.loss_tokens], float)
        self.pool: list[Piece] = []
        self.demands = np.zeros((0, 3))

    def add(self, pieces: list[Piece]) -> None:
        self.pool += pieces
        new = np.array([[p.end - p.start, 1, p.loss()] for p in pieces], float).reshape(-1, 3)
        self.demands = np.concatenate((self.demands, new))

    def _take(self, i: int) -> Piece:
        last = len(self.pool) - 1
        self.pool[i], self.pool[last] = self.pool[last], self.pool[i]
        self.demands[i] = self.demands[last]
        self.demands = self.demands[:last]
        return self.pool.pop()

    def next_sequence(self) -> list[Piece]:
        """Fill one sequence from the pool."""
        free, chosen = self.full.copy(), []
        while len(self.pool):
            fits = (self.demands <= free).all(axis=1)
            if not fits.any():
                break
            best = int(np.argmax(np.where(fits, self.demands @ (free / self.full**2), -1.0)))
            free -= self.demands[best]
            chosen.append(self._take(best))
        if self.pool and free[0] and free[1]:
            piece = self._take(int(np.argmax(self.demands[:, 0])))
            room = max(0, piece.loss_start - piece.start) + int(free[2])
            cut = piece.start + min(int(free[0]), room)
            if cut > piece.start:
                chosen.append(Piece(piece.example, piece.start, cut, piece.loss_start))
            self.add([Piece(piece.example, cut, piece.end, piece.loss_start)])
        self._trim(chosen)
        return chosen

    def _trim(self, chosen: list[Piece]) -> None:
        """Cut an unfilled sequence back to a power of two and return the rest to the pool."""
        used = sum(p.end - p.start for p in chosen)
        excess = used - (1 << (used.bit_length() - 1)) if used < self.limits.tokens else 0
        while excess:
            piece = chosen.pop()
            keep = max(0, piece.end - piece.start - excess)
            excess -= piece.end - piece.start - keep
            if keep:
                chosen.append(Piece(piece.example, piece.start, piece.start + keep, piece.loss_start))
            self.add([Piece(piece.example, piece.start + keep, piece.end, piece.loss_start)])


def pack_texts(docs: DataFrame, tokenizer_path: str, limits: Limits = Limits(), separator: int = 0) -> DataFrame:
    """Tokenise whole texts and pack them; see ``pack_examples`` for the columns returned.

    Each text's ids are those of the byte-level BPE tokenizer file, special tokens
    written in a text included, followed by ``separator``. All tokens bear loss.
    Null and empty texts consist of the separator alone. Repeated rows are packed each
    on their own, and other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, int]]:
        encoding = text_encoding(shared.value)
        for batch in blocks(batches, "text"):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                text = text or ""
                if len(text) > FAST_LETTERS:
                    ids = np.frombuffer(automaton(shared.value).encode(text), "<u4")
                else:
                    ids = encoding.encode_to_numpy(text, allowed_special="all")
                yield doc_id, np.append(ids, separator).astype("<u4"), 0

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(lambda it: _pack(examples(it), limits), _PACKED)


def pack_examples(examples: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Pack tokenised examples (doc_id, ids, loss_start).

    ``ids`` are little-endian unsigned 32-bit integers; tokens from ``loss_start``
    on (null: from the first) bear loss. Returns one row per piece: ``doc_id``,
    ``start`` in its example, ``length``, ``ids``, ``doc_tokens`` of the whole
    example, ``sequence_id``, and ``offset`` in that sequence. Examples without
    tokens have no piece. Repeated rows are packed each on their own.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, int]]:
        for batch in blocks(batches, "ids"):
            for row in batch.to_pylist():
                yield row["doc_id"], np.frombuffer(row["ids"] or b"", "<u4"), row["loss_start"] or 0

    plain = examples.select(F.col("doc_id").cast("long").alias("doc_id"), "ids", "loss_start")
    return plain.mapInArrow(lambda it: _pack(rows(it), limits), _PACKED)


_PACKED = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_PACKED_NAMES = [field.split()[0] for field in _PACKED.split(", ")]


@lru_cache(maxsize=2)
def text_encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """A fast encoder with the vocabulary of a byte-level BPE tokenizer file, whose ids follow its merge order."""
    spec, letters = json.loads(tokenizer_json), byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    return tiktoken.Encoding("from file", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def _pack(examples: Iterator[tuple[int, np.ndarray, int]], limits: Limits) -> Iterator[pa.RecordBatch]:
    """Number sequences by task and order, so a task that runs again numbers them alike."""
    packer, held, rows = Packer(limits), {}, []
    sequence = TaskContext.get().partitionId() << 33

    def close() -> None:
        nonlocal sequence
        offset = 0
        for piece in packer.next_sequence():
            doc_id, ids, left = held[piece.example]
            size = piece.end - piece.start
            held[piece.example] = (doc_id, ids, left - size)
            if left == size:
                del held[piece.example]
            rows.append((doc_id, piece.start, size, ids[piece.start : piece.end].tobytes(), len(ids), sequence, offset))
            offset += size
        sequence += 1

    for number, (doc_id, ids, loss_start) in enumerate(examples):
        if not len(ids):
            continue
        held[number] = (doc_id, ids, len(ids))
        packer.add([
            Piece(number, start, min(start + limits.tokens, len(ids)), loss_start)
            for start in range(0, len(ids), limits.tokens)
        ])
        while len(packer.pool) > POOL:
            close()
        if len(rows) > 2000:
            yield _as_batch(rows)
            rows.clear()
    while packer.pool:
        close()
    yield _as_batch(rows)


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(_PACKED_NAMES)
    kinds = [pa.binary() if name == "ids" else pa.int64() for name in _PACKED_NAMES]
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=_PACKED_NAMES)
