"""SentencePiece encoding and decoding by vectorised merge rounds.

All words that a block of texts brings along are laid out in one flat array of
symbols. In every round each word finds its best-ranked pair of neighbours and
merges the leftmost one, all words at once; merged symbols are closed up, and words
without a pair leave the array, until none is left.

Words end where no piece of the vocabulary can reach across, so merging them
apart changes nothing. A single word of hundreds of symbols, such as a long run of
spaces, would need as many rounds; it is merged pair by pair from a queue instead.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.wordhash import blocks

#: Stands for a space in pieces.
SPACE = "▁"
#: Words with more symbols are merged from a queue.
LONG_WORD = 256
#: Words kept per Python process with their ids, and the longest one kept, in letters.
CACHED_WORDS, CACHED_LETTERS = 400_000, 64
#: Letters laid out in one flat array.
BATCH_LETTERS = 1 << 20
_NO_PAIR = np.iinfo(np.int32).max
_SYMBOL_BITS = 21
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

codecs.register_error("one-mark-per-byte", lambda error: ("�", error.start + 1))


class PieceMerger:
    """Encoder and decoder of a SentencePiece BPE model with byte fallback, given as the bytes of its file."""

    def __init__(self, model: bytes):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = len(vocabulary)
        pieces = [vocabulary.id_to_piece(i) for i in range(size)]
        plain = [
            not (vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i)) for i in range(size)
        ]
        self._byte_ids = np.array([i for i in range(size) if vocabulary.is_byte(i)], np.int64)
        if len(self._byte_ids) != 256 or vocabulary.normalize(" a  b ") != "▁▁a▁▁b▁":
            raise ValueError("only BPE models with byte fallback that keep white space are supported")
        ids = {piece: i for i, piece in enumerate(pieces) if plain[i]}

        # Letters that are no pieces are symbols too, numbered after the pieces.
        self._size = size
        letters = sorted((ord(p), i) for p, i in ids.items() if len(p) == 1)
        self._letters = np.array(letters, np.int64).reshape(-1, 2)
        scores = np.array([vocabulary.get_score(i) for i in range(size)])
        self._rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        pairs, neighbours = {}, set()
        for piece, merged in ids.items():
            neighbours.update(zip(piece, piece[1:]))
            for cut in range(1, len(piece)):
                sides = [ids.get(s, size + ord(s) if len(s) == 1 else None) for s in (piece[:cut], piece[cut:])]
                if None not in sides:
                    pairs[sides[0] << _SYMBOL_BITS | sides[1]] = merged
        table = np.array(sorted(pairs.items()), np.int64).reshape(-1, 2)
        self._pairs, self._merged = table[:, 0].copy(), table[:, 1].astype(np.int32)
        self._pair_table = pairs
        self._neighbours = np.array(sorted(ord(a) << _SYMBOL_BITS | ord(b) for a, b in neighbours), np.int64)
        inner_space = any(a != SPACE and b == SPACE for a, b in neighbours)
        self._split = (lambda text: [text]) if inner_space else _WORDS.findall

        def label(i: int) -> bytes:
            if vocabulary.is_unknown(i):
                return " ⁇ ".encode()
            return b"" if vocabulary.is_control(i) else pieces[i].replace(SPACE, " ").encode()

        labels = [label(i) for i in range(size)]
        for byte, i in enumerate(self._byte_ids.tolist()):
            labels[i] = bytes([byte])
        self._labels = np.frombuffer(b"".join(labels), np.uint8)
        self._label_sizes = np.array(list(map(len, labels)))
        self._label_starts = np.cumsum(self._label_sizes) - self._label_sizes
        self._spaced = np.array([plain[i] and pieces[i].startswith(SPACE) for i in range(size)])
        self._known: dict[str, bytes] = {}

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of every text as little-endian unsigned 32-bit integers."""
        split = [self._split(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        words = set().union(*split)
        if len(self._known) > CACHED_WORDS:
            self._known.clear()
        new = [word for word in words if word not in self._known]
        found = dict(zip(new, self.encode_words(new)))
        self._known.update((word, ids) for word, ids in found.items() if len(word) <= CACHED_LETTERS)
        known = self._known if all(len(word) <= CACHED_LETTERS for word in new) else {**self._known, **found}
        return [b"".join(map(known.__getitem__, parts)) for parts in split]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word on its own, in batches of bounded size (one word at least)."""
        out: list[bytes] = []
        start = letters = 0
        for end, word in enumerate(words):
            if letters and letters + len(word) > BATCH_LETTERS:
                out += self._encode_batch(words[start:end])
                start, letters = end, 0
            letters += len(word)
        return out + self._encode_batch(words[start:]) if words else out

    def _encode_batch(self, words: list[str]) -> list[bytes]:
        letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        place = np.minimum(np.searchsorted(self._letters[:, 0], letters), len(self._letters) - 1)
        symbols = np.where(self._letters[place, 0] == letters, self._letters[place, 1], letters + self._size)
        ends = np.cumsum(list(map(len, words)))
        first = np.ones(len(letters), bool)
        first[1:] = ~_found(letters[:-1] << _SYMBOL_BITS | letters[1:], self._neighbours)[1]
        first[ends[:-1]] = True
        part = np.cumsum(first) - 1
        symbols, word = self._merge(symbols, part)

        # Letters without a piece are spelled in bytes.
        spelled = symbols >= self._size
        sizes = np.ones(len(symbols), np.int64)
        strange = symbols[spelled] - self._size
        sizes[spelled] = 1 + (strange > 0x7F) + (strange > 0x7FF) + (strange > 0xFFFF)
        ids = np.repeat(symbols, sizes)
        raw = strange.astype("<u4").tobytes().decode("utf-32-le").encode()
        ids[np.repeat(spelled, sizes)] = self._byte_ids[np.frombuffer(raw, np.uint8)]
        # Words that were cut further are put together again.
        stops = 4 * np.cumsum(sizes)[np.searchsorted(word, part[ends - 1], "right") - 1]
        data = ids.astype("<u4").tobytes()
        return [data[a:b] for a, b in zip([0, *stops.tolist()], stops.tolist())]

    def _merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge within each word until no pair remains; returns symbols and their words, in order."""
        done = []
        counts = np.bincount(word)
        if counts.max(initial=0) > LONG_WORD:
            long = counts[word] > LONG_WORD
            for i in np.flatnonzero(counts > LONG_WORD):
                merged = self._merge_from_queue(symbols[np.searchsorted(word, i) : np.searchsorted(word, i, "right")])
                done.append((merged, np.full(len(merged), i)))
            symbols, word = symbols[~long], word[~long]
        merged, rank = self._pair_up(symbols, word, np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(starts, append=len(word))
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            live = best < _NO_PAIR
            done.append((symbols[~live], word[~live]))
            symbols, word, merged, rank, best = (x[live] for x in (symbols, word, merged, rank, best))
            hits = np.flatnonzero(rank == best)
            hits = hits[np.diff(word[hits], prepend=-1) != 0]
            symbols[hits] = merged[hits]
            kept = np.ones(len(symbols), bool)
            kept[hits + 1] = False
            symbols, word, merged, rank = (x[kept] for x in (symbols, word, merged, rank))
            hits -= np.arange(len(hits))
            changed = np.concatenate((hits, hits[hits > 0] - 1))
            merged[changed], rank[changed] = self._pair_up(symbols, word, changed)
        symbols, word = (np.concatenate(side) for side in zip(*done)) if done else (symbols, word)
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _pair_up(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the symbols at ``at`` and their right neighbours merge to, and the rank of that merge."""
        right = np.minimum(at + 1, len(symbols) - 1)
        place, found = _found(symbols[at] << _SYMBOL_BITS | symbols[right], self._pairs)
        found &= (right > at) & (word[right] == word[at])
        merged = self._merged[place]
        return merged, np.where(found, self._rank[merged], _NO_PAIR)

    def _merge_from_queue(self, symbols: np.ndarray) -> np.ndarray:
        """Merge one word pair by pair, best rank first and leftmost first."""
        merged, rank = self._pair_up(symbols, np.zeros(len(symbols), np.int8), np.arange(len(symbols)))
        at = np.flatnonzero(rank < _NO_PAIR)
        row = symbols.tolist()
        queue = list(zip(rank[at].tolist(), at.tolist(), symbols[at].tolist(), symbols[at + 1].tolist(), merged[at].tolist()))
        heapq.heapify(queue)
        before, after = list(range(-1, len(row) - 1)), list(range(1, len(row) + 1))
        table, ranks = self._pair_table, self._rank
        while queue:
            _, left, a, b, made = heapq.heappop(queue)
            right = after[left]
            if row[left] != a or right >= len(row) or row[right] != b:
                continue
            row[left], row[right] = made, None
            after[left] = after[right]
            if after[left] < len(row):
                before[after[left]] = left
            for i in (before[left], left):
                if i >= 0 and after[i] < len(row):
                    pair = table.get(row[i] << _SYMBOL_BITS | row[after[i]])
                    if pair is not None:
                        heapq.heappush(queue, (int(ranks[pair]), i, row[i], row[after[i]], pair))
        return np.array([symbol for symbol in row if symbol is not None], np.int64)

    def decode(self, ids: bytes) -> str:
        """The text of ids: bytes that are not UTF-8 become one replacement character each."""
        pieces = np.frombuffer(ids, "<u4")
        sizes = self._label_sizes[pieces]
        shift = self._label_starts[pieces] - np.cumsum(sizes) + sizes
        data = self._labels[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes()
        shown = np.flatnonzero(sizes)
        # The space that encoding puts before a text is taken off again.
        start = int(len(shown) and self._spaced[pieces[shown[0]]])
        # Bytes on both sides of a control piece, which shows nothing, never form one letter.
        cuts = [start, *np.maximum(np.cumsum(sizes)[sizes == 0], start).tolist(), len(data)]
        return "".join(data[a:b].decode("utf-8", "one-mark-per-byte") for a, b in zip(cuts, cuts[1:]))


def _found(keys: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each key in a sorted table, and whether it is there."""
    place = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return place, table[place] == keys


@lru_cache(maxsize=2)
def merger(model: bytes) -> PieceMerger:
    """The encoder of a model, built once per Python process."""
    return PieceMerger(model)


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, ids) with each whole text's ids as little-endian unsigned 32-bit integers.

    No begin or end ids are added, and strings that look like control pieces are
    ordinary text. Null texts count as empty; empty texts have no ids. Repeated rows
    are encoded each on their own, and other columns are ignored.
    """
    return _per_text(docs, model_path, "doc_id long, ids binary", lambda _, encoded: [pa.array(encoded, pa.binary())])


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, text) from the result of ``encode_texts``; null ids give an empty text."""
    shared = _broadcast_model(encoded, model_path)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = merger(shared.value)
        for batch in blocks(batches, "ids"):
            texts = [machine.decode(ids or b"") for ids in batch.column("ids").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, text string")


def digest_round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every text encoded and decoded again.

    ``ids_sha256`` is taken over the decimal ids joined by commas. Odd rows are
    treated as by ``encode_texts``.
    """
    return _per_text(docs, model_path, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", _digested)


def _digested(machine: PieceMerger, encoded: list[bytes]) -> list[pa.Array]:
    counts, ids_digests, text_digests = [], [], []
    for ids in encoded:
        counts.append(len(ids) // 4)
        listed = ",".join(map(str, np.frombuffer(ids, "<u4").tolist()))
        ids_digests.append(hashlib.sha256(listed.encode()).hexdigest())
        text_digests.append(hashlib.sha256(machine.decode(ids).encode()).hexdigest())
    return [pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())]


def _broadcast_model(df: DataFrame, model_path: str):
    """The model file, which has a fixed size, for every executor."""
    with open(model_path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def _per_text(docs: DataFrame, model_path: str, schema: str, columns) -> DataFrame:
    shared = _broadcast_model(docs, model_path)
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = merger(shared.value)
        for batch in blocks(batches, "text"):
            encoded = machine.encode_all([text or "" for text in batch.column("text").to_pylist()])
            yield pa.record_batch([batch.column("doc_id"), *columns(machine, encoded)], names=names)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, schema)
