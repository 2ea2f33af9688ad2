"""Byte-pair encoding and decoding with a compiled tokenization automaton.

The automaton reads tokens and accepts exactly the tokenizations that the merge
rules produce. It starts as one state with an arc for every byte. Each merge of
``u`` and ``v`` adds a gadget: the state that ``u`` leads to is copied without
its ``v`` arc, since ``v`` may no longer follow ``u`` unmerged, and a new arc for
the merged token leads to where ``v`` led. Copies form a tree, so a missing arc
is stored once, as the range of depth-first numbers of the states below the
copy, instead of a row of arcs per state.

Words are encoded by following arcs whose labels spell the word; only one such
path exists. Decoding emits the labels of the arcs.
"""

from __future__ import annotations

import hashlib
import json
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.wordhash import blocks

#: How byte-level tokenizers split text before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Entries kept per Python process of words already encoded, and of arcs already looked up.
CACHED_WORDS, CACHED_ARCS = 400_000, 500_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class _Known(dict):
    """Results by key, worked out when first asked for; starts afresh when full."""

    def __init__(self, work, most: int):
        super().__init__()
        self.work, self.most = work, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        found = self[key] = self.work(key)
        return found


class TokenAutomaton:
    """Compiled from the JSON text of a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        letters = byte_letters()

        def spelled(token: str) -> bytes:
            return bytes(letters[c] for c in token)

        self.ids = {spelled(token): i for token, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        labels = {i: token for token, i in self.ids.items()}
        labels |= {i: content.encode() for content, i in self.special.items()}
        in_order = [labels.get(i, b"") for i in range(max(labels) + 1)]
        self._label_bytes = np.frombuffer(b"".join(in_order), np.uint8)
        self._label_ends = np.cumsum([0, *map(len, in_order)])
        self._label_sizes = np.diff(self._label_ends)
        # The longest token behind each head of four bytes saves trying longer pieces of a word.
        self._reach: dict[bytes, int] = {}
        for token in self.ids:
            self._reach[token[:4]] = max(len(token), self._reach.get(token[:4], 3))
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self._compile([(spelled(u), spelled(v)) for u, v in pairs])
        self._arcs = _Known(lambda arc: self.has_arc(arc >> 32, arc & 0xFFFFFFFF), CACHED_ARCS)
        self._words = _Known(lambda word: np.array(self.encode_word(word.encode()), "<u4").tobytes(), CACHED_WORDS)
        self._split = regex.compile(WORD_PATTERN).findall
        marks = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self._split_special = regex.compile(f"({marks})").split if marks else lambda text: [text]

    def _compile(self, merges: list[tuple[bytes, bytes]]) -> None:
        """Add one gadget per merge, then number the states depth first."""
        state = dict.fromkeys(self.ids.values(), 0)
        parent = [0]
        self.made: dict[int, tuple[int, int]] = {}
        cuts: dict[int, list[tuple[int, int]]] = {}
        for rank, (left, right) in enumerate(merges):
            u, v, merged = self.ids[left], self.ids[right], self.ids[left + right]
            parent.append(state[u])
            cuts.setdefault(v, []).append((len(parent) - 1, rank))
            state[merged] = state[v]
            state[u] = len(parent) - 1
            self.made[merged] = (u, rank)
        below = [1] * len(parent)
        for node in range(len(parent) - 1, 0, -1):
            below[parent[node]] += below[node]
        number, free = [0] * len(parent), [1] * len(parent)
        for node in range(1, len(parent)):
            up = parent[node]
            number[node] = number[up] + free[up]
            free[up] += below[node]
        self.state = {token: number[node] for token, node in state.items()}
        self.cuts = {}
        for token, nodes in cuts.items():
            ranges = sorted((number[node], number[node] + below[node], rank) for node, rank in nodes)
            self.cuts[token] = tuple(zip(*ranges))

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow in ``state``.

        An arc made by a merge was copied from the arc of the merge's left part,
        so it is missing where that arc had been cut before.
        """
        before = len(self.made)
        while True:
            cut = self.cuts.get(token)
            if cut:
                i = bisect_right(cut[0], state) - 1
                if i >= 0 and state < cut[1][i] and cut[2][i] <= before:
                    return False
            if token not in self.made:
                return True
            token, before = self.made[token]

    def encode_word(self, word: bytes) -> list[int]:
        """Token ids of one pre-split word: the only path whose labels spell it."""
        find, arcs, reach, n = self.ids.get, self._arcs, self._reach.get, len(word)
        path: list[int] = []
        ends = [0]
        dead = set()
        state, at, end = 0, 0, min(n, reach(word[:4], 3))
        while at < n:
            while end > at:
                token = find(word[at:end])
                if token is not None and end not in dead and arcs[state << 32 | token]:
                    break
                end -= 1
            if end > at:
                path.append(token)
                ends.append(end)
                state, at, end = self.state[token], end, min(n, end + reach(word[end : end + 4], 3))
            else:
                # Every prefix has one path only, so a place that leads nowhere need not be tried again.
                dead.add(at)
                path.pop()
                end = ends.pop() - 1
                state, at = self.state[path[-1]] if path else 0, ends[-1]
        return path

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        parts = self._split_special(text)
        out = [b"".join(map(self._words.__getitem__, self._split(part))) for part in parts]
        out[1::2] = [self.special[mark].to_bytes(4, "little") for mark in parts[1::2]]
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The labels of a path, joined; bytes that are not UTF-8 become replacement characters."""
        arcs = np.frombuffer(ids, "<u4")
        starts, sizes = self._label_ends[arcs], self._label_sizes[arcs]
        shift = starts - np.cumsum(sizes) + sizes
        return self._label_bytes[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def automaton(tokenizer_json: str) -> TokenAutomaton:
    """The automaton of a tokenizer, compiled once per Python process."""
    return TokenAutomaton(tokenizer_json)


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, ids) with each whole text's token ids as little-endian unsigned 32-bit integers.

    Special tokens written out in a text become their ids, and none are added.
    Null texts count as empty and have no ids.
    """
    return _per_text(docs, tokenizer_path, "doc_id long, ids binary", _encoded)


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, text) from the result of ``encode_texts``; null ids give an empty text."""
    shared = _broadcast_tokenizer(encoded, tokenizer_path)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = automaton(shared.value)
        for batch in blocks(batches, "ids"):
            texts = [machine.decode(ids or b"") for ids in batch.column("ids").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, text string")


def digest_round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every text encoded and decoded again."""
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return _per_text(docs, tokenizer_path, schema, _digested)


def _broadcast_tokenizer(df: DataFrame, tokenizer_path: str):
    """The tokenizer file's text, which has a fixed size, for every executor."""
    with open(tokenizer_path, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def _per_text(docs: DataFrame, tokenizer_path: str, schema: str, columns) -> DataFrame:
    shared = _broadcast_tokenizer(docs, tokenizer_path)
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = automaton(shared.value)
        for batch in blocks(batches, "text"):
            made = columns(machine, batch.column("text").to_pylist())
            yield pa.record_batch([batch.column("doc_id"), *made], names=names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, schema)


def _encoded(machine: TokenAutomaton, texts: list[str | None]) -> list[pa.Array]:
    return [pa.array([machine.encode(text or "") for text in texts], pa.binary())]


def _digested(machine: TokenAutomaton, texts: list[str | None]) -> list[pa.Array]:
    counts, ids_digests, text_digests = [], [], []
    for text in texts:
        ids = machine.encode(text or "")
        counts.append(len(ids) // 4)
        ids_digests.append(hashlib.sha256(ids).hexdigest())
        text_digests.append(hashlib.sha256(machine.decode(ids).encode()).hexdigest())
    return [pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())]
