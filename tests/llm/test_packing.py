"""Packing keeps every token once and its limits. Examples are made up for these tests."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfwright.llm.packing import Limits, pack_examples, pack_texts


def check(rows, want, limits):
    """``want``: ids and loss start by example; returns the lengths of the sequences."""
    parts, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"] > 0
        parts[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
        sequences[r["sequence_id"]].append(r)
        assert r["doc_tokens"] == len(want[r["doc_id"]][0])
    for doc, (ids, _) in want.items():
        pieces = sorted(parts.pop(doc, []))
        assert [s for s, _ in pieces] == np.cumsum([0, *(len(p) for _, p in pieces)])[:-1].tolist()[: len(pieces)]
        assert sum((p for _, p in pieces), []) == ids
    assert not parts
    sizes = []
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r["offset"])
        sizes.append(0)
        for r in pieces:
            assert r["offset"] == sizes[-1]
            sizes[-1] += r["length"]
        loss = sum(max(0, r["start"] + r["length"] - max(r["start"], want[r["doc_id"]][1])) for r in pieces)
        assert sizes[-1] <= limits.tokens and len(pieces) <= limits.pieces and loss <= limits.loss_tokens
    return sizes


@pytest.mark.parametrize("limits", [Limits(), Limits(256, 4, 100), Limits(64, 64, 64)])
def test_instruction_examples(spark, limits):
    rng = random.Random(limits.tokens)
    want = {}
    for i in range(600):
        n = rng.choice([0, 1, 3, 20, 200, 1024, 3000])
        want[i] = ([rng.randrange(50000) for _ in range(n)], rng.randint(0, n))
    rows = [(i, np.array(ids, "<u4").tobytes(), loss) for i, (ids, loss) in want.items()]
    packed = pack_examples(spark.createDataFrame(rows, "doc_id long, ids binary, loss_start int").repartition(3), limits)
    sizes = check(packed.collect(), want, limits)
    assert all(n == limits.tokens or n & (n - 1) == 0 for n in sizes)


def test_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", "short", "a<|endoftext|>b", "wörd " * 5000, " " * 3000, " " * 2_000_000, "\n" * 2_000_000 + "x", "x" * 2_000_000, *[f"number {i} " * i for i in range(200)]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    library = Tokenizer.from_file(path)
    want = {i: (library.encode(t or "", add_special_tokens=False).ids + [0], 0) for i, t in enumerate(texts)}
    sizes = check(pack_texts(docs.repartition(2), path).collect(), want, Limits())
    assert sum(n == 1024 for n in sizes) >= sum(sizes) // 1024 - 2
    assert pack_texts(docs.limit(0), path).count() == 0
