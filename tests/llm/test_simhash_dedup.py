"""SimHash near-duplicates against a plain all-pairs version. Texts and codes are made up for these tests."""

import random

import numpy as np
import pytest
import xxhash

from shelfwright.llm import simhash_dedup
from shelfwright.llm.simhash_dedup import keep_first_copies, near_copies, near_pairs


def plain_simhash(text, k=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()
    if not words:
        return 0
    grams = [b" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64(g, seed=42).intdigest() for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def made_up_docs(seed):
    rng = random.Random(seed)
    vocab = [f"Wörd{i}" for i in range(300)]
    docs = []
    for d in range(40):
        words = [rng.choice(vocab) for _ in range(rng.randint(1, 400))]
        docs.append((d, " ".join(words)))
        for c in range(rng.randint(0, 6)):
            copy = list(words)
            copy[rng.randrange(len(copy))] = rng.choice(vocab)
            docs.append((1000 + d * 10 + c, "\n".join(copy)))
    return docs + [(5000, None), (5001, ""), (4999, " \t"), (5002, docs[0][1].upper())]


@pytest.mark.parametrize("seed", [1, 2])
def test_same_components_as_all_pairs(spark, seed):
    docs = made_up_docs(seed)
    random.Random(seed).shuffle(docs)
    df = spark.createDataFrame([(t, "x", d) for d, t in docs] + [("no id", "x", None)], "text string, code string, doc_id long")
    codes = {d: plain_simhash(t or "") for d, t in docs}
    root = {d: d for d in codes}
    changed = True
    while changed:
        changed = False
        for a in codes:
            for b in codes:
                if (codes[a] ^ codes[b]).bit_count() <= 2 and root[b] < root[a]:
                    root[a], changed = root[b], True
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_copies(df).collect()}
    assert got.pop(None)[1] is None
    assert got == {d: (f"{codes[d]:016x}", root[d]) for d in codes}
    assert len(set(root.values())) < len(root) - 20
    kept = keep_first_copies(df)
    assert kept.columns == df.columns
    assert sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None) == sorted(set(root.values()))


def test_index_search_finds_every_near_pair():
    rng = np.random.default_rng(5)
    low = np.unique(rng.integers(0, 1 << 16, 3000)).astype(np.uint64)
    codes = np.concatenate([low, low[:50] | np.uint64(7 << 40)])
    rank = codes.copy()
    for s in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(s)
    node = np.repeat([0, 3], [len(low), 50])
    order = np.lexsort((rank, node))
    codes, node = codes[order], node[order]
    a, b = near_pairs(codes, node, 2)
    differ = np.bitwise_count(codes[:, None] ^ codes[None, :])
    want = np.argwhere((differ <= 2) & (node[:, None] == node[None, :]) & np.triu(np.ones_like(differ, bool), 1))
    assert sorted(zip(a.tolist(), b.tolist())) == sorted(map(tuple, want.tolist()))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_copies(empty).count() == 0
    assert simhash_dedup.simhash("") == 0
