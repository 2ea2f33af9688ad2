"""Substring dedup against a plain comparison of all windows. Texts are made up for these tests."""

import hashlib
import random

import pytest

from shelfwright.llm.substring_dedup import digest_kept_words, remove_repeats


def brute(docs, window):
    words = {d: (t or "").encode().split() for d, t in docs}
    first = {}
    for d in sorted(words):
        for i in range(len(words[d]) - window + 1):
            first.setdefault(tuple(words[d][i : i + window]), d)
    out = {}
    for d, w in words.items():
        gone = set()
        for i in range(len(w) - window + 1):
            if first[tuple(w[i : i + window])] < d:
                gone.update(range(i, i + window))
        kept = [x for i, x in enumerate(w) if i not in gone]
        out[d] = (len(w), len(gone), hashlib.sha256(b" ".join(kept)).hexdigest(), kept)
    return out


def made_up_docs(seed):
    rng = random.Random(seed)
    vocab = ["the", "of", "and"] * 3 + [f"w{i}é" for i in range(40)]
    passages = [[rng.choice(vocab) for _ in range(rng.randint(5, 60))] for _ in range(8)]
    docs = []
    for d in range(120):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += rng.choice(passages) if rng.random() < 0.4 else [rng.choice(vocab) for _ in range(rng.randint(1, 30))]
        docs.append((d * 7 - 50, rng.choice([" ", "\n", " \t "]).join(words)))
    docs += [(5000 + i, docs[3][1]) for i in range(20)]
    return docs + [(9000, None), (9001, ""), (9002, " \n "), (9003, "la " * 500), (9004, "la " * 300), (9005, "x" * 50000)]


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("window", [13, 4])
def test_same_as_comparing_all_windows(spark, seed, window):
    docs = made_up_docs(seed)
    random.Random(seed).shuffle(docs)
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    got = {r[0]: tuple(r[1:]) for r in digest_kept_words(df, window).collect()}
    assert got == {d: v[:3] for d, v in brute(docs, window).items()}


def test_passage_whose_copies_lie_in_several_slices(spark):
    """Documents 0 and 5 are equal, 3 quotes them with other words around; 0 lies in a slice of its own."""
    rng = random.Random(5)
    docs = []
    for case in range(0, 400, 10):
        text = [f"w{rng.randrange(10**6)}" for _ in range(30)]
        quote = [f"a{case}", *text[5:22], f"b{case}"]
        docs += [(case, " ".join(text)), (case + 3, " ".join(quote)), (case + 5, " ".join(text))]
    slices = [[d for d in docs if d[0] % 10 == 0], [d for d in docs if d[0] % 10]]
    rows = spark.sparkContext.parallelize(slices, 2).flatMap(list)
    got = {r[0]: tuple(r[1:]) for r in digest_kept_words(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {d: v[:3] for d, v in brute(docs, 13).items()}


def test_cut_texts_keep_the_other_words_and_columns(spark):
    docs = made_up_docs(4)
    df = spark.createDataFrame(
        [(t, d, len(t or ""), f"s{d}", d) for d, t in docs] + [("one null id", None, 1, None, 0)],
        "text string, doc_id long, n_chars long, rest string, copied_blocks long",
    )
    out = remove_repeats(df)
    assert out.schema.names == df.schema.names
    rows = {r["doc_id"]: r for r in out.collect()}
    want = brute(docs, 13)
    assert len(rows) == len(docs) + 1 and rows[None]["text"] == "one null id" and rows[9000]["text"] is None
    for d, t in docs:
        assert (rows[d]["text"] or "").encode().split() == want[d][3]
        assert rows[d]["rest"] == f"s{d}" and rows[d]["copied_blocks"] == d
        if t and not want[d][1]:
            assert rows[d]["text"] == t
        assert rows[d]["n_chars"] == (None if t is None else len(rows[d]["text"]))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert digest_kept_words(empty).count() == 0 and remove_repeats(empty).count() == 0
