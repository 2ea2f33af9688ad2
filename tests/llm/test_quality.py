"""The quality model on texts and labels made up for these tests."""

import random
import zlib

import numpy as np

from shelfwright.llm.quality import THRESHOLD, fit_additive_model, keep_good_texts, score_quality


def made_up_tables(spark, n=900):
    rng = random.Random(2)
    docs, labels = [], []
    for i in range(n):
        words = [rng.choice("alpha beta gamma delta some words that stand here".split()) + str(rng.randint(0, 9)) for _ in range(rng.randint(5, 80))]
        good = rng.random() < 0.7
        docs.append((i, " ".join(words) if good else " ### ".join(words).upper(), "x"))
        labels.append((i, int(good)))
    docs += [(n, None, "x"), (n + 1, "", "x"), (None, "no id", "x")]
    labels += [(n, None), (None, 1), (5_000_000, 1), (3, None)]
    return (
        spark.createDataFrame(docs, "doc_id long, text string, features string"),
        spark.createDataFrame(labels, "doc_id long, quality int"),
        dict(labels[:n]),
    )


def test_held_out_documents_are_told_apart(spark):
    docs, labels, truth = made_up_tables(spark)
    rows = score_quality(docs, labels).collect()
    assert len(rows) == docs.count()
    right = []
    for r in rows:
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= THRESHOLD)
        assert r["held_out"] == (r["doc_id"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0)
        if r["held_out"] and r["doc_id"] in truth:
            right.append(r["predicted"] == truth[r["doc_id"]])
    assert len(right) > 100 and np.mean(right) > 0.98
    kept = keep_good_texts(docs, labels)
    assert kept.schema == docs.schema
    assert sorted(map(str, kept.select("doc_id").toPandas()["doc_id"])) == sorted(
        map(str, docs.sparkSession.createDataFrame([(r["doc_id"],) for r in rows if r["predicted"]], "doc_id long").toPandas()["doc_id"])
    )


def test_without_labels_or_rows(spark):
    docs, labels, _ = made_up_tables(spark, 5)
    assert {r["score"] for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert score_quality(docs.limit(0), labels).count() == 0


def test_pair_tables_learn_what_single_tables_cannot():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(4000, 3))
    y = (x[:, 0] * x[:, 1] > 0).astype(float)
    model = fit_additive_model(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.85
