"""Analytics checked against brute-force versions on whole tables and odd rows."""

import random
import re
from itertools import combinations

from pyspark.sql import functions as F

from shelfwright import jobs
from shelfwright.operators.components import connected_components
from shelfwright.operators.similarity import near_duplicate_pairs, similar_pairs
from shelfwright.plans import analytics, reports
from shelfwright.plans.catalog import clean_catalog
from shelfwright.sources.tables import read_game_docs


def union_find_groups(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_on_a_long_chain(spark):
    n = 300
    vertices = spark.createDataFrame([(f"v{i:04d}",) for i in range(n)] + [("lonely",)], "id string")
    edges = spark.createDataFrame([(f"v{i:04d}", f"v{i + 1:04d}") for i in range(n - 1)], "src string, dst string")
    got = {r.id: r.component for r in connected_components(vertices, edges).collect()}
    assert set(got.values()) == {"v0000", "lonely"}


def test_studio_groups_match_union_find(spark, tables):
    clean = clean_catalog(read_game_docs(spark, tables)).select("developer", "publisher").collect()

    def studio(x):
        return x is not None and re.search(r"\S", x) is not None

    nodes = {x for r in clean for x in (r.developer, r.publisher) if studio(x)}
    edges = [(r.developer, r.publisher) for r in clean if studio(r.developer) and studio(r.publisher)]
    expected = union_find_groups(nodes, edges)
    got = {r.studio: (r.group_id, r.group_size) for r in jobs.studio_groups(spark, tables).collect()}
    assert got == expected


def shingles(text, k=3):
    words = [w for w in re.split(r"[^\w]+|_", text.lower()) if w]
    if len(words) < 10:
        return None
    return {" ".join(words[i:i + k]) for i in range(len(words) - k + 1)}


def test_near_duplicates_against_all_pairs(spark, tables):
    docs = read_game_docs(spark, tables).select("doc_id", "description").collect()
    sets = {d.doc_id: shingles(d.description) for d in docs if d.description is not None}
    sets = {k: v for k, v in sets.items() if v}
    exact = {}
    for a, b in combinations(sorted(sets), 2):
        exact[(a, b)] = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    # Representative of a group of identical sets: its smallest id.
    rep = {}
    for doc in sorted(sets):
        rep.setdefault(frozenset(sets[doc]), doc)
    rep_of = {doc: rep[frozenset(sets[doc])] for doc in sets}
    got = {(r.doc_a, r.doc_b): r.similarity for r in jobs.near_duplicate_links(spark, tables).collect()}
    for (a, b), j in exact.items():
        if j < 0.9:
            continue
        ra, rb = sorted((rep_of[a], rep_of[b]))
        if ra == rb:
            assert all(d == ra or (ra, d) in got for d in (a, b))
        else:
            assert (ra, rb) in got
            assert all(d == rep_of[d] or (rep_of[d], d) in got for d in (a, b))
    for pair, sim in got.items():
        assert exact[pair] >= 0.7
        assert abs(exact[pair] - sim) <= 0.05
    assert len(got) <= len(sets) + sum(1 for j in exact.values() if j >= 0.7)


def test_many_similar_texts_need_few_links(spark):
    # Made-up texts of 100 words: each of a group differs from the others in one word.
    rows = []
    for group, size in enumerate((200, 100, 5)):
        words = [f"g{group}w{i}" for i in range(100)]
        rows += [(f"{group}-{i:03d}", " ".join([*words[:50], f"own{i}", *words[51:]])) for i in range(size)]
    docs = spark.createDataFrame(rows, "doc_id string, description string")
    links = near_duplicate_pairs(docs, "doc_id", "description").collect()
    assert len(links) < 3 * len(rows) and min(r.similarity for r in links) >= 0.8
    groups = union_find_groups([r[0] for r in rows], [(r.doc_a, r.doc_b) for r in links])
    assert {g for g, _ in groups.values()} == {"0-000", "1-000", "2-000"}


def test_close_sets_stay_connected(spark):
    # Sets around a few centres at every distance, all in one bucket.
    rng = random.Random(4)
    sets = {}
    for i in range(240):
        centre = range(100 * (i % 3), 100 * (i % 3) + 60)
        sets[f"{i:03d}"] = sorted({f"{x if rng.random() > rng.choice([0.01, 0.05, 0.15]) else rng.randrange(1000, 1200)}" for x in centre})
    table = spark.createDataFrame(list(sets.items()), "id string, shingles array<string>")
    banded = table.select("id", F.lit(1).alias("band"), F.lit(7).alias("bucket"))
    links = {(r.doc_a, r.doc_b): r.similarity for r in similar_pairs(banded, table, 0.8).collect()}
    exact = {(a, b): len(set(sets[a]) & set(sets[b])) / len(set(sets[a]) | set(sets[b])) for a, b in combinations(sorted(sets), 2)}
    assert all(abs(exact[pair] - s) < 1e-9 and s >= 0.8 for pair, s in links.items())
    groups = union_find_groups(list(sets), list(links))
    near = [pair for pair, s in exact.items() if s >= 0.9]
    assert len(near) > 100 and all(groups[a] == groups[b] for a, b in near)


def test_near_duplicates_on_odd_rows(spark):
    # Made-up descriptions: an exact copy, a one-word edit, a short text and a NULL.
    base = " ".join(f"word{i}" for i in range(40))
    rows = [("a", base), ("b", base), ("c", base.replace("word20", "changed")), ("d", "too short"), ("e", None),
            ("f", " ".join(f"other{i}" for i in range(40)))]
    df = spark.createDataFrame(rows, "doc_id string, description string")
    got = {(r.doc_a, r.doc_b): r.similarity for r in near_duplicate_pairs(df, "doc_id", "description").collect()}
    assert got[("a", "b")] == 1.0
    assert ("a", "c") in got and ("b", "c") not in got
    assert all("d" not in p and "e" not in p and "f" not in p for p in got)


def test_review_model_beats_or_matches_majority(spark, tables):
    rows = analytics.review_model_rows(read_game_docs(spark, tables)).filter(F.col("trainable"))
    train, test = rows.randomSplit([0.7, 0.3], seed=7)
    model = analytics.fit_review_model(train.withColumn("trainable", F.lit(True)))
    scored = model.transform(test)
    total = scored.count()
    correct = scored.filter(F.col("prediction") == F.col("label")).count()
    majority = train.groupBy("raw_review").count().orderBy(F.desc("count")).first()["raw_review"]
    baseline = test.filter(F.col("raw_review") == majority).count()
    assert total > 0 and correct >= baseline - 0.05 * total


def test_approximate_reports_within_bounds(spark, tables):
    clean = clean_catalog(read_game_docs(spark, tables))
    est = {r.game_tag: r for r in reports.approx_distinct_studios_per_tag(clean).collect()}
    rows = clean.select("game_tag", "developer", "publisher").collect()
    exact = {}
    for r in rows:
        exact.setdefault(r.game_tag, set()).update(x for x in (r.developer, r.publisher) if x is not None)
    for tag, studios in exact.items():
        e, n = est[tag].est_studios, len(studios)
        assert abs(e - n) <= (1 if n < 20 else 0.05 * n)
    q = reports.approx_price_quantiles_by_tag(clean).collect()
    prices = {}
    for r in clean.select("game_tag", "final_price_number_discount").collect():
        if r.final_price_number_discount is not None:
            prices.setdefault(r.game_tag, []).append(r.final_price_number_discount)
    for r in q:
        values = sorted(prices[r.game_tag])
        n = len(values)
        assert r.n_priced == n and r.p25 <= r.p50 <= r.p75
        for p, target in ((r.p25, 0.25), (r.p50, 0.5), (r.p75, 0.75)):
            lo = sum(v < p for v in values) + 1
            hi = sum(v <= p for v in values)
            assert p in values
            tol = max(1, 0.01 * n)
            assert lo - tol <= target * n <= hi + tol
