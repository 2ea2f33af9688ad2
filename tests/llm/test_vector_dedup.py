"""Near-duplicate vectors against all pairs. Vectors are made up for these tests."""

import numpy as np

from shelfwright.llm.vector_dedup import near_duplicate_vectors


def brute(ids, rows, threshold):
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= threshold
    root = np.array(ids)
    while True:
        low = np.array([root[n].min() for n in near])
        if (low == root).all():
            return {i: (int(n.sum()) - 1, int(r), bool(i == r)) for i, n, r in zip(ids, near, root)}
        root = low


def made_up_rows(seed, n=1200, width=16):
    rng = np.random.default_rng(seed)
    rows = rng.normal(size=(n, width))
    for i in range(300, 500):
        rows[i] = rows[i - 200] + rng.normal(size=width) * 0.15
    rows[600:750] = rows[5] + rng.normal(size=(150, width)) * 0.1
    rows[800:900] = rows[6]
    return rng.permutation(n).tolist(), rows


def as_table(spark, ids, rows):
    return spark.createDataFrame([(i, r, 1) for i, r in zip(ids, rows)], "vec_id long, embedding array<double>, links int")


def test_forest_finds_what_all_pairs_find(spark):
    ids, rows = made_up_rows(1)
    want = brute(ids, rows, 0.9)
    table = as_table(spark, ids, rows.tolist())
    got = {r[0]: tuple(r[1:]) for r in near_duplicate_vectors(table, leaf_rows=100, part_rows=60).collect()}
    assert got.keys() == want.keys()
    linked = [i for i in want if want[i][0]]
    assert sum(got[i] == want[i] for i in linked) >= 0.97 * len(linked)
    assert all(got[i][0] <= want[i][0] for i in want)


def test_loose_group_with_a_third_of_all_rows_keeps_its_links(spark):
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(4500, 64))
    rows[:1500] = rows[0] / np.linalg.norm(rows[0]) + rng.normal(size=(1500, 64)) * 0.295 / 8
    want = brute(range(4500), rows, 0.9)
    table = as_table(spark, range(4500), rows.tolist())
    got = {r[0]: r[1] for r in near_duplicate_vectors(table, leaf_rows=50).collect()}
    assert sum(n for n, _, _ in want.values()) > 1_000_000
    assert sum(got.values()) >= 0.999 * sum(n for n, _, _ in want.values())
    assert all(got[i] <= want[i][0] for i in want)


def test_one_leaf_is_exact(spark):
    ids, rows = made_up_rows(2, n=1000)
    got = near_duplicate_vectors(as_table(spark, ids, rows.tolist()), leaf_rows=5000, part_rows=300).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == brute(ids, rows, 0.9)


def test_odd_rows_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [nan, 1.0], [inf, 1.0], [None, 1.0]]
    good = [[1.0, 0.0], [1e200, 0.0], [0.0, 1.0], [1.0], [2.0]]
    table = as_table(spark, range(len(odd) + len(good)), odd + good)
    table = table.union(as_table(spark, [None], [[1.0, 0.0]]))
    got = {r[0]: tuple(r[1:]) for r in near_duplicate_vectors(table).collect()}
    assert got.pop(None) == (0, None, True)
    alone = {i: (0, i, True) for i in [*range(len(odd)), 8]}
    assert got == alone | {6: (1, 6, True), 7: (1, 6, False), 9: (1, 9, True), 10: (1, 9, False)}
    assert near_duplicate_vectors(table.limit(0)).count() == 0
