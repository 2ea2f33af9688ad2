"""Top-k search against a plain version. Vectors are made up for these tests."""

import random

import pytest

from shelfwright.llm.vector_search import top_inner_products


def brute(queries, candidates, k):
    out = set()
    for q, x in queries:
        scored = sorted((-sum(int(a) * int(b) for a, b in zip(x, y)), c) for c, y in candidates if c != q and len(x) == len(y))
        out |= {(q, i + 1, c, -s) for i, (s, c) in enumerate(scored[:k])}
    return out


@pytest.mark.parametrize("size", [20, 2**29])
def test_same_as_plain_search(spark, size):
    rng = random.Random(size)
    rows = [(i, [float(rng.randint(-size, size)) for _ in range(3)]) for i in range(300)]
    rows += [(1000 + i, [5.0, 5.0, 5.0]) for i in range(200)] + [(2000, [1.0]), (2100, [2.0]), (2200, [])]
    odd = [(3000, None), (3100, [1.0, None, 2.0]), (3200, [float("nan"), 0.0, 0.0]), (3300, [float("inf"), 0.0, 0.0]), (None, [1.0, 1.0, 1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>").repartition(4)
    queries = table.filter("vec_id % 10 = 0 or vec_id is null")
    want = brute([r for r in rows if r[0] % 10 == 0], rows, 7)
    got = top_inner_products(queries, table, 7, group_queries=15, shard_rows=20).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_repeated_queries_are_asked_once(spark):
    rows = [(i, [float(i)]) for i in range(1, 40)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    query = spark.createDataFrame([(1, [1.0])] * 3 + [(1, [2.0])], table.schema)
    assert [tuple(r) for r in top_inner_products(query, table, 5).orderBy("rank").collect()] == [(1, i + 1, 39 - i, 39 - i) for i in range(5)]


def test_few_or_no_rows(spark):
    one = spark.createDataFrame([(0, [1.0, 2.0])], "vec_id long, vector array<double>")
    assert top_inner_products(one, one).count() == 0
    assert top_inner_products(one.limit(0), one).count() == 0
    assert [tuple(r) for r in top_inner_products(one, one.selectExpr("vec_id + 1 as vec_id", "vector")).collect()] == [(0, 1, 1, 5)]
