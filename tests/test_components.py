"""Connected components against a plain union-find, on graphs made up for these tests."""

import random

import pytest

from shelfwright.operators.components import connected_components


def brute_components(vertices, edges):
    parent = {v: v for v in vertices}

    def root(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = root(a), root(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {v: root(v) for v in vertices}


def check(spark, vertices, edges):
    got = connected_components(
        spark.createDataFrame([(v,) for v in vertices], "id string"),
        spark.createDataFrame(edges, "src string, dst string"),
    ).collect()
    assert {r["id"]: r["component"] for r in got} == brute_components(vertices, edges)
    assert len(got) == len(set(vertices))


def test_shuffled_path_settles(spark):
    names = [f"studio {i:05d}" for i in range(5000)]
    random.Random(3).shuffle(names)
    check(spark, names, list(zip(names, names[1:])))


@pytest.mark.parametrize("seed", [1, 2])
def test_random_graphs_with_a_hub(spark, seed):
    rng = random.Random(seed)
    names = [f"s{i}" for i in range(600)]
    edges = [(rng.choice(names), rng.choice(names)) for _ in range(250)]
    edges += [("s77", n) for n in rng.sample(names, 150)]
    check(spark, names, edges)


def test_no_edges_and_self_links(spark):
    check(spark, ["a", "b"], [("a", "a")])
