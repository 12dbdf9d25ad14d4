"""Connected components against union-find, and degrees."""

import random

import pytest

from quire.operators import graph


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in parent}


def _random_edges(seed, n=60, m=70):
    rnd = random.Random(seed)
    out = [(rnd.randrange(n), rnd.randrange(n)) for _ in range(m)]
    # repeats, reversed repeats and self loops as the edge table has them
    return out + [(b, a) for a, b in out[:5]] + out[:3] + [(7, 7)]


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components_match_union_find(spark, seed):
    edges = _random_edges(seed)
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["vertex"]: r["component"] for r in graph.connected_components(df).collect()}
    expected = _union_find([(a, b) for a, b in edges if a != b])
    assert got == expected


def test_degree_stats_counts(spark):
    df = spark.createDataFrame([(1, 2), (2, 1), (2, 3), (5, 6), (4, 4)], "src long, dst long")
    rows = {r["vertex"]: r for r in graph.degree_stats(df, graph.connected_components(df)).collect()}
    assert rows[2]["degree"] == 2 and rows[2]["comp_vertices"] == 3 and rows[2]["comp_edges"] == 2
    assert rows[5]["component"] == 5 and rows[6]["comp_edges"] == 1
    assert 4 not in rows


def test_long_chain_is_one_component(spark):
    df = spark.createDataFrame([(i, i + 1) for i in range(300)], "src long, dst long")
    assert {r["component"] for r in graph.connected_components(df).collect()} == {0}
