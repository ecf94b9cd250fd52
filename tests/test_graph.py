"""Connected components against union-find, and that their plans stay small on long paths."""

import random

from syncscope.operators.graph import connected_components


def expected(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {node: root(node) for node in parent}


def test_components_match_union_find(spark):
    draw = random.Random(4)
    edges = [(draw.randrange(300), draw.randrange(300)) for _ in range(160)] + [(900, 900), (5, 5)]
    got = connected_components(spark, spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.component for r in got.collect()} == expected(edges)


def test_size_estimates_stay_small_on_a_long_path(spark):
    path = spark.range(256).selectExpr("id as a", "id + 1 as b")
    got = connected_components(spark, path)
    estimate = got._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert estimate < 10_000_000
    assert [r.component for r in got.select("component").distinct().collect()] == [0]
