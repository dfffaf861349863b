"""Connected components against union-find on small graphs, and the graphs a star test can get wrong."""

from __future__ import annotations

import random

import pytest

from crashlens.operators.components import connected_components


def union_find(edges):
    parent = {x: x for e in edges for x in e}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


def components(spark, edges):
    rows = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert len(rows) == len({r["node"] for r in rows})
    return {r["node"]: r["component"] for r in rows}


def test_leaf_with_two_centres_joins_both(spark):
    assert components(spark, [(3, 1), (3, 2)]) == {1: 1, 2: 1, 3: 1}


def test_chain(spark):
    chain = [(i, i + 1) for i in range(1, 12)]
    assert components(spark, chain) == dict.fromkeys(range(1, 13), 1)


@pytest.mark.parametrize("seed", range(3))
def test_matches_union_find(spark, seed):
    rng = random.Random(seed)
    # Many small graphs at once: each has node ids of its own.
    edges = [(g * 100 + rng.randrange(8), g * 100 + rng.randrange(8)) for g in range(40) for _ in range(rng.randrange(1, 9))]
    edges = [(a, b) for a, b in edges if a != b]
    assert components(spark, edges) == union_find(edges)
