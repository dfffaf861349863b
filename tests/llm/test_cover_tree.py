"""Dual-tree search against comparing every pair."""

from __future__ import annotations

import math

import numpy as np
import pytest

from crashlens.llm import cover_tree
from crashlens.llm.cover_tree import nearest, whole_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def all_pairs(rows, step, k=5):
    kept = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in rows
            if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in (i for i in kept if i % step == 0):
        scores = sorted((-sum(a * b for a, b in zip(kept[q], v, strict=True)), i) for i, v in kept.items() if i != q and len(v) == len(kept[q]))
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def search(spark, rows, step, **more):
    vectors = whole_vectors(spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA))
    return sorted(tuple(r) for r in nearest(vectors, vectors.where(f"vec_id % {step} = 0"), **more).collect())


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_matches_all_pairs(spark, monkeypatch, spread):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + spread * rng.normal(size=8)).tolist()) for i in range(1500)]
    rows += [(2000 + i, rows[i % 7][1]) for i in range(60)]
    assert search(spark, rows, 50, query_block=10) == all_pairs(rows, 50)


def test_odd_rows(spark):
    rows = [(0, [1.0, 2.0]), (50, [1.0]), (1, None), (2, [None, 1.0]), (3, [math.nan, 1.0]), (4, [math.inf, 0.0]), (None, [1.0, 1.0]), (5, [-0.001, 0.5]), (6, [1.0, 2.0]), (7, []), (100, [])]
    assert search(spark, rows, 50) == all_pairs(rows, 50)
    assert search(spark, [], 50) == []
    assert search(spark, [(0, [1.0])], 50) == []


def test_repeated_query_row_counts_once(spark):
    rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), *((i, [float(i), 1.0]) for i in range(1, 9))]
    assert search(spark, rows, 50) == all_pairs(rows[1:], 50)


def test_trees_skip_pairs(monkeypatch):
    rng = np.random.default_rng(4)
    vectors = (256 * np.repeat(rng.normal(size=(20, 16)) * 5, 300, axis=0) + rng.integers(-9, 9, (6000, 16))).astype(np.int64)
    compared = []
    plain = cover_tree.Search._compare
    monkeypatch.setattr(cover_tree.Search, "_compare", lambda self, q, r: (compared.append(len(q) * len(r)), plain(self, q, r))[1])
    s = cover_tree.Search(np.arange(0, 6000, 50), vectors[::50], 5)
    s.add(np.arange(6000), vectors)
    assert sum(compared) < 0.5 * 120 * 6000


def test_vectors_without_skips_take_few_products(monkeypatch):
    vectors = np.random.default_rng(5).integers(-99, 99, (6000, 32))
    compared = []
    plain = cover_tree.Search._compare
    monkeypatch.setattr(cover_tree.Search, "_compare", lambda self, q, r: (compared.append(len(q) * len(r)), plain(self, q, r))[1])
    s = cover_tree.Search(np.arange(0, 6000, 10), vectors[::10], 5)
    s.add(np.arange(6000), vectors)
    assert len(compared) < sum(compared) / 500


def test_repeated_vector_matches_each_time(spark):
    rows = [(0, [1.0, 2.0]), (1, [3.0, 1.0]), (1, [3.0, 1.0]), (2, [1.0, 1.0]), (1, [0.0, 1.0]), (None, [9.0, 9.0]), (3, None)]
    one = 256 * 256
    assert search(spark, rows, 50) == [(0, 1, 1, 5 * one), (0, 2, 1, 5 * one), (0, 3, 2, 3 * one), (0, 4, 1, 2 * one)]
