"""Operators without a SQL statement, checked against brute force on small made-up data."""

from __future__ import annotations

import math
import random

import pytest

from crashlens.functions.codes import vin_status
from crashlens.operators.components import connected_components
from crashlens.operators.quantiles import lower_quantile
from crashlens.operators.versions import latest_versions
from crashlens.schemas import CRASHES


def test_lower_quantile_matches_sorting_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = [("hot", float(rng.randint(0, 5000))) for _ in range(20000)]  # one group holds most rows, with ties
    rows += [(g, rng.random()) for g in ("a", "b") for _ in range(333)]
    rows += [(None, 1.0), (None, 2.0), ("one", 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    for q in (0.5, 0.9, 0.01):
        got = {r.g: r.x for r in lower_quantile(df, ["g"], "v", q, "x").collect()}
        by = {}
        for g, v in rows:
            by.setdefault(g, []).append(v)
        want = {g: sorted(vs)[math.ceil(q * len(vs)) - 1] for g, vs in by.items()}
        assert got == want


def _union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randint(0, 400), rng.randint(0, 400)) for _ in range(300)]
    edges += [(i, i + 1) for i in range(1000, 1100)]  # a long path needs several rounds
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    want = {k: v for k, v in _union_find([(a, b) for a, b in edges if a != b]).items()}
    assert got == want


def test_latest_versions_is_order_free_and_idempotent(spark):
    rows = [(1, 0, "a"), (1, 2, "c"), (1, 1, "b"), (2, 0, "x"), (2, 0, "x")]
    df = spark.createDataFrame(rows, "CRASH_ID long, AMEND_NBR int, CNTY_NAME string")
    once = latest_versions(df)
    again = latest_versions(once.unionByName(df.where("AMEND_NBR = 0")))
    assert sorted(map(tuple, once.collect())) == [(1, 2, "c"), (2, 0, "x")]
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, once.collect()))


def test_vin_classes(spark):
    # Made-up VINs: a well-known valid example, its copy with a wrong check
    # digit, a placeholder, letters I/O/Q, a short one, blanks.
    cases = {
        "1M8GDM9AXKP042788": "valid", " 1m8gdm9axkp042788 ": "valid", "1M8GDM9A1KP042788": "bad_check_digit",
        "11111111111111111": "placeholder", "1M8GDM9AXKP04278O": "malformed", "1M8GDM9AX": "malformed",
        "   ": "missing", None: "missing",
    }
    df = spark.createDataFrame([(k,) for k in cases], "VIN string")
    got = {r.VIN: r.s for r in df.select("VIN", vin_status("VIN").alias("s")).collect()}
    assert got == cases


def _with_narratives(spark, rows):
    """Made-up crashes from (id, narrative)."""
    return spark.createDataFrame([(i, 0, *[None] * 9, text) for i, text in rows], CRASHES)


def _similarity(a, b):
    sets = [{tuple(t[i : i + 3]) for i in range(max(1, len(t) - 2))} for t in (a.split(), b.split())]
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1])
