"""Ranking operators agree with a plain Python sort on generated tables with
NULL labels, NULL measures and ties."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crashlens.operators.ranking import arg_max, number_rows, rank_band, ranking_order, top_k, top_per_group

labels = st.one_of(st.none(), st.sampled_from(["A", "B", "NA", "b", "C ", "Z"]))
measures = st.one_of(st.none(), st.integers(min_value=0, max_value=5))
tables = st.lists(st.tuples(labels, measures), min_size=0, max_size=12, unique_by=lambda r: r[0])


def _order(rows):
    # measure descending, NULL last; label ascending, NULL last
    return sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0] is None, r[0] or ""))


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(tables, st.integers(min_value=1, max_value=5))
def test_top_k(spark, rows, k):
    df = spark.createDataFrame(rows, "label string, n int")
    assert [tuple(r) for r in top_k(df, k, "n", "label").collect()] == _order(rows)[:k]


@SETTINGS
@given(tables, st.integers(min_value=1, max_value=4), st.integers(min_value=0, max_value=4))
def test_rank_band(spark, rows, first, extra):
    df = spark.createDataFrame(rows, "label string, n int")
    got = [tuple(r) for r in rank_band(df, first, first + extra, "n", "label").collect()]
    assert got == _order(rows)[first - 1:first + extra]


@SETTINGS
@given(tables)
def test_arg_max(spark, rows):
    df = spark.createDataFrame(rows, "label string, n int")
    want = [(r[0],) for r in _order(rows)[:1]]
    assert [tuple(r) for r in arg_max(df, "n", "label").collect()] == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["g1", "g2", None]), labels, st.integers(0, 3)), max_size=15,
                unique_by=lambda r: (r[0], r[1])))
def test_top_per_group(spark, rows):
    df = spark.createDataFrame(rows, "g string, label string, n int")
    got = sorted((tuple(r) for r in top_per_group(df, "g", "n", "label").collect()), key=repr)
    want = []
    for g in {r[0] for r in rows}:
        best = _order([(r[1], r[2]) for r in rows if r[0] == g])[0]
        want.append((g, best[0], best[1]))
    assert got == sorted(want, key=repr)


@SETTINGS
@given(tables)
def test_number_rows(spark, rows):
    df = spark.createDataFrame(rows, "label string, n int").repartition(3)
    got = sorted((r.position, r.label, r.n) for r in number_rows(df, ranking_order("n", "label")).collect())
    assert got == [(i, *row) for i, row in enumerate(_order(rows), 1)]


def test_number_rows_with_one_frequent_key(spark):
    df = spark.range(50_000, numPartitions=6).selectExpr("IF(id % 10 = 0, id, 1) AS k")
    got = number_rows(df, [F.col("k").desc()]).collect()
    assert sorted(r.position for r in got) == list(range(1, 50_001))
    assert min(r.position for r in got if r.k == 1) == sum(r.k > 1 for r in got) + 1
