"""Repeated passages against comparing every pair of documents; all texts are made up for the test."""

from __future__ import annotations

import random
from itertools import count

import pytest

from crashlens.llm import repeated_passages as module
from crashlens.llm.repeated_passages import repeated_passages, without_repeats

SCHEMA = "doc_id long, text string, spans string"


def shared_words(a, b, least=50):
    """Words of b that lie in a run of at least ``least`` words found in a."""
    a, b = ((t or "").lower().split() for t in (a, b))
    runs = {tuple(a[i : i + least]) for i in range(len(a) - least + 1)}
    return {j for i in range(len(b) - least + 1) if tuple(b[i : i + least]) in runs for j in range(i, i + least)}


def corpus(seed):
    rng = random.Random(seed)
    word = count()
    new = lambda n: [f"w{next(word)}" for _ in range(n)]
    shared = [new(n) for n in (49, 50, 51, 64, 120, 300)]
    docs = []
    for i in range(60):
        parts = [new(rng.randrange(0, 90))]
        for passage in rng.sample(shared, rng.randrange(0, 3)):
            parts += [passage, new(rng.randrange(1, 60))]
        docs.append((i, " ".join(w for p in parts for w in p)))
    return [*docs, (60, docs[7][1].upper()), (61, docs[7][1])]


def test_matches_comparing_all_pairs(spark):
    docs = corpus(2)
    found = {}
    for r in repeated_passages(spark.createDataFrame([(*d, "x") for d in docs], SCHEMA)).collect():
        assert r.earlier_doc_id < r.doc_id and r.end - r.start >= 50
        found.setdefault(r.doc_id, set()).update(range(r.start, r.end))
    expected = {i: set().union(*(shared_words(a, b) for j, a in docs if j < i)) for i, b in docs}
    assert found == {i: w for i, w in expected.items() if w}


@pytest.mark.parametrize("frequent", [1, 1000])
def test_copies_that_end_in_a_common_phrase(spark, monkeypatch, frequent):
    monkeypatch.setattr(module, "FREQUENT", frequent)
    word = count()
    new = lambda n: [f"w{next(word)}" for _ in range(n)]
    phrase = new(40)
    passages = [new(10) + phrase for _ in range(40)]
    texts = [new(40) + p for p in passages] + [new(60) + phrase for _ in range(200)] + [new(40) + p for p in passages]
    docs = spark.createDataFrame([(i, " ".join(t), "x") for i, t in enumerate(texts)], SCHEMA)
    found = {tuple(r) for r in repeated_passages(docs).select("doc_id", "start", "end", "earlier_doc_id").collect()}
    assert found == {(240 + i, 40, 90, i) for i in range(40)}


def test_cut_leaves_each_passage_once(spark):
    docs = corpus(3)
    rows = without_repeats(spark.createDataFrame([(*d, "x") for d in docs], SCHEMA)).collect()
    left = {r.doc_id: r.text for r in rows}
    assert {r.spans for r in rows} == {"x"} and 61 not in left
    assert not any(shared_words(left[i], left[j]) for i in left for j in left if i < j)
    words = lambda texts: {w for t in texts for w in t.lower().split()}
    assert words(left.values()) == words(t for _, t in docs)
    untouched = [i for i, t in docs if not any(shared_words(u, t) for j, u in docs if j < i)]
    assert all(left[i] == dict(docs)[i] for i in untouched)


def test_odd_rows(spark):
    long = " ".join(f"a{i}" for i in range(70))
    rows = [(1, None), (2, ""), (3, "x " * 500), (4, "x " * 500), (None, long), (5, long), (5, long), (6, "é\n" + long + " tail  é")]
    docs = spark.createDataFrame([(*r, "s") for r in rows], SCHEMA)
    found = {(r.doc_id, r.start, r.end, r.earlier_doc_id) for r in repeated_passages(docs).collect()}
    assert (6, 1, 71, 5) in found and {x[0] for x in found} <= {4, 6}
    left = without_repeats(docs).collect()
    assert sorted((r.text for r in left if r.doc_id == 6)) == ["é\ntail  é"] and len(left) >= 7
    assert repeated_passages(docs.limit(0)).collect() == [] == without_repeats(docs.limit(0)).collect()


def test_one_id_for_different_texts(spark):
    long = " ".join(f"a{i}" for i in range(70))
    rows = [(1, long), (2, "b " + long), (2, "short"), (3, "c " + long)]
    left = without_repeats(spark.createDataFrame([(*r, "s") for r in rows], SCHEMA)).collect()
    assert sorted((r.doc_id, r.text) for r in left) == [(1, long), (2, "b " + long), (2, "short"), (3, "c ")]
