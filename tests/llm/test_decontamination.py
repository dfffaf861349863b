"""Leaked benchmark items against a direct comparison of every window; all texts are made up for the test."""

from __future__ import annotations

import random
from collections import Counter
from itertools import count

from crashlens.llm.decontamination import leaked_items, without_leaks

DOCS, ITEMS = "doc_id long, text string, item_id string", "item_id long, text string, doc_id string"


def similarity(a, b):
    k = min(5, len(a))
    x, y = (Counter(tuple(t[i : i + k]) for i in range(len(t) - k + 1)) for t in (a, b))
    return sum((x & y).values()) / max(1, sum((x | y).values()))


def test_finds_whole_and_edited_items(spark):
    rng, number = random.Random(4), count()
    new = lambda n: [f"w{next(number)}" for _ in range(n)]
    items = [new(n) for n in (3, 5, 8, 13, 21, 40, 75, 120, 300)]
    docs, expected = [], set()
    for i in range(90):
        words, item = new(rng.randrange(200)), rng.randrange(len(items))
        passage = list(items[item])
        for _ in range(rng.randrange(4)):
            passage[rng.randrange(len(passage))] = f"e{next(number)}"
        docs.append((i, " ".join([*words, *passage, *new(30)]), "x"))
        if similarity(items[item], passage) >= 0.8:
            expected.add((i, item))
    docs += [(100, "! ".join(items[5]).upper(), "x"), (101, None, "x"), (102, "", "x"), (None, " ".join(items[4]), "x"), (103, " ".join(items[3] + items[3]), "x")]
    expected |= {(100, 5), (None, 4), (103, 3)}
    table = spark.createDataFrame(docs, DOCS)
    benchmark = spark.createDataFrame([*((i, " ".join(x), "y") for i, x in enumerate(items)), (20, None, "y"), (21, "", "y"), (None, "w1", "y")], ITEMS)
    found = leaked_items(table, benchmark).collect()
    pairs = {(r.doc_id, r.item_id) for r in found}
    assert pairs <= expected and len(pairs) >= 0.98 * len(expected)
    assert [(r.start, r.end) for r in found if r.doc_id == 103] == [(0, 13), (13, 26)]
    kept = {r.doc_id for r in without_leaks(table, benchmark).collect()}
    assert kept == {d[0] for d in docs} - {d for d, _ in pairs}
    assert leaked_items(table, benchmark.limit(0)).collect() == [] == leaked_items(table.limit(0), benchmark).collect()


def test_finds_every_similar_edit_of_all_lengths(spark):
    number = count()
    new = lambda n: [f"w{next(number)}" for _ in range(n)]
    items = {n: new(n) for n in range(5, 61)}
    docs, expected = [], set()
    for n, item in items.items():
        for changed in [(), *((i,) for i in range(n)), *((i, n - 1 - j) for i in range(3) for j in range(3))]:
            passage = [f"e{next(number)}" if i in changed else w for i, w in enumerate(item)]
            if similarity(item, passage) >= 0.8:
                expected.add((len(docs), n))
                docs.append((len(docs), " ".join([*new(20), *passage, *new(20)]), "x"))
    benchmark = spark.createDataFrame([(n, " ".join(x), "y") for n, x in items.items()], ITEMS)
    assert {(r.doc_id, r.item_id) for r in leaked_items(spark.createDataFrame(docs, DOCS), benchmark).collect()} == expected
