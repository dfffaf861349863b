"""The audit of filter orders against filters that are really applied one after another."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from crashlens.llm.filter_audit import audit, count_masks, filter_interactions_job, own_failures

COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failed(docs):
    """The set of failed filters of every (id, text, part) row."""
    smallest = {}
    for i, text, _ in docs:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))
    for i, text, part in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield i, part or "", {name for name, fails in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": i is not None and i > smallest[text]}.items() if fails}


def expected(docs, labels):
    good, toxic = ({i for i, *own in labels if own[k] == 1} for k in (0, 1))
    rows = list(failed(docs))
    out = {}
    for part in {p for _, p, _ in rows}:
        shapley = Counter()
        for order in permutations("ABCDE"):
            left, gone = [(i, f) for i, p, f in rows if p == part], []
            for step, name in enumerate(order, 1):
                removed = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                out[part, "".join(order), step] = [len(left), len(removed), sum(name in f for _, f in gone), sum(p == part and f == {name} for _, p, f in rows),
                                                   sum(i in good for i, _ in removed), sum(i in toxic for i, _ in removed)]
                gone += removed
                shapley[name] += len(removed)
        for order in permutations("ABCDE"):
            for step, name in enumerate(order, 1):
                out[part, "".join(order), step].append(shapley[name])
    return out


def rows(df):
    found = df.collect()
    out = {(r.part, r.filter_order, r.step): [r[c] for c in COLUMNS] for r in found}
    assert len(out) == len(found)
    return out


def test_documents_table(spark, sf0001):
    docs = [(r.doc_id, r.text, r.lang) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    labels = [(r.doc_id, r.quality, r.toxic) for r in spark.read.parquet(f"{sf0001}/labels.parquet").collect()]
    assert rows(filter_interactions_job(spark, sf0001)) == expected(docs, labels)


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(250))
    docs = [(1, None, None), (2, "", "en"), (3, long, "en"), (4, long, "de"), (4, long, "de"), (None, long, "en"), (None, None, None), (5, long + " #", "en"), (6, "É É É A", "en"),
            (7, "a b " * 200, "en"), (8, "a b " * 200, "en"), (9, long.upper(), ""), (3, long, "en"), (10, "x\x1cy " * 201, "de")]
    labels = [(3, 1, None), (3, 0, 1), (4, None, 1), (7, 1, 1), (8, 0, 1), (None, 1, 1)]
    table = spark.createDataFrame([(*row, "x", 1) for row in docs], "doc_id long, text string, lang string, part string, mask int")
    found = rows(audit(count_masks(own_failures(table), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))))
    assert found == expected(docs, labels[:-1])


def test_empty_table(spark):
    empty = own_failures(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert audit(count_masks(empty, spark.createDataFrame([], "doc_id long, quality int, toxic int"))).collect() == []
