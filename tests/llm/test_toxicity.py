"""Toxicity on held-out texts; all words, the abusive ones included, are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from crashlens.llm.toxicity import fit, score

INSULTS = ["grobblehead", "snivelwort", "mudgulper"]
SCHEMA = "doc_id long, text string, toxicity string"


def texts(n, seed=3):
    rng = random.Random(seed)
    part = lambda: "".join(rng.choice(["ka", "lo", "mi", "ren", "tu", "sa"]) for _ in range(rng.randrange(1, 4)))
    rows, labels = [], []
    for i in range(n):
        words, toxic = [part() for _ in range(rng.randrange(40, 200))], int(i % 4 == 0)
        for at in range(rng.randrange(20), len(words), 20) if toxic else ():
            words[at] = rng.choice(INSULTS)
        rows.append((i, " ".join(words), "old"))
        labels.append((i, toxic))
    return rows, labels


def test_held_out_accuracy_and_odd_rows(spark):
    rows, labels = texts(900)
    odd = [(5000, None, None), (5001, "", None), (None, "ka lo", None), (5002, "x" * 100_000, None)]
    docs, marks = spark.createDataFrame([*rows, *odd], SCHEMA), spark.createDataFrame([*labels, (None, 1), (7, None), (5000, 1)], "doc_id long, toxic int")
    scored = score(docs, fit(docs, marks)).withColumn("held", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0).collect()
    assert len(scored) == len(rows) + len(odd) and all(0 <= r.toxicity <= 1 for r in scored)
    held = [(r.toxicity >= 0.5) == bool(dict(labels)[r.doc_id]) for r in scored if r.held and r.doc_id is not None and r.doc_id < 5000]
    assert len(held) > 100 and sum(held) >= 0.97 * len(held)
    assert all(r.toxicity < 0.5 for r in scored if r.doc_id is None or r.doc_id >= 5000)


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame(texts(5)[0], SCHEMA)
    model = fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r.toxicity < 0.01 for r in score(docs, model).collect()) and score(docs.limit(0), model).collect() == []
