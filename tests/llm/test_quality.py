"""Quality on held-out texts that the test makes up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from crashlens.llm.quality import fit, score

SCHEMA = "doc_id long, text string, quality string"


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(800):
        words = ["".join(rng.choices("abdeimnorstu", k=rng.randrange(1, 9))) for _ in range(rng.randrange(20, 400))]
        if bad := i % 3 == 0:
            at = rng.randrange(len(words) - 15)
            words[at : at + 15] = [f"{w.upper()}!!" for w in words[at : at + 15]]
        rows.append((i, " ".join(words), "old"))
        labels.append((i, int(not bad)))
    odd = [(5000, None, None), (5001, "", None), (None, "so it is", None), (5002, "x" * 200_000, None)]
    docs = spark.createDataFrame([*rows, *odd], SCHEMA)
    marks = spark.createDataFrame([*labels, (None, 1), (3, None), (5000, 1)], "doc_id long, quality int")
    scored = score(docs, fit(docs, marks)).withColumn("held", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0).collect()
    assert len(scored) == len(rows) + len(odd) and all(0 <= r.quality <= 1 for r in scored)
    held = [(r.quality >= 0.5) == bool(dict(labels)[r.doc_id]) for r in scored if r.held and r.doc_id is not None and r.doc_id < 5000]
    assert len(held) > 100 and sum(held) >= 0.95 * len(held)


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b", None)], SCHEMA)
    network = fit(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.quality for r in score(docs, network).collect()] == [0.5] and score(docs.limit(0), network).collect() == []
