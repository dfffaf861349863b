"""The corpus pipeline keeps what it should, also with repeated, clashing and missing ids."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

RNG = random.Random(21)


def words(n):
    """Made-up words."""
    return " ".join("".join(RNG.choice("abcdefghij") for _ in range(6)) for _ in range(n))


LONG, PASSAGE, ITEM = words(120), words(60), words(20)
NEAR = LONG.split()
NEAR[50] = "changed"
ROWS = [
    (1, LONG), (1, LONG), (2, " ".join(NEAR)), (3, LONG.upper()),  # a repeated row, a near copy and an equal one
    (4, f"{words(40)} {PASSAGE} {words(30)}"), (4, words(70)), (5, f"{words(35)} {PASSAGE}"), (None, f"{PASSAGE} {words(55)}"),  # one id for two texts, and none
    (6, f"{words(30)} {ITEM} {words(30)}"), (7, None), (8, ""), (9, "short"),
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(i, t, "en", f"own{n}") for n, (i, t) in enumerate(ROWS)], "doc_id long, text string, lang string, toxicity string")
    docs.coalesce(1).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_stages(spark, corpus, tmp_path):
    docs, stages = spark.read.parquet(f"{corpus}/documents.parquet"), dict(corpus_pipeline.STAGES)

    def run(name, docs):
        stages[name](spark, docs, corpus).write.parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))

    kept = run("toxicity", docs)
    assert sorted(kept.collect(), key=str) == sorted(docs.collect(), key=str)  # nothing is known to be toxic, and the own column stays
    kept = run("near_duplicates", kept)
    assert {r.toxicity for r in kept.collect()} == {f"own{n}" for n in range(len(ROWS)) if n not in (1, 2, 3)}
    kept = run("repeated_passages", kept)
    text = {r.toxicity: r.text for r in kept.collect()}
    whole = {f"own{n}": t for n, (_, t) in enumerate(ROWS)}
    assert text["own6"].split() == whole["own6"].split()[:35]
    assert {n: t for n, t in text.items() if n != "own6"} == {n: whole[n] for n in text if n != "own6"}
    kept = run("decontamination", kept)
    assert {r.toxicity for r in kept.collect()} == set(text) - {"own8"}
    tokens = stages["tokens"](spark, kept, corpus)
    assert tokens.count() == kept.count() and tokens.where(F.size("tokens") > 0).count() == kept.where("length(text) > 0").count()


def test_length_column_follows_the_text(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").withColumn("n_chars", F.length("text"))
    for r in corpus_pipeline.cut_repeated_passages(spark, docs, corpus).collect():
        assert r.n_chars == (None if r.text is None else len(r.text))


def test_run(spark, corpus):
    assert corpus_pipeline.run(spark, corpus).count() == len(ROWS) - 4
