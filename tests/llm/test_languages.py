"""Languages of made-up words: every language of the test has syllables of its own."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from crashlens.llm.languages import document_languages, fit, language_runs

SYLLABLES = {"aa": ["ka", "to", "mi", "re"], "bb": ["schu", "ter", "ung", "ein"], "cc": ["éa", "ñi", "oux", "re"]}
SCHEMA = "doc_id long, text string, lang string, score string"


def words(rng, language, n):
    return ["".join(rng.choices(SYLLABLES[language], k=rng.randrange(2, 5))) for _ in range(n)]


def corpus():
    rng = random.Random(8)
    return [(i, " ".join(words(rng, language, rng.randrange(5, 150))), language, "s") for i, language in enumerate(sorted(SYLLABLES) * 120)]


def test_held_out_documents_and_odd_rows(spark):
    rows = corpus()
    odd = [(900, None, "aa", "s"), (901, "12 — 34!", None, "s"), (None, "katomi toka", None, "s"), (902, "", "bb", "s"), (903, "Schuter " * 30_000, None, "s")]
    docs = spark.createDataFrame([*rows, *odd], SCHEMA)
    found = document_languages(docs, fit(docs)).withColumn("held", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in found)
    true = {r[0]: r[2] for r in rows}
    held = [r.lang_pred == true[r.doc_id] for r in found if r.held and r.doc_id in true]
    assert len(held) > 40 and sum(held) >= 0.98 * len(held)
    assert {r.doc_id: r.lang_pred for r in found if r.doc_id not in true} == {900: "und", 901: "und", None: "aa", 902: "und", 903: "bb"}


def test_words_of_mixed_text(spark):
    rng = random.Random(9)
    docs = spark.createDataFrame(corpus(), SCHEMA)
    parts = [(language, rng.randrange(8, 70)) for language in ("aa", "bb", "aa", "cc")]
    mixed = spark.createDataFrame([(1, " ".join(w for language, n in parts for w in words(rng, language, n)), None, None), (2, None, None, None)], SCHEMA)
    true = [language for language, n in parts for _ in range(n)]
    runs = sorted(tuple(r) for r in language_runs(mixed, fit(docs)).collect())
    own = [lang for _, start, end, lang in runs for _ in range(start, end)]
    assert len(own) == len(true) and sum(a == b for a, b in zip(own, true, strict=True)) >= 0.97 * len(true)


def test_without_known_languages(spark):
    docs = spark.createDataFrame([(1, "katomi", None, None)], SCHEMA)
    assert [tuple(r) for r in document_languages(docs, fit(docs)).collect()] == [(1, "und", 0.0)]
    assert language_runs(docs, fit(docs)).collect() == []
