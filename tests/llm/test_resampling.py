"""Importance resampling against a plain version that takes one document at a time."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from crashlens.llm import resampling
from crashlens.llm.resampling import benchmark_like_documents_job, drawn_documents, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = [None, "", "..., !", "One", "a\x00b A", "x ÿ\x80 É é", "Ab-cD_12", "w " * 30, "w " * 30, "longword" * 900 + " end"]


def features(text, run):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return words, [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10000 for n in range(1, run + 1) for i in range(len(words) - n + 1)]


def expected(docs, target, run=1, percent=10):
    found = {i: features(text, run) for i, text in docs}
    s, t = Counter(f for _, own in found.values() for f in own), Counter(f for text in target for f in features(text, run)[1])
    all_s, all_t = sum(s.values()) + 10000, sum(t.values()) + 10000
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in s}
    out = {}
    for i, (words, own) in found.items():
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    eligible = sorted((i for i in out if len(found[i][0]) >= 20), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(eligible[: len(eligible) * percent // 100], 1):
        out[i][3] = rank
    return {i: tuple(own) for i, own in out.items()}


def rows(df):
    return {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in df.collect()}


def test_documents_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    target = [r.text for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()]
    assert rows(benchmark_like_documents_job(spark, sf0001)) == expected(docs, target)


@pytest.mark.parametrize("run", [1, 3])
def test_odd_texts_and_word_runs(spark, run, monkeypatch):
    monkeypatch.setattr(resampling, "_SEGMENT", 64)
    texts = ODD + [f"some words of text {i} repeat here and there " * 3 for i in range(60)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, rank string, n_words int").repartition(3)
    scores = resample(docs, spark.createDataFrame([("words repeat",), (None,)], "text string"), run=run, percent=30).cache()
    want = expected(list(enumerate(texts)), ["words repeat"], run, 30)
    assert rows(scores) == want
    assert {r.doc_id for r in drawn_documents(docs, scores).collect()} == {i for i, own in want.items() if own[3]}


def test_repeated_rows_without_id_are_ranked_once_each(spark):
    docs = spark.createDataFrame([(None, "w " * 25)] * 40 + [(3, "w " * 25)] * 10, "doc_id long, text string")
    found = resample(docs, docs, percent=50).collect()
    assert len(found) == 50 and sorted(r["rank"] for r in found if r["rank"]) == list(range(1, 26))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resample(empty, empty).collect() == []
