"""Draw documents that resemble a target text collection, by importance resampling.

Both collections are described by how often each hash bucket of word runs occurs.  A
document weighs more the likelier its buckets are in the target than in the corpus, and
random noise from its id turns the highest weights into a weighted draw without
replacement.

The texts of a batch are joined with separators and one regular expression finds the
words of them all.  The separators' positions then tell which document a word is in, so
runs across two documents are left out before the buckets are counted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.words import slices
from crashlens.operators.ranking import number_rows
from crashlens.session import work_dir
from crashlens.sources.tables import table_path

BUCKETS = 10_000
RUN = 1
SEED = 2024
PERCENT = 10
MIN_WORDS = 20

#: A byte that UTF-8 never uses, so no text holds it.
_BREAK = b"\xff"
#: Lower-cased letters, digits and everything outside ASCII; or a break between texts.
_WORD = re.compile(rb"[0-9a-z\x80-\xfe]+|\xff")
_GAP = re.compile(rb"[^0-9a-z\x80-\xfe]")
_SEGMENT = 4 << 20
_REMEMBERED = 1_000_000


class _Buckets(dict):
    """The bucket of each word; -1 for the break between texts."""

    def __init__(self, buckets: int):
        super().__init__({_BREAK: -1})
        self.buckets = buckets

    def __missing__(self, word: bytes) -> int:
        self[word] = bucket = crc32(word) % self.buckets
        return bucket


def _segments(joined: bytes) -> Iterator[list[bytes]]:
    """The words and breaks of joined texts, from one part after another; no part ends inside a word."""
    at = 0
    while at < len(joined):
        gap = _GAP.search(joined, at + _SEGMENT)
        to = gap.start() if gap else len(joined)
        yield _WORD.findall(joined, at, to)
        at = to


def _features(texts: pa.Array, known: _Buckets, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of up to ``run`` words, the text that each is in, and each text's number of words."""
    joined = _BREAK.join([*texts.fill_null("").cast(pa.binary()).to_pylist(), b""]).lower()
    words: list[bytes] = []
    found = []
    for some in _segments(joined):
        found.append(np.fromiter(map(known.__getitem__, some), np.int32, len(some)))
        if run > 1:
            words += [x for x in some if x != _BREAK]
    found = np.concatenate(found)
    breaks = np.flatnonzero(found < 0)
    ends = breaks - np.arange(len(breaks))
    single = found[found >= 0]
    owner = np.searchsorted(ends, np.arange(len(single)), "right")
    buckets, owners = [single], [owner]
    for n in range(2, run + 1):
        runs = np.fromiter((crc32(b" ".join(words[i : i + n])) % known.buckets for i in range(len(words) - n + 1)), np.int32)
        inside = owner[: len(runs)] == owner[n - 1 :]
        buckets.append(runs[inside])
        owners.append(owner[: len(runs)][inside])
    return np.concatenate(buckets), np.concatenate(owners), np.diff(ends, prepend=0)


def _batches(batches: Iterator[pa.RecordBatch], buckets: int, run: int):
    known = _Buckets(buckets)
    for batch in batches:
        for part in slices(batch):
            if len(known) > _REMEMBERED:
                known = _Buckets(buckets)
            yield part, *_features(part.column("text"), known, run)


def count_buckets(texts: DataFrame, buckets: int = BUCKETS, run: int = RUN) -> np.ndarray:
    """How many runs of 1 to ``run`` words of the ``text`` column fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for _, found, _, _ in _batches(batches, buckets, run):
            total += np.bincount(found, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target than in the corpus, rounded down."""
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([floor(1000 * log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)])


def weigh(docs: DataFrame, gain: np.ndarray, run: int = RUN) -> DataFrame:
    """``(doc_id, n_words, n_features, weight)``: each document's mean gain, rounded down; 0 without words."""
    def weigh_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found, owner, n_words in _batches(batches, len(gain), run):
            n = np.bincount(owner, minlength=part.num_rows)
            total = np.bincount(owner, gain[found], part.num_rows).astype(np.int64)
            yield pa.record_batch([part.column("doc_id"), pa.array(n_words), pa.array(n), pa.array(total // np.maximum(n, 1))],
                                  names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(weigh_batches, "doc_id long, n_words long, n_features long, weight long")


def draw(weighted: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Add ``score`` and ``rank``: the place in the draw, null for documents that weren't drawn.

    ``percent`` of the documents with at least ``min_words`` words are drawn, rounded down.  The noise depends only on
    ``seed`` and the document's id.  Equal scores go to the smaller id; a null id counts as empty text and comes last.
    """
    spark, path = weighted.sparkSession, work_dir(weighted.sparkSession, "resampling")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    weighted.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))).write.parquet(path)
    scored = spark.read.parquet(path)
    eligible = F.col("n_words") >= min_words
    drawn = scored.where(eligible).count() * percent // 100
    numbered = number_rows(scored, [eligible.desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()], "rank")
    return numbered.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED,
             buckets: int = BUCKETS, run: int = RUN) -> DataFrame:
    """Draw from ``docs`` (doc_id, text) by likeness to the texts of ``target``.

    Returns one row per row of ``docs``: ``(doc_id, n_words, n_features, weight, score, rank)``.  Null texts have no
    words; repeated rows are drawn separately; other columns are ignored.  ``drawn_documents`` has the drawn rows.
    """
    gain = gains(count_buckets(docs, buckets, run), count_buckets(target, buckets, run))
    return draw(weigh(docs, gain, run), percent, min_words, seed)


def drawn_documents(docs: DataFrame, scores: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id was drawn."""
    return docs.join(scores.where("rank is not null").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def benchmark_like_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Draw a tenth of the documents table by likeness to the benchmark's texts."""
    docs, target = (spark.read.parquet(table_path(root, name)) for name in ("documents", "benchmark"))
    return resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
