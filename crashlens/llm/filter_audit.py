"""Show how text filters interact: what each would remove, in every order that they can run in.

Every document gets a mask of the filters that it fails, and Spark counts the documents
of each mask.  The orders are numbered lexicographically.  All orders that begin alike
are then neighbours, so the orders in which a mask's documents go at a given step form a
few intervals.  A mask's count is added where an interval begins and taken away where it
ends; one running sum gives the totals of all orders.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.words import slices
from crashlens.sources.tables import table_path

#: The filters: too few words, repeated words, capitals, markup signs, and copies of another document.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3

_CAPITALS = bytes(range(65, 91))
_CONTINUATION = bytes(range(128, 192))
_SIGNS = re.compile(rb"[#$%&*|]")
_COPY = 1 << FILTERS.index("E")


def _own_failures(text: bytes) -> int:
    """Mask of the filters A to D that a text fails."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    characters = len(text.translate(None, _CONTINUATION))
    return ((len(words) < MIN_WORDS) | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > MAX_CAPITALS_PERCENT * characters) << 2 | (_SIGNS.search(text) is not None) << 3)


def _check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            texts = part.column("text").fill_null("").cast(pa.binary()).to_pylist()
            yield pa.record_batch([part.column("doc_id"), part.column("part"), pa.array(map(_own_failures, texts), pa.int32()),
                                   pa.array([blake2b(text, digest_size=16).digest() for text in texts], pa.binary())], names=["doc_id", "part", "mask", "digest"])


def own_failures(docs: DataFrame, part: str = "lang") -> DataFrame:
    """``(doc_id, part, mask, digest)`` of every row: the filters A to D that it fails, and a 128-bit digest of its text.

    ``part`` is the named column as text.  A null text or part is empty; other columns are ignored.
    """
    part = F.coalesce(F.col(part).cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), part.alias("part"), "text").mapInArrow(_check, "doc_id long, part string, mask int, digest binary")


def count_masks(checked: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part, mask, ``good`` and ``toxic``, with the copy filter E in the mask.

    A copy is a document whose text one of smaller id has too, so all rows of a text's smallest id pass, as do rows
    without id.  Rows are first merged by text and id: a frequent text then leaves a few rows for each part.
    ``good`` and ``toxic`` say whether some label of the document is 1.
    """
    labels = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    kind = ["part", "mask", "good", "toxic"]
    rows = (checked.join(labels, "doc_id", "left").fillna(False, ["good", "toxic"])
            .groupBy("digest", *kind, "doc_id").agg(F.count("*").alias("n")))
    kinds = rows.groupBy("digest", *kind).agg(F.sum("n").alias("n"), F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("without_id"),
                                              F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("first"))
    kinds = kinds.withColumn("smallest", F.min("first.doc_id").over(Window.partitionBy("digest")))
    kept = F.col("without_id") + F.when(F.col("first.doc_id") == F.col("smallest"), F.col("first.n")).otherwise(0)
    split = F.explode(F.array(F.struct(F.col("mask").alias("mask"), kept.alias("n")), F.struct(F.col("mask").bitwiseOR(_COPY).alias("mask"), (F.col("n") - kept).alias("n"))))
    return (kinds.select("part", "good", "toxic", split.alias("s"))
            .groupBy("part", "s.mask", "good", "toxic").agg(F.sum("s.n").alias("n")).where("n > 0"))


def removal_intervals(n: int) -> list[tuple[int, int, int, int, int]]:
    """For every beginning of an order of ``n`` filters: its step, last filter, earlier filters as a mask, and first and last order + 1."""
    out = []
    for step in range(n):
        span = factorial(n - step - 1)
        for i, first in enumerate(permutations(range(n), step + 1)):
            out.append((step, first[-1], sum(1 << f for f in first[:-1]), i * span, (i + 1) * span))
    return out


def order_totals(masks: np.ndarray, counts: np.ndarray, n: int) -> dict[str, np.ndarray]:
    """Totals per order and step from the documents of each mask.

    ``counts`` has a row per mask and the columns all, good and toxic.  Orders are in lexicographic order.
    """
    names = ["removed", "good_lost", "toxic_lost", "redundant", "unique_fails"]
    change = np.zeros((len(names), n, factorial(n) + 1), np.int64)
    for step, last, earlier, begin, end in removal_intervals(n):
        fails = masks >> last & 1 == 1
        gone = masks & earlier != 0
        values = [*counts[fails & ~gone].sum(axis=0), counts[fails & gone, 0].sum(), counts[masks == 1 << last, 0].sum()]
        change[:, step, begin] += values
        change[:, step, end] -= values
    totals = dict(zip(names, np.cumsum(change, axis=2)[:, :, :-1].transpose(0, 2, 1), strict=True))
    totals["kept"] = counts[:, 0].sum() - np.cumsum(totals["removed"], axis=1)
    return totals


def audit(counted: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step, from counts per part, mask, good and toxic.

    ``removed`` documents go at the step, and ``kept`` are left after it; ``redundant`` ones fail its filter but went earlier; ``unique_fails``
    fail no other filter; ``good_lost`` and ``toxic_lost`` are removed ones with that label.  ``shapley`` adds up what
    the step's filter removes over all orders.  A part's group has at most four rows per mask.
    """
    orders = list(permutations(range(len(filters))))
    steps = np.array(orders)
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def expand(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        n = group["n"].to_numpy()
        counts = np.stack([n, n * group["good"].to_numpy(), n * group["toxic"].to_numpy()], axis=1)
        totals = order_totals(group["mask"].to_numpy(), counts, len(filters))
        totals["shapley"] = np.bincount(steps.ravel(), totals["removed"].ravel()).astype(np.int64)[steps]
        return pd.DataFrame({"part": key[0], "filter_order": np.repeat(["".join(filters[f] for f in order) for order in orders], len(filters)),
                             "step": np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(orders)), **{name: totals[name].ravel() for name in columns}})

    return counted.groupBy("part").applyInPandas(expand, "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in columns))


def filter_interactions_job(spark: SparkSession, root: str) -> DataFrame:
    """How the five filters interact on the documents table, for each language."""
    docs, labels = (spark.read.parquet(table_path(root, name)) for name in ("documents", "labels"))
    return audit(count_masks(own_failures(docs), labels))
