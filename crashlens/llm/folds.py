"""Which documents a model may learn from, and bounded samples of labelled ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(parts: int, column: str = "doc_id") -> Column:
    """A document's fold from 0: the CRC-32 of its id as text, modulo ``parts``. Without id it is in fold 0."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % parts, F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, parts: int = 5) -> tuple[list[tuple[str, int]], float]:
    """Texts outside fold 0 with their 0/1 label, and the share of 1 among all such labels.

    At most ``per_class`` documents of each class are taken, by the hash of their id.  If a document has
    several labels, the largest counts.  Null labels and texts are left out.
    """
    own = (labels.where((fold(parts) != 0) & F.col(label).isNotNull())
           .groupBy(F.col("doc_id").cast("long").alias("_labelled_id")).agg(F.max(F.col(label).cast("int")).alias("_label")))
    total = {r["_label"]: r["count"] for r in own.groupBy("_label").count().collect() if r["_label"] in (0, 1)}
    chosen = [own.where(F.col("_label") == c).orderBy(F.xxhash64("_labelled_id"), "_labelled_id").limit(per_class) for c in (0, 1)]
    sample = (docs.where("text is not null").select(F.col("doc_id").cast("long").alias("_doc_id"), "text")
              .join(F.broadcast(chosen[0].union(chosen[1])), F.col("_doc_id") == F.col("_labelled_id"))
              .groupBy("_labelled_id").agg(F.min("text").alias("text"), F.first("_label").alias("label")))
    rows = sorted((r["_labelled_id"], r["text"], r["label"]) for r in sample.collect())
    return [(text, y) for _, text, y in rows], total.get(1, 0) / max(1, sum(total.values()))
