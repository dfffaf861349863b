"""Passages of 50 words or more that occur in several documents, by a sparse suffix array.

Of every run of 35 successive word positions, only the suffix whose next 16 words hash
lowest is kept.  The choice depends on content alone, so two copies of a passage keep the
same suffixes.  Suffixes that begin alike are compared by every window of 50 words that
holds their first 16: each window is sorted among all others, so copies meet however many
documents share a part of the passage.  Overlapping matches join into one passage.

How it scales: a kept suffix carries the codes of the words around it, so texts are read
once in full and never shuffled.  Suffixes travel packed by hash range.  A task first compares its
own suffixes, and passes on only those with a window that it hasn't found in an earlier document.
Where very many suffixes begin alike, their windows travel instead, each to the range of its
own hash, so a phrase that a third of all documents share doesn't fill one task.  Each word around
a suffix has a 16-bit code; at the end of a match, two different words pass for equal once in 65,000 cases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.hash_ranges import pack, range_bits, ranges, run_starts, unpack
from crashlens.llm.words import mix, slices, split_words, window_hashes
from crashlens.sources.tables import table_path

LEAST_WORDS = 50
HEAD = 16
SPAN = LEAST_WORDS - HEAD + 1
AROUND = LEAST_WORDS - HEAD
#: A task passes on all suffixes with a head that it holds so few times.
FEW = 8
#: Suffixes with a head that so many share are sent window by window.  One document in SAMPLED is read to find these heads.
FREQUENT, SAMPLED = 1000, 16


def kept_suffixes(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word positions of the kept suffixes of all texts, and the hashes of their heads."""
    heads = window_hashes(hashes, HEAD)
    if len(heads) < SPAN:
        return np.zeros(0, np.int64), heads[:0]
    lowest, width = np.arange(len(heads), dtype=np.int32), 1
    while width < SPAN:
        step = min(width, SPAN - width)
        a, b = lowest[:-step], lowest[step:]
        lowest = np.where(heads[b] < heads[a], b, a)
        width += step
    sizes = np.diff(first)
    runs = np.maximum(sizes - LEAST_WORDS + 1, 0)
    inside = np.repeat(first[:-1] - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
    places = np.unique(lowest[inside]).astype(np.int64)
    return places, heads[places]


class Suffixes:
    """Kept suffixes with their document, position and the words around their heads, nearest first."""

    def __init__(self, heads, docs, places, left, right):
        self.heads, self.docs, self.places, self.left, self.right = heads, docs, places, left, right

    def __getitem__(self, at) -> Suffixes:
        return Suffixes(self.heads[at], self.docs[at], self.places[at], self.left[at], self.right[at])

    def __len__(self) -> int:
        return len(self.heads)

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every window of 50 words around a head: its suffix, how many words lie before the head, and its hash."""
        weights = mix(np.arange(1, 2 * AROUND + 1, dtype=np.uint64)) | np.uint64(1)
        sums = np.zeros((2, len(self), AROUND + 1), np.uint64)
        np.cumsum(self.left * weights[:AROUND], axis=1, out=sums[0, :, 1:])
        np.cumsum(self.right * weights[AROUND:], axis=1, out=sums[1, :, 1:])
        before = np.arange(AROUND + 1)
        whole = (before <= np.count_nonzero(self.left, axis=1)[:, None]) & (AROUND - before <= np.count_nonzero(self.right, axis=1)[:, None])
        owner, before = np.nonzero(whole)
        return owner, before, mix(mix(self.heads[owner] + before.astype(np.uint64)) + sums[0, owner, before] + sums[1, owner, AROUND - before])


def _short(heads: np.ndarray) -> np.ndarray:
    """Heads as they are after ``pack`` and ``unpack``."""
    return heads & ~np.uint64(0xFFFF)


def _suffixes(part: pa.RecordBatch) -> Suffixes:
    words = split_words(part.column("text"))
    places, heads = kept_suffixes(words.hashes, words.first)
    codes = np.concatenate((np.zeros(AROUND, np.uint16), (words.hashes % np.uint64(65535)).astype(np.uint16) + np.uint16(1), np.zeros(AROUND + HEAD, np.uint16)))
    owner = np.searchsorted(words.first, places, "right") - 1
    start, end = words.first[owner], words.first[owner + 1]
    steps = np.arange(AROUND)
    before, after = places[:, None] - 1 - steps, places[:, None] + HEAD + steps
    left = np.where(before >= start[:, None], codes[before + AROUND], 0).astype(np.uint16)
    right = np.where(after < end[:, None], codes[after + AROUND], 0).astype(np.uint16)
    return Suffixes(_short(heads), part.column("doc_id").to_numpy()[owner], (places - start).astype(np.int32), left, right)


def smallest_holders(windows: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each window the smallest document that holds an equal one."""
    if not len(windows):
        return docs
    order = np.argsort(windows)
    runs = run_starts(windows[order])
    out = np.empty_like(docs)
    out[order] = np.repeat(np.minimum.reduceat(docs[order], runs), np.diff(np.append(runs, len(order))))
    return out


def matches(s: Suffixes) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Find the windows that suffixes share with a smaller document.

    Returns rows (document, first word, word after the last, earlier document), one for each suffix with such
    windows, which overlap; and all other windows, as ``Suffixes.windows`` does.
    """
    owner, before, windows = s.windows()
    docs = s.docs[owner]
    holder = smallest_holders(windows, docs)
    shared = holder < docs
    rest = tuple(x[~shared] for x in (owner, before, windows))
    if not shared.any():
        return np.zeros((0, 4), np.int64), rest
    owner, before, holder = owner[shared], before[shared], holder[shared]
    at = run_starts(owner)
    each = owner[at]
    return np.column_stack((s.docs[each], s.places[each] - np.maximum.reduceat(before, at), s.places[each] + LEAST_WORDS - np.minimum.reduceat(before, at), np.minimum.reduceat(holder, at))).astype(np.int64), rest


def _count_heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, most=4 << 20):
            words = split_words(part.column("text"))
            heads, n = np.unique(_short(kept_suffixes(words.hashes, words.first)[1]), return_counts=True)
            yield pa.record_batch([pa.array(heads.view(np.int64)), pa.array(n.astype(np.int64))], names=["head", "n"])


def frequent_heads(docs: DataFrame) -> np.ndarray:
    """Heads that about ``FREQUENT`` suffixes or more share, sorted.  They decide only how suffixes travel."""
    counts = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0).mapInArrow(_count_heads, "head long, n long").groupBy("head").agg(F.sum("n").alias("n"))
    return np.sort(np.array([r["head"] for r in counts.where(F.col("n") >= FREQUENT / SAMPLED).collect()], np.int64).view(np.uint64))


def _sender(bits: int, frequent: np.ndarray):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most=4 << 20):
                s = _suffixes(part)
                if not len(s):
                    continue
                s = s[np.argsort(s.heads, kind="stable")]
                runs = run_starts(s.heads)
                held = np.repeat(np.diff(np.append(runs, len(s))), np.diff(np.append(runs, len(s))))
                common = np.isin(s.heads, frequent)
                compared = np.flatnonzero((held > 1) | common)
                found, (owner, before, windows) = matches(s[compared])
                owner = compared[owner]
                passed_on = held <= FEW
                passed_on[owner] = True
                alone = s[passed_on & ~common]
                rows = [(number, pack(alone.heads[at]), *(x[at].tobytes() for x in (alone.docs, alone.places, alone.left, alone.right)), None, None) for number, at in ranges(alone.heads, bits)]
                spread = np.flatnonzero(common[owner])
                spread = spread[np.argsort(windows[spread])]
                owner, before, windows = owner[spread], before[spread], windows[spread]
                docs, places = s.docs[owner], (s.places[owner] - before).astype(np.int32)
                rows += [(number, None, docs[at].tobytes(), places[at].tobytes(), None, None, windows[at].tobytes(), None) for number, at in ranges(windows, bits)]
                if len(found):
                    rows.append((int(found[0, 0]) % (1 << bits), *[None] * 6, found.tobytes()))
                if rows:
                    yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), [pa.int32(), *[pa.binary()] * 7], strict=True)], names=_SENT)
    return send


_SENT = ["range", "heads", "docs", "places", "before", "after", "windows", "found"]


def _match_range(group: pa.Table) -> pa.Table:
    sent = list(zip(*(group.column(c).to_pylist() for c in _SENT[1:]), strict=True))
    found = [np.frombuffer(x[6], np.int64).reshape(-1, 4) for x in sent if x[6] is not None]
    joined = lambda rows, i, kind: np.concatenate([np.frombuffer(x[i], kind) for x in rows])
    if spread := [x for x in sent if x[5] is not None]:
        docs, places = joined(spread, 1, np.int64), joined(spread, 2, np.int32)
        holder = smallest_holders(joined(spread, 5, np.uint64), docs)
        found.append(np.column_stack((docs, places, places + LEAST_WORDS, holder))[holder < docs])
    if alone := [x for x in sent if x[0] is not None]:
        heads = np.concatenate([unpack(x[0]) for x in alone])
        order = np.argsort(heads, kind="stable")
        same = np.concatenate(([False], heads[order][1:] == heads[order][:-1], [False]))
        repeated = np.zeros(len(heads), bool)
        repeated[order[same[1:] | same[:-1]]] = True
        docs, places = joined(alone, 1, np.int64)[repeated], joined(alone, 2, np.int32)[repeated]
        left, right = (joined(alone, i, np.uint16).reshape(-1, AROUND)[repeated] for i in (3, 4))
        found.append(matches(Suffixes(heads[repeated], docs, places, left, right))[0])
    found = np.concatenate(found) if found else np.zeros((0, 4), np.int64)
    return pa.table(list(found.T.copy()), names=["doc_id", "start", "end", "earlier_doc_id"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages that a document shares with one of smaller id: ``(doc_id, start, end, earlier_doc_id)``, in words from 0.

    Words are what white space parts, compared without regard to the case of A-Z.  Of documents that share a
    passage, the one with the smallest id isn't listed for it as ``doc_id``.  Rows without text or doc_id take
    no part, and rows that repeat a doc_id aren't compared with each other.  Other columns are ignored.
    """
    docs = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = (docs.mapInArrow(_sender(range_bits(docs), frequent_heads(docs)), "range int, heads binary, docs binary, places binary, before binary, after binary, windows binary, found binary")
             .groupBy("range").applyInArrow(_match_range, "doc_id long, start long, end long, earlier_doc_id long"))
    in_text = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    return (found.withColumn("opens", F.when(F.col("start") <= reached, 0).otherwise(1))
            .withColumn("passage", F.sum("opens").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "passage").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("earlier_doc_id").alias("earlier_doc_id"))
            .drop("passage"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.schema.get_field_index("text")
        words, texts, left, at = split_words(batch.column(column)), [], [], 0
        for i, (text, spans) in enumerate(zip(batch.column(column).to_pylist(), batch.column(_SPANS).to_pylist(), strict=True)):
            data = (text or "").encode()
            if spans:
                starts = [*(words.starts[words.first[i] : words.first[i + 1]] - at).tolist(), len(data)]
                kept, done = [], 0
                for start, end in sorted((x["start"], x["end"]) for x in spans):
                    kept.append(data[done : starts[start]])
                    done = starts[end]
                text = b"".join([*kept, data[done:]]).decode()
            at += len(data)
            texts.append(text)
            left.append(not spans or not text.isspace() and text != "")
        yield batch.set_column(column, "text", pa.array(texts, pa.string())).drop_columns([_SPANS]).filter(pa.array(left, pa.bool_()))


_SPANS = "_repeated_spans"


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with every repeated passage cut from all documents but the first; documents of which no word is left go.

    Only text changes; every other column is kept as it is.  An id that stands for different texts doesn't tell
    which of them holds a passage, so its rows are left whole; number the rows first where ids aren't unique.
    """
    digest = F.xxhash64("text")
    unclear = docs.groupBy("doc_id").agg(F.min(digest).alias("low"), F.max(digest).alias("high")).where("low <> high").select("doc_id")
    spans = (repeated_passages(docs).join(unclear, "doc_id", "left_anti")
             .groupBy(F.col("doc_id").alias("_cut_doc_id")).agg(F.collect_list(F.struct("start", "end")).alias(_SPANS)))
    return docs.join(spans, docs["doc_id"] == F.col("_cut_doc_id"), "left").drop("_cut_doc_id").mapInArrow(_cut, docs.schema)


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Repeated passages of the documents table."""
    return repeated_passages(spark.read.parquet(table_path(root, "documents")))
