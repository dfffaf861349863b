"""Find benchmark items that leaked into documents, with SimHash fingerprints of item-sized windows.

Every item is fingerprinted by its first, middle and last shingles, as many as fit one of a
few window sizes, and by windows of which any edit that leaves it similar enough spares one.  In a document, the window of each size at each word gets a fingerprint
in the same way, from sums over ever longer runs of its shingles' hash bits.  A table over each 16-bit
block of the items' fingerprints, with every value one bit away, finds all items whose
fingerprint lies within 7 bits: at least one of the four blocks then differs by one bit at
most.  Spared windows are looked up by their whole fingerprint.  The passage around each hit is then compared with the whole item, shingle by
shingle, each weighted by how often it occurs.

How it scales: documents are read once and neither shuffled nor grouped, however many
share a passage.  Items are broadcast in blocks of limited number; each block is a pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.words import PUNCTUATION, slices, split_words, window_hashes
from crashlens.sources.tables import table_path

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
RADIUS = 7
ITEMS_AT_ONCE = 50_000
#: Window sizes in shingles: powers of two, and half as much again.
SIZES = np.array([1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64, 96, 128, 192])
#: A similar passage lacks one in nine of an item's shingles at most.  A word changed inside an item changes five
#: shingles, so only an item of 45 or more can have one; of its shingles, 20 in a row are then as they were, and hold
#: one of the windows of 16 that begin at every fifth.  A shorter item can only be changed at its ends.
_LOST, _EDITED, _WINDOW, _STEP = 9, 45, 16, 5
_BLOCKS = 4
_SHINGLES_AT_ONCE = 1 << 14
_LEAKS = "doc_id long, item_id long, start long, end long, similarity double"


def fingerprints(shingles: np.ndarray, sizes) -> Iterator[np.ndarray]:
    """For each window size, in rising order, the SimHash of the window at every shingle: each bit as most of its shingles have it."""
    width, ones = 1, np.unpackbits(shingles.view(np.uint8)).reshape(-1, 64)
    half = ones
    for size in sizes:
        while 2 * width <= size:
            half, ones, width = ones, ones[:-width] + ones[width:], 2 * width
        # Any other size is half as large again as a power of two.
        counts = ones if size == width else ones[: -(width // 2)] + half[width:]
        yield np.packbits(counts > size // 2).view(np.uint64)


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two lists of shingles, each weighted by its number of occurrences."""
    values, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    in_a, in_b = np.bincount(at[: len(a)], minlength=len(values)), np.bincount(at[len(a) :], minlength=len(values))
    return float(np.minimum(in_a, in_b).sum() / max(1, np.maximum(in_a, in_b).sum()))


class BlockIndex:
    """Fingerprints of one window size, found by any block of 16 bits that differs by one bit at most."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        near = np.concatenate(([0], 1 << np.arange(16))).astype(np.uint16)
        self.tables = []
        for block in prints.view(np.uint16).reshape(-1, _BLOCKS).T:
            values = (block[:, None] ^ near).ravel()
            order = np.argsort(values, kind="stable")
            first = np.searchsorted(values[order], np.arange(65537)).astype(np.int32)
            self.tables.append((first, np.diff(first), order // len(near)))

    def search(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (window, fingerprint) that differ by ``RADIUS`` bits at most."""
        found = []
        for block, (first, counts, prints) in zip(windows.view(np.uint16).reshape(-1, _BLOCKS).T, self.tables, strict=True):
            count = counts[block]
            at = np.flatnonzero(count)
            count = count[at]
            ends = np.cumsum(count)
            each = prints[np.repeat(first[block[at]] - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)]
            at = np.repeat(at, count)
            near = np.bitwise_count(windows[at] ^ self.prints[each]) <= RADIUS
            found.append(at[near] * len(self.prints) + each[near])
        pairs = np.unique(np.concatenate(found))
        return pairs // len(self.prints), pairs % len(self.prints)


class EqualIndex:
    """Fingerprints of one window size, found by equal ones."""

    def __init__(self, prints: np.ndarray):
        self.order = np.argsort(prints, kind="stable")
        self.prints = prints[self.order]
        self.known = np.zeros(1 << 20, bool)
        self.known[prints >> np.uint64(44)] = True

    def search(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (window, fingerprint) that are equal."""
        at = np.flatnonzero(self.known[windows >> np.uint64(44)])
        low, high = (np.searchsorted(self.prints, windows[at], side) for side in ("left", "right"))
        count = high - low
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(at, count), self.order[np.repeat(low, count) + within]


def spared_windows(n: int) -> list[tuple[int, int]]:
    """(size, offset) of windows of an item of ``n`` shingles, one of which is whole in every similar passage."""
    if n >= _EDITED:
        return [(_WINDOW, offset) for offset in range(0, n - _WINDOW + 1, _STEP)]
    size = int(SIZES[np.searchsorted(SIZES, n - 2 * (n // _LOST), "right") - 1])
    return [(size, (n - size) // 2)]


@dataclass
class Items:
    """Benchmark items that have shingles of one length, with an index for each window size in use."""

    words: int
    ids: list[int]
    shingles: list[np.ndarray]
    indexes: dict[int, list[tuple[BlockIndex | EqualIndex, np.ndarray, np.ndarray]]]

    def leaks(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
        """(text, item id, first word, word after the last, similarity) of every leaked item in some texts' word hashes."""
        grams = window_hashes(hashes, self.words)
        widest = max(self.indexes)
        hits = []
        for at in range(0, len(grams), _SHINGLES_AT_ONCE):
            some = grams[at : at + _SHINGLES_AT_ONCE + widest - 1]
            for (size, indexes), windows in zip(self.indexes.items(), fingerprints(some, self.indexes), strict=True):
                for index, item, offset in indexes:
                    places, prints = index.search(windows[:_SHINGLES_AT_ONCE])
                    places = places + at
                    text = np.searchsorted(first, places, "right") - 1
                    inside = places + size + self.words - 1 <= first[text + 1]
                    hits.append(np.column_stack((text, item[prints], places - offset[prints]))[inside])
        best: dict[tuple[int, int], list] = {}
        for text_, i, place in sorted(set(map(tuple, np.concatenate(hits).tolist()))) if hits else ():
            own = self.shingles[i]
            a, b = max(place, int(first[text_])), min(place + len(own), int(first[text_ + 1]) - self.words + 1)
            similarity = weighted_similarity(own, grams[a:b])
            if similarity >= LEAST_SIMILARITY:
                best.setdefault((text_, i), []).append((-similarity, a - int(first[text_]), b - int(first[text_]) + self.words - 1))
        for (text_, i), passages in sorted(best.items()):
            kept: list[tuple[int, int]] = []
            for negative, a, b in sorted(set(passages)):
                if all(b <= x or y <= a for x, y in kept):
                    kept.append((a, b))
                    yield text_, self.ids[i], a, b, -negative


def prepare(ids: list[int], texts: list[str]) -> list[Items]:
    """Index benchmark items by their shingles; an item of fewer than five words is one shingle, one without words is left out."""
    words = split_words(pa.array(texts, pa.string()), PUNCTUATION)
    by_length: dict[int, list[int]] = {}
    for i, n in enumerate(np.diff(words.first).tolist()):
        if n:
            by_length.setdefault(min(n, SHINGLE_WORDS), []).append(i)
    out = []
    for length, items in by_length.items():
        shingles = [window_hashes(words.hashes[words.first[i] : words.first[i + 1]], length) for i in items]
        by_size: dict[int, dict[type, list[tuple[int, int, int]]]] = {}
        for k, own in enumerate(shingles):
            size = int(SIZES[np.searchsorted(SIZES, len(own), "right") - 1])
            near = {(size, offset) for offset in (0, (len(own) - size) // 2, len(own) - size)}
            for kind, windows in ((BlockIndex, sorted(near)), (EqualIndex, spared_windows(len(own)))):
                for size in sorted({size for size, _ in windows}):
                    prints = next(fingerprints(own, [size]))
                    by_size.setdefault(size, {}).setdefault(kind, []).extend((int(prints[offset]), k, offset) for _, offset in windows)
        indexes = {}
        for size, kinds in sorted(by_size.items()):
            indexes[size] = []
            for kind, rows in kinds.items():
                prints, item, offset = zip(*rows, strict=True)
                indexes[size].append((kind(np.array(prints, np.uint64)), np.array(item), np.array(offset)))
        out.append(Items(length, [ids[i] for i in items], shingles, indexes))
    return out


def _item_blocks(benchmark: DataFrame) -> Iterator[list[Items]]:
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    blocks = -(-items.count() // ITEMS_AT_ONCE)
    for i in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).collect()
        yield prepare([r["item_id"] for r in rows], [r["text"] for r in rows])


def _leaks(prepared: list[Items], texts: pa.Array) -> list[tuple]:
    words = split_words(texts, PUNCTUATION)
    return [leak for items in prepared for leak in items.leaks(words.hashes, words.first)]


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, start, end, similarity)`` for every benchmark item found in a document, in words from 0.

    Words are compared without punctuation and without regard to the case of A-Z.  ``docs`` has doc_id and
    text, ``benchmark`` item_id and text; others are ignored.  Null and wordless texts on either side match
    nothing.  A document that holds an item several times has a row for each; repeated rows each have theirs.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = docs.sparkSession.createDataFrame([], _LEAKS)
    for prepared in _item_blocks(benchmark):
        held = docs.sparkSession.sparkContext.broadcast(prepared)

        def find(batches, held=held):
            for batch in batches:
                for part in slices(batch):
                    if rows := _leaks(held.value, part.column("text")):
                        text, item, start, end, similarity = zip(*rows, strict=True)
                        yield pa.record_batch([part.column("doc_id").take(pa.array(text)), *map(pa.array, (item, start, end, similarity))], names=["doc_id", "item_id", "start", "end", "similarity"])

        found = found.union(docs.mapInArrow(find, _LEAKS))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item; nothing else changes."""
    for prepared in _item_blocks(benchmark):
        held = docs.sparkSession.sparkContext.broadcast(prepared)

        def clean(batches, held=held):
            for batch in batches:
                for part in slices(batch):
                    kept = np.ones(part.num_rows, bool)
                    kept[[leak[0] for leak in _leaks(held.value, part.column("text"))]] = False
                    yield part.filter(pa.array(kept))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def leaked_items_job(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents table."""
    docs, benchmark = (spark.read.parquet(table_path(root, name)) for name in ("documents", "benchmark"))
    return leaked_items(docs, benchmark)
