"""Toxic documents by compression distance.

Two zstandard dictionaries are trained: one on ordinary text, one on toxic text.  A text
is cut at word starts into windows of about 32 bytes, and every window is compressed with
either dictionary.  Where the toxic one saves bytes, the window holds strings of toxic
text.  How many windows save how much, against thresholds calibrated on other labelled
documents, gives the document's score.

The toxic dictionary holds the ordinary one's content too, at the same distance from the
window, so ordinary wording compresses alike and its differences don't blur the result.
Every window begins with the same few bytes, which both dictionaries hold: otherwise
zstandard would store short windows as they are and savings on them wouldn't show.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.folds import fold, labelled_sample
from crashlens.llm.words import mix, slices, text_bytes
from crashlens.sources.tables import table_path

#: At most so many labelled documents of each class are read to fit the model.
SAMPLE_DOCUMENTS = 2000
WINDOW = 32
ORDINARY_BYTES, TOXIC_BYTES = 4096, 2048
#: A window counts at each of these savings, in bytes.
SAVINGS = (2, 3, 4, 5, 6, 8)
#: Strings of this many bytes are compared between toxic and ordinary text; they count once for each different surrounding.
_STRING, _AROUND = 7, 12
#: A string is toxic text's own if it is this many times and this many standard deviations commoner there.
_TIMES, _DEVIATIONS = 4, 5.0
#: Large hash tables, in which the strings of a dictionary don't displace each other.
_PARAMETERS = zstandard.ZstdCompressionParameters(strategy=zstandard.STRATEGY_LAZY, window_log=14, hash_log=14, chain_log=14, search_log=3, min_match=4, target_length=0, write_content_size=0, write_dict_id=0)
_OPENING = bytes([1, 2, 3, 4, 5, 6, 7, 11, 12, 14, 15, 16, 17, 18, 19, 20])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The lower-cased bytes of all texts, the bounds of their windows, and for each text the number of its first window."""
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    opens = np.ones(len(data) + 1, bool)
    opens[1:-1] = (data[:-1] <= 32) & (data[1:] > 32)
    words = np.flatnonzero(opens)
    count = -(-np.diff(offsets) // WINDOW)
    first = np.concatenate(([0], np.cumsum(count)))
    step = np.arange(first[-1]) - np.repeat(first[:-1], count)
    grid = np.repeat(offsets[:-1], count) + WINDOW * step
    word = words[np.searchsorted(words, grid)]
    end = np.repeat(offsets[1:], count)
    starts = np.where((word < grid + WINDOW) & (step > 0), np.minimum(word, end), grid)
    return data, np.append(starts, len(data)), first


def _lengths(data: np.ndarray, bounds: np.ndarray, dictionaries) -> list[np.ndarray]:
    """Compressed length of every window with each dictionary."""
    sizes = np.diff(bounds) + len(_OPENING)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    opened = np.empty(int(ends[-1]) if len(ends) else 0, np.uint8)
    of_opening = np.zeros(len(opened), bool)
    of_opening[(starts[:, None] + np.arange(len(_OPENING))).ravel()] = True
    opened[of_opening] = np.tile(np.frombuffer(_OPENING, np.uint8), len(sizes))
    opened[~of_opening] = data
    out = []
    for dictionary in dictionaries:
        dictionary.precompute_compress(compression_params=_PARAMETERS)
        packer = zstandard.ZstdCompressor(compression_params=_PARAMETERS, dict_data=dictionary)
        parts = packer.multi_compress_to_buffer(zstandard.BufferWithSegments(opened, np.column_stack((starts, sizes)).astype(np.uint64)), threads=1)
        out.append(np.fromiter(map(len, parts), np.int32, len(parts)))
    return out


@dataclass
class Model:
    """Two dictionaries, and the weights of a logistic regression on the savings."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    def measure(self, texts: pa.Array) -> np.ndarray:
        """For each text: 1, then the number and the share of its windows that reach each saving, as logarithms."""
        data, bounds, first = windows(texts)
        n = len(texts)
        out = np.zeros((n, 1 + 2 * len(SAVINGS)))
        out[:, 0] = 1
        if len(bounds) > 1:
            raw = [zstandard.ZstdCompressionDict(x + _OPENING, dict_type=zstandard.DICT_TYPE_RAWCONTENT) for x in (self.ordinary, self.toxic + self.ordinary)]
            usual, toxic = _lengths(data, bounds, raw)
            owner = np.repeat(np.arange(n), np.diff(first))
            for i, saving in enumerate(SAVINGS):
                reached = np.bincount(owner, usual - toxic >= saving, minlength=n)
                out[:, 1 + 2 * i] = np.log1p(reached)
                out[:, 2 + 2 * i] = np.log1p(100 * reached / np.maximum(1, np.diff(first)))
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        return 1 / (1 + np.exp(-np.clip(self.measure(texts) @ self.weights, -30, 30)))


def _strings(data: np.ndarray, piece: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """A 22-bit hash of the string at each byte, and how many surroundings each hash has."""
    length = _STRING + _AROUND
    strings, seen = [np.zeros(0, np.uint32)], [np.zeros(0, np.uint64)]
    for start in range(0, len(data) - length + 1, piece):
        some = data[start : start + piece + length - 1]
        hashed = np.zeros(len(some) - length + 1, np.uint64)
        for i in range(length):
            if i == _STRING:
                own = mix(hashed) >> np.uint64(42)
            hashed = hashed * np.uint64(0x9E3779B97F4A7C15) + some[i : i + len(hashed)] + np.uint64(1)
        strings.append(own.astype(np.uint32))
        seen.append(np.unique(own << np.uint64(42) | mix(hashed) >> np.uint64(22)))
    surroundings = np.unique(np.concatenate(seen)) >> np.uint64(42)
    return np.concatenate(strings), np.bincount(surroundings.astype(np.int32), minlength=1 << 22)


def _content(passages: Counter, most: int) -> bytes:
    """A dictionary's content: the commonest passages, the first of them last, where it costs least to refer to.

    A passage that shares a string with a commoner one is left out, so inflected forms don't fill the dictionary.
    """
    chosen, size, held = [], 0, set()
    for passage, count in sorted(passages.items(), key=lambda x: (-x[1], x[0])):
        strings = {passage[i : i + _STRING] for i in range(max(1, len(passage) - _STRING + 1))}
        if count > 1 and size + len(passage) <= most and not strings & held:
            chosen.append(passage)
            size += len(passage)
            held |= strings
    return b"".join(chosen[::-1])


def train_dictionaries(toxic: list[str], ordinary: list[str]) -> tuple[bytes, bytes]:
    """Contents of the ordinary and the toxic dictionary."""
    bad, usual = (_LOWER[np.frombuffer("\n".join(sorted(set(texts))).encode(), np.uint8)] for texts in (toxic, ordinary))
    (at, in_bad), (_, in_usual) = _strings(bad), _strings(usual)
    expected = in_usual * (len(bad) / max(1, len(usual)))
    own = ((in_bad > _TIMES * expected) & (in_bad - expected > _DEVIATIONS * np.sqrt(in_bad + expected + 1)))[at]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], own, [False])).astype(np.int8)))
    data = bad.tobytes()
    passages = Counter(data[a : b - 1 + _STRING] for a, b in edges.reshape(-1, 2).tolist())
    return _content(Counter(word + b" " for word in usual.tobytes().split()), ORDINARY_BYTES), _content(passages, TOXIC_BYTES)


def train(sample: list[tuple[str, int]], toxic_share: float) -> Model:
    """Fit dictionaries on every other document and the thresholds' weights on the rest.

    Without documents of both classes, every score is 0.
    """
    toxic, ordinary = [t for t, y in sample if y], [t for t, y in sample if not y]
    halves = [(toxic[i::2], ordinary[i::2]) for i in (0, 1)]
    if not all(x for half in halves for x in half):
        return Model(b"", b"", np.array([-30.0, *[0.0] * 2 * len(SAVINGS)]))
    model = Model(*train_dictionaries(*halves[0]), np.zeros(1 + 2 * len(SAVINGS)))
    bad, usual = halves[1]
    x = np.concatenate([model.measure(part.column("text")) for part in slices(pa.record_batch({"text": bad + usual}), most=2 << 20)])
    y = np.repeat([1.0, 0.0], [len(bad), len(usual)])
    counts = np.repeat([toxic_share * len(y) / len(bad), (1 - toxic_share) * len(y) / len(usual)], [len(bad), len(usual)])
    ridge = np.diag([1e-6, *[0.1] * (x.shape[1] - 1)])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ model.weights, -30, 30)))
        step = np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (counts * (y - p)) - ridge @ model.weights)
        model.weights = model.weights + step * min(1, 3 / np.abs(step).max())
    return model


def _scorer(model: Model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most=2 << 20):
                yield part.append_column("toxicity", pa.array(model.score(part.column("text"))))
    return score


def fit(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> Model:
    """Learn from labelled documents outside fold 0 of 5: at most ``sample_documents`` of each class."""
    return train(*labelled_sample(docs, labels, "toxic", sample_documents))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with a column ``toxicity`` from 0 to 1 (any such column of its own is replaced).

    Whole texts are scored; a null text counts as empty and scores as a text without toxic wording.
    """
    docs = docs.drop("toxicity")
    return docs.mapInArrow(_scorer(model), docs.select("*", F.lit(0.0).alias("toxicity")).schema)


def document_toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Score every text of the documents table by the toxic labels of the labels table."""
    docs, labels = (spark.read.parquet(table_path(root, name)) for name in ("documents", "labels"))
    scored = score(docs.select("doc_id", "text"), fit(docs, labels))
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
