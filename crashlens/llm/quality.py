"""Text quality from a small convolutional network over bytes, written in numpy.

A text is cut into overlapping chunks that cover all of it.  Each byte becomes a short
learned vector, learned filters slide over twelve bytes at a time, and every chunk keeps
each filter's largest response.  The largest and the mean of these over all chunks are
combined into one probability, so a bad passage counts wherever it stands.

The network is fitted to a bounded sample of labelled documents; scoring reads every text
once, in tasks that exchange nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.folds import fold, labelled_sample
from crashlens.llm.words import slices, text_bytes
from crashlens.sources.tables import table_path

#: At most so many labelled documents of each class are read to fit the network.
SAMPLE_DOCUMENTS = 1500
CHUNK, STRIDE, PARTS = 512, 4, 3
FILTERS, CODE = 32, 8
WIDTH = STRIDE * PARTS
#: In a step of training, a document is represented by at most so many of its chunks, drawn anew each time.
_TRAINING_CHUNKS = 6
_EPOCHS, _BATCH, _RATE = 8, 64, 0.01


def chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A row of bytes for each chunk, zeros after a text's end, and each text's first row. Every text has a chunk at least."""
    data, offsets = text_bytes(texts)
    step = CHUNK - WIDTH
    count = np.maximum(1, -(-(np.diff(offsets) - WIDTH) // step))
    first = np.concatenate(([0], np.cumsum(count)))
    starts = np.repeat(offsets[:-1], count) + step * (np.arange(first[-1]) - np.repeat(first[:-1], count))
    left = np.repeat(offsets[1:], count) - starts
    rows = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(CHUNK, np.uint8)), CHUNK)[starts]
    short = np.flatnonzero(left < CHUNK)
    rows[short] *= np.arange(CHUNK) < left[short, None]
    return rows, first


class Network:
    """Byte vectors, filters and the weights that combine the filters' responses."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.codes = draw(256, CODE, scale=0.5)
        self.filters = draw(PARTS, STRIDE * CODE, FILTERS, scale=0.15)
        self.bias = np.zeros(FILTERS, np.float32)
        self.weights = draw(2 * FILTERS, scale=0.05)
        self.shift = np.zeros(1, np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [self.codes, self.filters, self.bias, self.weights, self.shift]

    def respond(self, rows: np.ndarray) -> np.ndarray:
        """Every filter's response at every place of every chunk."""
        coded = self.codes[rows].reshape(len(rows), CHUNK // STRIDE, STRIDE * CODE)
        places = CHUNK // STRIDE - PARTS + 1
        out = coded[:, :places] @ self.filters[0]
        for part in range(1, PARTS):
            out += coded[:, part : part + places] @ self.filters[part]
        return out

    def combine(self, pooled: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """From the chunks' largest responses, each document's features and its log odds."""
        features = np.hstack((np.maximum.reduceat(pooled, first[:-1]), np.add.reduceat(pooled, first[:-1]) / np.diff(first)[:, None].astype(np.float32)))
        return features, features @ self.weights + self.shift

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is good."""
        if not len(texts):
            return np.zeros(0)
        rows, first = chunks(texts)
        pooled = np.concatenate([np.maximum(self.respond(rows[i : i + 256]).max(axis=1) + self.bias, 0) for i in range(0, len(rows), 256)])
        return 1 / (1 + np.exp(-np.clip(self.combine(pooled, first)[1].astype(float), -30, 30)))

    def gradients(self, rows: np.ndarray, first: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        """Of the mean logistic loss, for each of ``parameters``."""
        responses = self.respond(rows)
        place = responses.argmax(axis=1)
        pooled = np.maximum(np.take_along_axis(responses, place[:, None], 1)[:, 0] + self.bias, 0)
        features, odds = self.combine(pooled, first)
        wrong = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - y).astype(np.float32) / len(y)
        owner = np.repeat(np.arange(len(y)), np.diff(first))
        from_max = (wrong[:, None] * self.weights[:FILTERS])[owner] * (pooled == features[owner, :FILTERS])
        from_mean = (wrong[:, None] * self.weights[FILTERS:] / np.diff(first)[:, None])[owner]
        flow = ((from_max + from_mean) * (pooled > 0)).astype(np.float32)
        # Only the bytes under each filter's largest response matter.
        seen = rows[np.arange(len(rows))[:, None, None], STRIDE * place[:, :, None] + np.arange(WIDTH)]
        of_filters = np.einsum("nf,nfwc->wcf", flow, self.codes[seen], optimize=True).reshape(PARTS, STRIDE * CODE, FILTERS)
        of_bytes = flow[:, :, None, None] * self.filters.reshape(WIDTH, CODE, FILTERS).transpose(2, 0, 1)
        of_codes = np.column_stack([np.bincount(seen.ravel(), of_bytes[..., i].ravel(), 256) for i in range(CODE)])
        return [of_codes, of_filters, flow.sum(axis=0), features.T @ wrong, wrong.sum(keepdims=True)]


def train(sample: list[tuple[str, int]], good_share: float, seed: int = 1) -> Network:
    """Fit a network by Adam; without documents of both classes, every score is the share of good ones (0.5 if unknown)."""
    network, rng = Network(seed), np.random.default_rng(seed)
    y = np.array([label for _, label in sample], np.float32)
    if not 0 < y.sum() < len(y):
        network.weights[:] = 0
        network.shift[:] = 0 if not len(y) else 5 * (2 * y[0] - 1)
        return network
    rows, first = chunks(pa.array([text for text, _ in sample], pa.string()))
    moments = [(np.zeros(p.shape), np.zeros(p.shape)) for p in network.parameters()]
    steps = 0
    total = _EPOCHS * -(-len(y) // _BATCH)
    for _ in range(_EPOCHS):
        order = rng.permutation(len(y))
        for at in range(0, len(y), _BATCH):
            batch = order[at : at + _BATCH]
            drawn = [first[i] + (np.arange(n) if (n := first[i + 1] - first[i]) <= _TRAINING_CHUNKS else np.sort(rng.choice(n, _TRAINING_CHUNKS, replace=False))) for i in batch]
            bounds = np.concatenate(([0], np.cumsum([len(x) for x in drawn])))
            steps += 1
            rate = _RATE * min(1, 2 * (1 - steps / (total + 1)))
            for p, g, (mean, square) in zip(network.parameters(), network.gradients(rows[np.concatenate(drawn)], bounds, y[batch]), moments, strict=True):
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                p -= (rate * (mean / (1 - 0.9**steps)) / (np.sqrt(square / (1 - 0.99**steps)) + 1e-8)).astype(np.float32)
    share = y.mean()
    network.shift += np.float32(np.log(good_share / (1 - good_share)) - np.log(share / (1 - share)))
    return network


def fit(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> Network:
    """Learn from labelled documents outside fold 0 of 5: at most ``sample_documents`` of each class."""
    return train(*labelled_sample(docs, labels, "quality", sample_documents))


def score(docs: DataFrame, network: Network) -> DataFrame:
    """``docs`` with a column ``quality`` from 0 to 1 (any such column of its own is replaced).

    Whole texts are scored; a null text counts as empty, and an empty text is scored like any other.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most=1 << 20):
                yield part.append_column("quality", pa.array(network.score(part.column("text"))))

    docs = docs.drop("quality")
    return docs.mapInArrow(run, docs.select("*", F.lit(0.0).alias("quality")).schema)


def document_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Score every text of the documents table by the quality labels of the labels table."""
    docs, labels = (spark.read.parquet(table_path(root, name)) for name in ("documents", "labels"))
    scored = score(docs.select("doc_id", "text"), fit(docs, labels))
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= 0.3).cast("int").alias("predicted"))
