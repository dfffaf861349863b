"""Score texts with a trigram model whose mixture weights are learned by deleted interpolation.

A word's probability after two others mixes maximum-likelihood estimates: of the three
words, of the last two, of the word alone, and equal shares for all words.  The weight of an
estimate depends on how often the words before occur, in buckets that double in size.
Weights come from expectation-maximisation on held-out counts: every training token is left
out of the counts in turn, which turns a count c into c - 1.

How it scales: texts are never shuffled.  A block of texts sends its distinct words, pairs
and triples, packed by hash range, once each with their counts.  A range adds them up and
answers every block with the totals.  A second reading of the texts gives each block's token
sequence as small numbers, which meets the answers and becomes a row of counts in text
order.  Only sums over the corpus and histograms of bounded size reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.folds import fold
from crashlens.llm.hash_ranges import range_bits, ranges, run_starts
from crashlens.llm.words import mix, slices, split_words
from crashlens.session import checkpoint_root
from crashlens.sources.tables import table_path

START, END = np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344)
#: Words alone, pairs and triples.
ORDERS = 3
#: Bytes of text in a block and for each hash range.  Larger blocks repeat fewer words; larger ranges make fewer, longer rows.
_BLOCK_BYTES, _RANGE_BYTES = 12 << 20, 16 << 20
#: The histogram's steps: eighths of a doubling.
_STEPS, _NEVER = 8, -(1 << 20)
_SENT = "block binary, range long, hashes binary, counts binary"
_ANSWER = "block binary, range long, counts binary, index binary, hashes binary, docs binary, sizes binary, training binary, frequencies binary"
_COUNTED = "docs binary, sizes binary, training binary, words binary, pairs binary, triples binary, frequencies binary"
_KINDS = {"long": pa.int64(), "binary": pa.binary()}


def squeeze(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0, compressed: the width of a number, then all first bytes, all second bytes and so on."""
    kind = np.min_scalar_type(int(numbers.max(initial=0)))
    planes = numbers.astype(kind).view(np.uint8).reshape(-1, kind.itemsize).T
    return bytes([kind.itemsize]) + zstandard.compress(planes.tobytes(), 1)


def expand(data: bytes) -> np.ndarray:
    """The numbers behind ``squeeze``."""
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(data[0], -1)
    return np.ascontiguousarray(planes.T).view(f"u{data[0]}")[:, 0].astype(np.int64)


def _table(rows: list[dict], schema: str) -> pa.Table:
    fields = [x.split() for x in schema.split(", ")]
    return pa.table([pa.array([row.get(name) for row in rows], _KINDS[kind]) for name, kind in fields], names=[name for name, _ in fields])


def squeeze_hashes(hashes: np.ndarray, bits: int = 48) -> bytes:
    """The upper ``bits`` bits of sorted hashes, as compressed gaps."""
    return squeeze(np.diff(hashes >> np.uint64(64 - bits), prepend=np.uint64(0)))


def expand_hashes(data: bytes, bits: int = 48) -> np.ndarray:
    """The hashes behind ``squeeze_hashes``, with zeros for the bits that it leaves out."""
    return np.cumsum(expand(data).view(np.uint64), dtype=np.uint64) << np.uint64(64 - bits)


def _runs(tokens: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """For pairs, then triples, the hash of every token with those before it in its text; of all hashes, 48 bits count."""
    tokens = tokens & ~np.uint64(0xFFFF)
    runs = tokens
    for _ in range(1, ORDERS):
        before = np.concatenate(([START], runs[:-1]))
        before[np.cumsum(sizes) - sizes] = START
        runs = mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens) & ~np.uint64(0xFFFF)
        yield runs


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Blocks of texts with a name made from what they hold, their tokens' hashes and each text's number of tokens."""
    for batch in batches:
        for part in slices(batch, most=_BLOCK_BYTES):
            words = split_words(part.column("text"))
            sizes = np.diff(words.first) + 1
            tokens = np.full(int(sizes.sum()), END)
            tokens[np.arange(len(words.hashes)) + words.owner()] = words.hashes
            name = blake2b(tokens, digest_size=16)
            for column in ("doc_id", "training"):
                name.update(part.column(column).to_numpy(zero_copy_only=False).tobytes())
            yield name.digest(), part, tokens, sizes


def _counter(bits: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, part, tokens, sizes in _blocks(batches):
            learned = np.repeat(part.column("training").to_numpy(zero_copy_only=False), sizes)
            for kind, runs in enumerate((tokens, *_runs(tokens, sizes))):
                own, index = np.unique(runs, return_inverse=True)
                counts = np.bincount(index[learned], minlength=len(own))
                rows = [{"block": block, "range": number * ORDERS + kind, "hashes": squeeze_hashes(own[at], 48 if kind else 64), "counts": squeeze(counts[at])} for number, at in ranges(own, bits)]
                yield from _table(rows, _SENT).to_batches()
    return send


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, part, tokens, sizes in _blocks(batches):
        own, index = np.unique(tokens, return_inverse=True)
        row = {"block": block, "index": squeeze(index), "hashes": squeeze_hashes(own), "docs": part.column("doc_id").to_numpy(zero_copy_only=False).tobytes(),
               "sizes": squeeze(sizes), "training": part.column("training").to_numpy(zero_copy_only=False).tobytes()}
        yield from _table([row], _ANSWER).to_batches()


def _add_up(group: pa.Table) -> pa.Table:
    """Answer each block of a range with the corpus totals of what it sent."""
    sent = group.to_pylist()
    alone = sent[0]["range"] % ORDERS == 0
    parts = [expand_hashes(x["hashes"], 64 if alone else 48) for x in sent]
    hashes, counts = np.concatenate(parts), np.concatenate([expand(x["counts"]) for x in sent])
    order = np.argsort(hashes, kind="stable")
    runs = run_starts(hashes[order])
    totals = np.add.reduceat(counts[order], runs)
    back = np.empty(len(hashes), np.int64)
    back[order] = np.repeat(totals, np.diff(np.append(runs, len(order))))
    cuts = np.cumsum([0, *map(len, parts)])
    rows = [{"block": x["block"], "range": x["range"], "counts": squeeze(back[a:b])} for x, a, b in zip(sent, cuts[:-1], cuts[1:], strict=True)]
    if alone:
        values, number = np.unique(totals[totals > 0], return_counts=True)
        rows.append({"block": str(sent[0]["range"]).encode(), "frequencies": np.stack((values, number)).astype(np.int64).tobytes()})
    return _table(rows, _ANSWER)


def _in_text_order(group: pa.Table) -> pa.Table:
    """A block's documents with the corpus counts of each token and of its runs with those before it."""
    rows = group.to_pylist()
    if rows[0]["frequencies"] is not None:
        return _table(rows, _COUNTED)
    # Blocks that hold the same share a name, and so do their equal answers.
    answers = {x["range"]: x["counts"] for x in rows if x["range"] is not None}
    blocks = [x for x in rows if x["range"] is None]
    if not answers or not blocks:
        raise ValueError("the texts came in another order when they were read again: write them to a table first")
    totals = [np.concatenate([expand(answers[x]) for x in sorted(answers) if x % ORDERS == kind]) for kind in range(ORDERS)]
    index = expand(blocks[0]["index"])
    counts = [totals[0][index]]
    for runs, total in zip(_runs(expand_hashes(blocks[0]["hashes"])[index], expand(blocks[0]["sizes"])), totals[1:], strict=True):
        counts.append(total[np.unique(runs, return_inverse=True)[1]])
    counts = dict(zip(("words", "pairs", "triples"), map(squeeze, counts), strict=True))
    return _table([x | counts for x in blocks], _COUNTED)


def best_weight(ratios: np.ndarray, counts: np.ndarray) -> float:
    """The weight w that makes the sum of ``counts * log(w * ratios + 1 - w)`` largest, by expectation-maximisation."""
    weight = 0.5
    for _ in range(200):
        part = weight * ratios / (weight * ratios + 1 - weight)
        new = float(np.clip((counts * part).sum() / max(1, counts.sum()), 1e-6, 1 - 1e-6))
        if abs(new - weight) < 1e-9:
            break
        weight = new
    return weight


class Mixture:
    """Corpus sums and mixture weights; ``of_runs`` has, for pairs and for triples, a weight for each bucket of the count of the words before."""

    def __init__(self, tokens: int, distinct: int, texts: int):
        self.tokens, self.distinct, self.texts = tokens, distinct, texts
        self.of_words, self.of_runs = 0.0, np.zeros((ORDERS - 1, 66))

    def estimate(self, counts: list[np.ndarray], sizes: np.ndarray, order: int, left_out: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Each token's bucket and the estimate from runs of ``order`` tokens.

        ``counts`` has the tokens' corpus counts alone, in pairs and in triples.  ``left_out`` is 1 to take the token itself out of them.
        """
        before = np.concatenate(([0], counts[order - 2][:-1]))
        before[np.cumsum(sizes) - sizes] = self.texts
        before = np.maximum(before - left_out, 0)
        return np.frexp(before.astype(float))[1], (counts[order - 1] - left_out) / np.maximum(before, 1)

    def probability(self, counts: list[np.ndarray], sizes: np.ndarray, order: int = ORDERS, left_out: int = 0) -> np.ndarray:
        """Each token's probability after the ``order - 1`` tokens before it."""
        if order == 1:
            return self.of_words * (counts[0] - left_out) / max(1, self.tokens - left_out) + (1 - self.of_words) / (self.distinct + 1)
        bucket, own = self.estimate(counts, sizes, order, left_out)
        weight = self.of_runs[order - 2][bucket]
        return weight * own + (1 - weight) * self.probability(counts, sizes, order - 1, left_out)


def _counts(row: dict) -> list[np.ndarray]:
    return [expand(row[name]) for name in ("words", "pairs", "triples")]


def _histogram(mixture: Mixture, order: int):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes, counts = expand(row["sizes"]), _counts(row)
                learned = np.repeat(np.frombuffer(row["training"], bool), sizes)
                bucket, own = (x[learned] for x in mixture.estimate(counts, sizes, order, left_out=1))
                lower = mixture.probability(counts, sizes, order - 1, left_out=1)[learned]
                ratio = np.full(len(own), _NEVER, np.int64)
                ratio[own > 0] = np.rint(_STEPS * np.log2(own[own > 0] / lower[own > 0]))
                cells, tokens = np.unique((bucket.astype(np.int64) << 32) + ratio, return_counts=True)
                bucket = (cells + (1 << 31)) >> 32
                yield pa.record_batch([pa.array(bucket), pa.array(cells - (bucket << 32)), pa.array(tokens)], names=["bucket", "ratio", "tokens"])
    return measure


def _scorer(mixture: Mixture):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes, counts = expand(row["sizes"]), _counts(row)
                starts = np.cumsum(sizes) - sizes
                base = np.log10((counts[0] + 1) / (mixture.tokens + mixture.distinct + 1))
                docs = np.frombuffer(row["docs"], np.int64)
                yield pa.record_batch([docs, sizes, np.add.reduceat((counts[0] > 0).astype(np.int64), starts), np.add.reduceat(base, starts),
                                       np.add.reduceat(np.log10(mixture.probability(counts, sizes)), starts)], names=["row", "n_tokens", "n_known", "base_score", "score"])
    return score


def count_tokens(docs: DataFrame) -> DataFrame:
    """Blocks of texts as corpus counts in text order, and how many words have each count. ``docs`` has doc_id, text and training."""
    answers = docs.mapInArrow(_counter(range_bits(docs, bytes_each=_RANGE_BYTES)), _SENT).groupBy("range").applyInArrow(_add_up, _ANSWER)
    return docs.mapInArrow(_sequences, _ANSWER).union(answers).groupBy("block").applyInArrow(_in_text_order, _COUNTED)


def learn(counted: DataFrame) -> Mixture:
    """Corpus sums and mixture weights from what ``count_tokens`` gives."""
    def unpack_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("frequencies").to_pylist():
                yield pa.record_batch(list(np.frombuffer(data, np.int64).reshape(2, -1)), names=["count", "words"])

    frequencies = counted.where("frequencies is not null").select("frequencies").mapInArrow(unpack_frequencies, "count long, words long")
    step = F.when(F.col("count") > 1, F.rint(_STEPS * F.log2(F.col("count") - 1))).otherwise(_NEVER)
    rows = frequencies.groupBy(step.cast("long").alias("step")).agg(F.sum(F.col("count") * F.col("words")).alias("tokens"), F.sum("words").alias("words")).collect()
    blocks = counted.where("frequencies is null")
    texts = blocks.mapInArrow(lambda batches: (pa.record_batch([pa.array([np.frombuffer(x, bool).sum() for x in b.column("training").to_pylist()], pa.int64())], names=["n"]) for b in batches), "n long").agg(F.sum("n")).first()[0]
    mixture = Mixture(sum(r["tokens"] for r in rows), sum(r["words"] for r in rows), texts or 0)
    value = lambda steps: np.where(steps == _NEVER, 0, np.exp2(np.maximum(steps, -9000) / _STEPS))
    if rows:
        steps, tokens = (np.array([r[c] for r in rows], float) for c in ("step", "tokens"))
        mixture.of_words = best_weight(value(steps) * (mixture.distinct + 1) / max(1, mixture.tokens - 1), tokens)
    for order in range(2, ORDERS + 1):
        cells = blocks.mapInArrow(_histogram(mixture, order), "bucket long, ratio long, tokens long").groupBy("bucket", "ratio").agg(F.sum("tokens").alias("tokens")).collect()
        for bucket in {r["bucket"] for r in cells} - {0}:
            ratio, tokens = (np.array([r[c] for r in cells if r["bucket"] == bucket], float) for c in ("ratio", "tokens"))
            mixture.of_runs[order - 2][bucket] = best_weight(value(ratio), tokens)
    return mixture


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text and training, which tells whether to learn from it; others are ignored).

    Returns doc_id, n_tokens, n_known (tokens that training texts have), train_tokens, base_score (the log10
    probability by smoothed word counts alone) and score (by the mixture).  Words are what white space parts,
    without regard to the case of A-Z; each text ends with a token of its own, so a null or empty text has one.
    If nothing is learned from, every word is as likely as any other.  The texts are read twice and must come in
    the same order each time, as a table at rest gives them; otherwise the job fails.
    """
    checkpoint_root(docs.sparkSession)
    missing = F.lit(-(1 << 63)).cast("long")
    counted = count_tokens(docs.select(F.coalesce(F.col("doc_id").cast("long"), missing).alias("doc_id"), "text", F.coalesce("training", F.lit(False)).alias("training"))).checkpoint()
    mixture = learn(counted)
    scored = counted.where("frequencies is null").mapInArrow(_scorer(mixture), "row long, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.nullif("row", missing).alias("doc_id"), "n_tokens", "n_known", F.lit(mixture.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def text_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Score the documents table by a model of six sevenths of it."""
    docs = spark.read.parquet(table_path(root, "documents"))
    scored = score_texts(docs.select("doc_id", "text", (fold(7) != 2).alias("training")))
    return scored.select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
