"""Languages of words and documents by a linear-chain conditional random field.

Every word is scored for each language by its byte n-grams (those at its edges are its
affixes) and by itself as an entry of a lexicon.  Learned transitions tie neighbouring
words together, and forward-backward turns both into each word's probabilities, so a
single foreign word doesn't change its surroundings but a foreign phrase shows.

Training needs texts that switch between languages with known labels.  They are spliced
from runs of words of monolingual documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.folds import fold
from crashlens.llm.words import Words, slices, split_words, text_bytes
from crashlens.sources.tables import table_path

#: About so many documents of each language are read to fit the model.
SAMPLE_DOCUMENTS = 250
#: Every ASCII character but letters.
NOT_LETTERS = bytes(i for i in range(128) if not chr(i).isalpha())
_LETTERS = np.array([0 if i in NOT_LETTERS else i for i in range(256)], np.uint32)
_SLOTS = 1 << 17
#: Long texts are labelled in segments that see some words beyond either end.
_SEGMENT, _MARGIN = 48, 8
_EPOCHS, _BATCH_WORDS, _RATE = 4, 40_000, 0.3


@dataclass
class Features:
    """For each n-gram and for each word, its slot in the weight table; ``word`` tells which word an n-gram belongs to."""

    words: Words
    grams: np.ndarray
    word: np.ndarray


def features(texts: pa.Array) -> Features:
    """Words of some texts in lower case with their 3-grams and 4-grams, one byte beyond either edge included."""
    # A line end after each text keeps its last word apart from the next text.
    texts = pc.binary_join_element_wise(pc.utf8_lower(texts.fill_null("")), "", "\n")
    words = split_words(texts, NOT_LETTERS)
    data = text_bytes(texts)[0]
    codes = np.zeros(len(data) + 4, np.uint32)
    codes[1:-3] = _LETTERS[data]
    place = np.flatnonzero(codes[1:-3])
    word = np.repeat(np.arange(len(words.starts)), words.ends - words.starts)
    three = codes[place] * np.uint32(0x9E3779B1) + codes[place + 1] * np.uint32(0x85EBCA77) + codes[place + 2] * np.uint32(0xC2B2AE3D)
    # The last 3-gram of a word reaches its edge; a 4-gram there would reach beyond it.
    four = np.where(codes[place + 2] > 0, (three ^ (three >> np.uint32(15))) * np.uint32(0x27D4EB2F) + codes[place + 3] * np.uint32(0x165667B1), 0)
    slot = lambda h: ((h * np.uint32(0x2C1B3C6D)) >> np.uint32(15)).astype(np.int32)
    grams = np.stack((slot(three), np.where(four > 0, _SLOTS + slot(four), 3 * _SLOTS)))
    return Features(words, grams, word)


@dataclass
class Model:
    """Languages, the weights of each slot for each language, and the weights of transitions."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, f: Features) -> np.ndarray:
        """Each word's score for each language."""
        out = self.weights[2 * _SLOTS + (f.words.hashes % np.uint64(_SLOTS)).astype(np.int64)]
        if len(out):
            of_grams = self.weights[f.grams[0]] + self.weights[f.grams[1]]
            out = out + np.add.reduceat(of_grams, np.searchsorted(f.word, np.arange(len(out))))
        return out

    def forward_backward(self, emissions: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word numbers (step, segment), each one's probabilities, and the expected count of every transition."""
        longest = int((ends - starts).max(initial=0))
        at = starts + np.arange(longest)[:, None]
        there = (at < ends)[..., None]
        at = np.minimum(at, len(emissions) - 1)
        likely = np.where(there, np.exp(emissions - emissions.max(axis=1, keepdims=True))[at], np.float32(1))
        move = np.exp(self.transitions - self.transitions.max()).astype(np.float32)
        before, after = np.empty_like(likely), np.ones_like(likely)
        for t in range(longest):
            before[t] = likely[t] if t == 0 else (before[t - 1] @ move) * likely[t]
            before[t] /= before[t].sum(axis=1, keepdims=True)
        moves = np.zeros(move.shape)
        for t in range(longest - 2, -1, -1):
            ahead = likely[t + 1] * after[t + 1]
            back = np.where(there[t + 1], ahead @ move.T, np.float32(1))
            total = (before[t] * back).sum(axis=1, keepdims=True)
            moves += move * ((before[t] / total * there[t + 1]).T @ ahead)
            after[t] = back / back.sum(axis=1, keepdims=True)
        joint = before * after
        return at, joint / joint.sum(axis=2, keepdims=True), moves

    def label(self, texts: pa.Array) -> tuple[Words, np.ndarray]:
        """The words of every text and their probabilities for each language."""
        f = features(texts)
        probabilities = np.zeros((len(f.words.starts), len(self.languages)), np.float32)
        if probabilities.size:
            sizes = np.diff(f.words.first)
            count = -(-sizes // _SEGMENT)
            ends_of = np.cumsum(count)
            core = np.repeat(f.words.first[:-1], count) + _SEGMENT * (np.arange(ends_of[-1]) - np.repeat(ends_of - count, count))
            core_end = np.minimum(core + _SEGMENT, np.repeat(f.words.first[1:], count))
            starts, ends = np.maximum(core - _MARGIN, np.repeat(f.words.first[:-1], count)), np.minimum(core_end + _MARGIN, np.repeat(f.words.first[1:], count))
            at, own, _ = self.forward_backward(self.emissions(f), starts, ends)
            step = starts + np.arange(len(at))[:, None]
            kept = (step >= core) & (step < core_end)
            probabilities[at[kept]] = own[kept]
        return f.words, probabilities


def splice(sample: list[tuple[str, str]], languages: list[str], seed: int = 1) -> tuple[str, np.ndarray, np.ndarray]:
    """One text from runs of 5 to 60 words of all documents in random order, with each run's first byte and language."""
    rng = np.random.default_rng(seed)
    runs = []
    for text, language in sample:
        words = text.split()
        at = 0
        while at < len(words):
            to = at + int(rng.integers(5, 61))
            runs.append((" ".join(words[at:to]), languages.index(language)))
            at = to
    runs = [runs[i] for i in rng.permutation(len(runs))]
    sizes = np.array([len(run.encode()) + 1 for run, _ in runs])
    return " ".join(run for run, _ in runs), np.cumsum(sizes) - sizes, np.array([language for _, language in runs])


def train(sample: list[tuple[str, str]]) -> Model:
    """Fit the weights by stochastic gradient steps on the likelihood of spliced texts."""
    languages = sorted({language for _, language in sample})
    n = len(languages)
    model = Model(languages, np.zeros((3 * _SLOTS + 1, n), np.float32), np.zeros((n, n)))
    squares, move_squares = np.full(model.weights.shape, 1e-2, np.float32), np.full((n, n), 1.0)
    for epoch in range(_EPOCHS if n > 1 else 0):
        text, run_starts, run_languages = splice([(t.lower(), language) for t, language in sample], languages, epoch)
        cuts = np.unique(np.append(run_starts[:: max(1, _BATCH_WORDS // 30)], len(text.encode()) + 1))
        data = text.encode()
        for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            f = features(pa.array([data[low : high - 1].decode()]))
            if not len(f.words.starts):
                continue
            true = run_languages[np.searchsorted(run_starts, f.words.starts + low, "right") - 1]
            starts = np.arange(0, len(true), _SEGMENT)
            ends = np.minimum(starts + _SEGMENT, len(true))
            at, own, moves = model.forward_backward(model.emissions(f), starts, ends)
            wrong = np.zeros((len(true), n))
            there = starts + np.arange(len(at))[:, None] < ends
            wrong[at[there]] = -own[there]
            wrong[np.arange(len(true)), true] += 1
            slots = np.concatenate((f.grams[0], f.grams[1], 2 * _SLOTS + (f.words.hashes % np.uint64(_SLOTS)).astype(np.int64)))
            owner = np.concatenate((f.word, f.word, np.arange(len(true))))
            step = np.column_stack([np.bincount(slots, wrong[owner, k], len(squares)) for k in range(n)]).astype(np.float32)
            step[-1] = 0
            squares += step * step
            model.weights += _RATE * step / np.sqrt(squares)
            seen = np.zeros((n, n))
            follows = np.flatnonzero(np.arange(1, len(true)) % _SEGMENT)
            np.add.at(seen, (true[follows], true[follows + 1]), 1)
            move_squares += (seen - moves) ** 2
            model.transitions += _RATE * (seen - moves) / np.sqrt(move_squares)
    return model


def fit(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> Model:
    """Learn from documents with text and lang outside fold 0 of 5, about ``sample_documents`` of each language."""
    known = docs.where((fold(5) != 0) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    rates = known.groupBy(F.col("lang").alias("_lang")).agg((F.lit(sample_documents) / F.count("*")).alias("_rate"))
    drawn = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(1_000_000)) < 1_000_000 * F.col("_rate")
    rows = known.select("doc_id", "lang", "text").join(F.broadcast(rates), F.col("lang") == F.col("_lang")).where(drawn).select("text", "lang").collect()
    return train(sorted((r["text"], r["lang"]) for r in rows))


def _summarise(model: Model, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    words, own = model.label(texts)
    sizes = np.diff(words.first)
    share = np.zeros((len(texts), max(1, len(model.languages))))
    if own.size:
        share[sizes > 0] = np.add.reduceat(own.astype(float), words.first[:-1][sizes > 0]) / sizes[sizes > 0, None]
    lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False) & (len(model.languages) > 0)
    best = share.argmax(axis=1)
    return [model.languages[i] if known else "und" for i, known in zip(best, lettered, strict=True)], np.where(lettered, np.clip(share.max(axis=1), 0, 1), 0)


def document_languages(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, lang_pred, score)``: the language of most words of each text, and its mean probability over all words.

    A text that is null or has no letter is ``und`` with score 0, as is every text if the model knows no language.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most=1 << 20):
                language, score = _summarise(model, part.column("text"))
                yield pa.record_batch([part.column("doc_id"), pa.array(language, pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def language_runs(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, start, end, lang)`` for each run of words of one language in a text, in words from 0; a word is a run of letters."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most=1 << 20):
                words, own = model.label(part.column("text"))
                if not own.size:
                    continue
                best, owner = own.argmax(axis=1), words.owner()
                opens = np.flatnonzero(np.concatenate(([True], (best[1:] != best[:-1]) | (owner[1:] != owner[:-1]))))
                text, base = owner[opens], words.first[owner[opens]]
                yield pa.record_batch([part.column("doc_id").take(pa.array(text)), pa.array(opens - base), pa.array(np.append(opens[1:], len(best)) - base),
                                       pa.array([model.languages[i] for i in best[opens]])], names=["doc_id", "start", "end", "lang"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, start long, end long, lang string")


def document_languages_job(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every text of the documents table."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return document_languages(docs, fit(docs)).select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score")
