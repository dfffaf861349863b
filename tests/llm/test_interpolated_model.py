"""The interpolated model against counts made in plain Python; all texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import isclose, log10

import numpy as np

from crashlens.llm.interpolated_model import Mixture, best_weight, expand, expand_hashes, score_texts, squeeze, squeeze_hashes

SCHEMA = "doc_id long, text string, training boolean, score string"


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "</s>"]


def corpus(n):
    rng = random.Random(2)
    follows = {f"w{i}": [f"w{rng.randrange(60)}" for _ in range(4)] for i in range(60)}
    rows = []
    for i in range(n):
        words = ["w0"]
        for _ in range(rng.randrange(3, 90)):
            words.append(rng.choice(follows[words[-1]]) if rng.random() < 0.8 else f"w{rng.randrange(60)}")
        rows.append((i, " ".join(words).replace("w1 ", "W1\n"), i % 5 != 0, "x"))
    return [*rows, (1000, None, True, "x"), (1001, "", False, "x"), (1002, "unseen unseen", False, "x"), (None, "w1 w2", False, "x"), (3, "w3", None, "x")]


def test_counts_and_scores(spark):
    rows = corpus(300)
    found = score_texts(spark.createDataFrame(rows, SCHEMA)).collect()
    known = Counter(t for _, text, training, _ in rows if training for t in tokens(text))
    total = sum(known.values())
    expected = []
    for doc_id, text, _, _ in rows:
        own = tokens(text)
        expected.append((doc_id, len(own), sum(t in known for t in own), sum(log10((known[t] + 1) / (total + len(known) + 1)) for t in own)))
    order = lambda x: (str(x[0]), x[1])
    for r, e in zip(sorted(found, key=lambda r: order((r.doc_id, r.n_tokens))), sorted(expected, key=order), strict=True):
        assert (r.doc_id, r.n_tokens, r.n_known, r.train_tokens) == (*e[:3], total) and isclose(r.base_score, e[3], rel_tol=1e-9)
    held = [r for r in found if r.doc_id is not None and r.doc_id < 300 and r.doc_id % 5 == 0]
    # Most words follow one of four: knowing the word before saves well over a third of a digit for each token.
    assert sum(r.score - r.base_score for r in held) > 0.33 * sum(r.n_tokens for r in held)


def test_probabilities_of_all_next_words_sum_to_one():
    texts = [tokens(text) for _, text, training, _ in corpus(60) if training]
    words, pairs, triples = (Counter(run for own in texts for run in zip(*(own[i:] for i in range(n)), strict=False)) for n in (1, 2, 3))
    mixture = Mixture(sum(words.values()), len(words), len(texts))
    mixture.of_words, mixture.of_runs[:] = 0.9, np.linspace(0, 0.9, 66)
    a, b = next(own for own in texts if len(own) > 5)[2:4]
    total = 0.0
    for (word,) in [*words, ("unseen",)]:
        counts = [[0, words[b,], words[word,]], [0, pairs[a, b], pairs[b, word]], [0, 0, triples[a, b, word]]]
        total += mixture.probability([np.array(x) for x in counts], np.array([3]))[2]
    assert isclose(total, 1)


def test_scores_against_plain_counts(spark):
    """Every score by the formula, from counts of word runs kept in dictionaries and weights learned one token at a time."""
    rows = [(i, text, training) for i, text, training, _ in corpus(80) if i is not None and training is not None]
    runs, before, learned = Counter(), Counter(), []
    for _, text, training in rows:
        own = ["<s>", *tokens(text)]
        for i in range(1, len(own) * training):
            for n in (1, 2, 3):
                runs[n, tuple(own[max(0, i - n + 1) : i + 1])] += 1
                before[n, tuple(own[max(0, i - n + 1) : i])] += 1
            learned.append((own, i))
    distinct, weights = sum(n == 1 for n, _ in runs), {}

    def probability(own, i, n, out):
        if n == 0:
            return 1 / (distinct + 1)
        context = max(0, before[n, tuple(own[max(0, i - n + 1) : i])] - out)
        estimate = (runs[n, tuple(own[max(0, i - n + 1) : i + 1])] - out) / max(1, context)
        weight = weights.get((n, context.bit_length() if n > 1 else 1), 0)
        return weight * estimate + (1 - weight) * probability(own, i, n - 1, out)

    for n in (1, 2, 3):
        ratios = {}
        for own, i in learned:
            context = before[n, tuple(own[max(0, i - n + 1) : i])] - 1
            estimate = (runs[n, tuple(own[max(0, i - n + 1) : i + 1])] - 1) / max(1, context)
            ratios.setdefault(context.bit_length() if n > 1 else 1, []).append(estimate / probability(own, i, n - 1, 1))
        weights |= {(n, bucket): best_weight(np.array(x), np.ones(len(x))) for bucket, x in ratios.items() if bucket}
    found = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, training boolean")).collect()}
    for doc_id, text, _ in rows:
        own = ["<s>", *tokens(text)]
        expected = sum(log10(probability(own, i, 3, 0)) for i in range(1, len(own)))
        # The library learns its weights from ratios rounded to eighths of a doubling.
        assert isclose(found[doc_id], expected, rel_tol=0.01)


def test_equal_blocks_and_a_long_text(spark):
    long = "a b c d " * 600_000
    rows = [(1, "x y z", True), (2, long, True), (1, "x y z", True)]
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string, training boolean").repartition(3, "text")).collect()
    assert sorted((r.doc_id, r.n_tokens, r.train_tokens) for r in found) == [(1, 4, 2_400_009), (1, 4, 2_400_009), (2, 2_400_001, 2_400_009)]
    assert next(r.score for r in found if r.doc_id == 2) > -2000


def test_nothing_to_learn_from(spark):
    rows = score_texts(spark.createDataFrame([(1, "a b", False, "x")], SCHEMA)).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.score) for r in rows] == [(3, 0, 0, 0.0)]
    assert score_texts(spark.createDataFrame([], SCHEMA)).collect() == []


def test_small_parts():
    for numbers in ([], [0], [3, 255, 256, 70_000], [1 << 40]):
        assert expand(squeeze(np.array(numbers, np.int64))).tolist() == numbers
    hashes = np.array([1 << 20, 1 << 20, (1 << 63) + (5 << 16), (1 << 64) - (1 << 16)], np.uint64)
    assert all((expand_hashes(squeeze_hashes(hashes, bits), bits) == hashes).all() for bits in (48, 64))
    # With ratio 0 in one case of four and 4 otherwise, w = 2/3 is best.
    assert isclose(best_weight(np.array([0.0, 4.0]), np.array([1.0, 3.0])), 2 / 3, abs_tol=1e-3)
