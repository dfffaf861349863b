"""Documents packed into sequences: tokens against the tokenizer, plans against one sequence at a time."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from crashlens.llm.packing import best_two_fit, cut_documents, pack, packed_documents_job, read_tokenizer, sequences

ODD = [None, "", " ", "  ", "a", " a", "a ", "a  ", "\n \nfoo", "a\n \n b", "a   b  ", "x\t \ty \n", "don't we'll I'M 's", "it 's 12 34", "é漢字🙂 ñandú   x",
       "<|endoftext|> b", "x" * 3000, "ab " * 5000, "=-" * 40 + "!!", "　 　a", " " * 1_200_000 + "a", "\x1c \x1db", "\x85 \x85 q"]


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer()


def expected_tokens(tokenizer, texts):
    model = Tokenizer.from_str(tokenizer)
    model.encode_special_tokens = True
    return [model.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]


def filled_one_by_one(lengths, capacity):
    """Best-two-fit with a list of pieces and one sequence at a time."""
    left, out = sorted(lengths, reverse=True), []
    while left:
        held, gap = [], capacity
        while (fit := next((x for x in left if x <= gap), None)) is not None:
            left.remove(fit)
            held.append(fit)
            gap -= fit
        room = gap + held[-1]
        pairs = [(a + b, b, a) for i, b in enumerate(left) for a in set(left[i + 1 :]) if a + b <= room]
        if gap and len(held) > 1 and pairs and max(pairs)[0] > held[-1]:
            _, b, a = max(pairs)
            left.append(held.pop())
            left.sort(reverse=True)
            for x in (a, b):
                left.remove(x)
                held.append(x)
        out.append(tuple(sorted(held)))
    return out


def test_documents_are_cut_and_packed_whole(spark, sf0001, tokenizer):
    texts = ODD + [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts)], "doc_id long, text string, tokens string, length int").repartition(5)
    packed = pack(cut_documents(docs, tokenizer)).cache()
    found, places = defaultdict(list), defaultdict(list)
    for r in packed.collect():
        found[r.doc_id].append((r.piece, r.start, np.frombuffer(r.tokens, "<u4").tolist()))
        places[r.sequence_id].append((r.offset, r.length))
        assert len(r.tokens) == 4 * r.length
    for i, tokens in enumerate(expected_tokens(tokenizer, texts)):
        own = sorted(found[i])
        assert [x for _, _, part in own for x in part] == tokens, texts[i]
        assert [piece for piece, _, _ in own] == list(range(len(own)))
        assert all(len(part) == 1024 for _, _, part in own[1:])
        assert [start for _, start, _ in own] == [sum(len(p) for _, _, p in own[:k]) for k in range(len(own))]
    for own in places.values():
        own.sort()
        assert [offset for offset, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= 1024
    whole = {r.sequence_id: len(r.tokens) // 4 for r in sequences(packed).collect()}
    assert whole == {k: sum(n for _, n in own) for k, own in places.items()}


@pytest.mark.parametrize("seed", range(40))
def test_plan_equals_filling_one_by_one(seed):
    rng = random.Random(seed)
    capacity = rng.choice([5, 20, 64])
    lengths = [min(capacity, max(1, int(rng.expovariate(1 / rng.choice([3, 15, 30]))))) for _ in range(rng.randrange(1, 150))]
    lengths += [rng.randrange(1, capacity + 1)] * rng.randrange(100)
    plan = best_two_fit(np.bincount(lengths, minlength=capacity + 1), capacity)
    found = Counter()
    for held, times in plan:
        found[tuple(sorted(x for x, n in held.items() for _ in range(n)))] += times
    assert found == Counter(filled_one_by_one(lengths, capacity))


def test_few_more_sequences_than_tokens_need(spark, sf0001):
    r = packed_documents_job(spark, sf0001).selectExpr("sum(length) AS tokens", "max(sequence_id) + 1 AS used", "count(distinct sequence_id) AS n").first()
    assert r.used == r.n <= -(-r.tokens // 1024) * 1.02 + 1


def test_repeated_rows_and_many_equal_lengths(spark):
    pieces = spark.range(20_000, numPartitions=7).selectExpr("id % 3 AS doc_id", "IF(id % 4 = 0, 600, 400) AS length", "'x' AS offset")
    rows = pack(pieces, 1000).groupBy("sequence_id").agg({"length": "sum", "offset": "max"}).collect()
    assert len(rows) == 10_000 and sum(r["sum(length)"] for r in rows) == 5_000 * 600 + 15_000 * 400
    assert max(r["sum(length)"] for r in rows) <= 1000


def test_empty_table(spark, tokenizer):
    assert pack(cut_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer)).collect() == []
