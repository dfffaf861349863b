"""Byte-level BPE against the tiktoken library, and round trips."""

from __future__ import annotations

import random

import pytest
import tiktoken

from crashlens.llm.byte_pairs import SPLIT, Merges, _parse, decode, encode, read_ranks, token_digests

ODD = [None, "", " ", "a", "\n\n  x", "don't we'll I'M", "é漢字🙂 ñandú", "<|endoftext|>", "x" * 3000, "ab" * 700, "1234567 89", "a b\r\n\t c  ", "=-" * 40 + "!!"]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=_parse(ranks), special_tokens={})


def test_matches_tiktoken(spark, sf0001, ranks, reference):
    texts = ODD + [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, tokens string")
    rows = decode(encode(docs, ranks), ranks).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.tokens == reference.encode_ordinary(texts[r.doc_id] or "")
        assert r.decoded == (texts[r.doc_id] or "").encode()


def test_matrix_and_heap_agree(ranks, reference):
    merges, rng = Merges(_parse(ranks)), random.Random(1)
    pieces = [bytes(rng.choice(b"aeinst \xc3\xa9") for _ in range(rng.randrange(1, 500))) for _ in range(200)]
    tokens, counts = merges.encode(pieces)
    at = 0
    for piece, n in zip(pieces, counts.tolist(), strict=True):
        assert tokens[at : at + n].tolist() == merges._encode_long(piece) or piece in merges.ranks
        at += n


def test_empty_table(spark, ranks):
    assert token_digests(spark.createDataFrame([], "doc_id long, text string"), ranks).collect() == []
