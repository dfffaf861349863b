"""Pack tokenized documents into training sequences of a fixed length, by best-two-fit.

A sequence is filled greedily with the longest pieces that still fit.  Then its shortest
piece is taken out again if two unpacked pieces fill the room better.  What a sequence
gets depends only on how many pieces of each length are left, so the sequences are
planned on those counts, and sequences of equal lengths are planned at once: the plan
has the size of the sequence length, not of the corpus.  Spark numbers the pieces of
each length and looks up their places.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from crashlens.llm.words import slices
from crashlens.session import work_dir
from crashlens.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
CAPACITY = 1024
#: The token that ends every document.
END = 2

_PIECES_AT_ONCE = 1 << 14
#: How byte-level BPE splits a text: contractions, letters, digits, other signs, white space.
_SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: Bytes that a vocabulary writes as themselves; it writes the others, in order, as the characters from 256 on.
_AS_IS = [*range(33, 127), *range(161, 173), *range(174, 256)]


class _Encoder:
    """Encodes texts with tiktoken, which gives the same ids much faster, or with tokenizers where it can't."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        own = json.loads(definition)
        special = {x["content"] for x in own["added_tokens"]}
        others = [i for i in range(256) if i not in _AS_IS]
        byte = {chr(i): i for i in _AS_IS} | {chr(256 + n): i for n, i in enumerate(others)}
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in own["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("vocabulary", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text)
        except ValueError:  # white space of very many characters in a row
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


def _cutter(tokenizer: str, end: int, capacity: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, closing = _Encoder(tokenizer), np.array([end], np.uint32)
        for batch in batches:
            for part in slices(batch):
                tokens = [x for text in part.column("text").fill_null("").to_pylist() for x in (encoder.encode(text), closing)]
                lengths = np.fromiter(map(len, tokens), np.int64, len(tokens)).reshape(-1, 2).sum(axis=1)
                yield from _pieces(part.column("doc_id"), np.concatenate(tokens), lengths, capacity)
    return cut


def _pieces(ids: pa.Array, tokens: np.ndarray, lengths: np.ndarray, capacity: int) -> Iterator[pa.RecordBatch]:
    """Cut documents of the given lengths, whose tokens stand one after another, into pieces."""
    n = -(-lengths // capacity)
    row = np.repeat(np.arange(len(n)), n)
    piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    opening = (lengths - (n - 1) * capacity)[row]
    start = np.where(piece == 0, 0, opening + (piece - 1) * capacity)
    length = np.where(piece == 0, opening, capacity)
    offsets = np.concatenate(([0], np.cumsum(length))) * tokens.itemsize
    held = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(offsets), pa.py_buffer(tokens)])
    for at in range(0, len(row), _PIECES_AT_ONCE):
        own = slice(at, at + _PIECES_AT_ONCE)
        yield pa.record_batch([ids.take(pa.array(row[own])), pa.array(piece[own], pa.int32()), pa.array(start[own]), pa.array(length[own]), held[own].cast(pa.binary())],
                              names=["doc_id", "piece", "start", "length", "tokens"])


def read_tokenizer(path: str | None = None) -> str:
    """The definition of a byte-level BPE tokenizer, by default the one in TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)).read_text()


def cut_documents(docs: DataFrame, tokenizer: str, end: int = END, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize every document and cut those longer than ``capacity``: ``(doc_id, piece, start, length, tokens)``.

    ``tokens`` holds the ids as unsigned 32-bit numbers, lowest byte first.  ``end`` follows each document's
    last token, so a null or empty text makes a piece of one token.  All pieces but a document's first are full.
    Strings of special tokens are ordinary text.  Repeated rows are documents of their own; other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _cutter(tokenizer, end, capacity), "doc_id long, piece int, start long, length long, tokens binary")


def best_two_fit(counts: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """Plan sequences for ``counts[n]`` pieces of each length n.

    Returns what a sequence holds, as the number of pieces of each length, and how many successive sequences
    hold just that.  The sequences are the same as if they were filled one by one.
    """
    left, plan = counts.astype(np.int64), []
    while left.any():
        before, held, gap = left.copy(), {}, capacity
        while gap and len(fits := np.flatnonzero(left[: gap + 1])):
            longest = int(fits[-1])
            held[longest] = n = min(int(left[longest]), gap // longest)
            left[longest] -= n
            gap -= n * longest
        shortest = min(held)
        needed = before - left
        if gap and sum(held.values()) > 1 and (pair := _best_pair(left, gap + shortest)) and sum(pair) > shortest:
            held[shortest] -= 1
            for length in pair:
                held[length] = held.get(length, 0) + 1
                needed[length] += 1
        used = np.zeros_like(left)
        used[list(held)] = list(held.values())
        some = np.flatnonzero(used)
        times = int(((before - needed)[some] // used[some]).min()) + 1
        left = before - times * used
        plan.append(({length: n for length, n in sorted(held.items(), reverse=True) if n}, times))
    return plan


def _best_pair(left: np.ndarray, room: int) -> tuple[int, int] | None:
    """The two lengths left that fill most of ``room``; of equal pairs that with the longest piece."""
    longest_up_to = np.maximum.accumulate(np.where(left > 0, np.arange(len(left)), 0))
    short = np.flatnonzero(left[: room // 2 + 1])
    long = longest_up_to[np.minimum(room - short, len(left) - 1)]
    fits = (long > short) | ((long == short) & (left[short] > 1))
    if not fits.any():
        return None
    best = int(np.argmax(np.where(fits, short + long, 0)))
    return int(short[best]), int(long[best])


def _counter(capacity: int):
    """Add the task's number and each row's number among the task's rows of the same length."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, task = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            length = batch.column("length").to_numpy()
            order = np.argsort(length, kind="stable")
            own = np.bincount(length, minlength=capacity + 1)
            nth = np.empty(len(length), np.int64)
            nth[order] = np.arange(len(length)) - np.repeat(np.cumsum(own) - own, own) + np.repeat(seen, own)
            seen += own
            yield pa.record_batch([*batch.columns, pa.array(np.full(len(length), task)), pa.array(nth)], names=[*batch.schema.names, "_task", "_nth"])
    return count


def _placer(plan: list[tuple[dict[int, int], int]]):
    """Look up the sequence and offset of the n-th piece of a length."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for held, times in plan:
        offset = 0
        for length, n in held.items():
            rows.append((length << 44 | taken.get(length, 0), sequence, offset, n))
            taken[length] = taken.get(length, 0) + n * times
            offset += n * length
        sequence += times
    first, sequences, offsets, each = np.array(sorted(rows), np.int64).reshape(-1, 4).T

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            number = length << 44 | batch.column("_nth").to_numpy()
            at = np.searchsorted(first, number, "right") - 1
            nth = number - first[at]
            own = [(name, column) for name, column in zip(batch.schema.names, batch.columns, strict=True) if name != "_nth"]
            own += [("sequence_id", pa.array(sequences[at] + nth // each[at])), ("offset", pa.array(offsets[at] + nth % each[at] * length))]
            yield pa.record_batch([column for _, column in own], names=[name for name, _ in own])
    return place


def _with_longs(df: DataFrame, *names: str) -> T.StructType:
    return T.StructType([*df.schema.fields, *(T.StructField(name, T.LongType()) for name in names)])


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every row of ``pieces`` a place: its ``sequence_id`` and its ``offset`` there.

    ``length`` must be from 1 to ``capacity``.  All columns stay; earlier ``sequence_id`` and ``offset`` columns are
    replaced.  Sequences are numbered from 0 and have no gaps inside.  Pieces of equal length may swap places between runs.
    """
    spark, path = pieces.sparkSession, work_dir(pieces.sparkSession, "packing")
    pieces = pieces.drop("sequence_id", "offset").withColumn("length", F.col("length").cast("long"))
    pieces.mapInArrow(_counter(capacity), _with_longs(pieces, "_task", "_nth")).write.parquet(path)
    numbered = spark.read.parquet(path)
    by_task = numbered.groupBy("_task", "length").agg(F.count("*").alias("_n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_task.groupBy("length").agg(F.sum("_n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_task")) - F.col("_n")
    numbered = (numbered.join(by_task.select("_task", "length", before.alias("_before")), ["_task", "length"])
                .withColumn("_nth", F.col("_before") + F.col("_nth")).select(*pieces.columns, "_nth"))
    return numbered.mapInArrow(_placer(best_two_fit(counts, capacity)), _with_longs(pieces, "sequence_id", "offset"))


def sequences(packed: DataFrame) -> DataFrame:
    """The tokens of every sequence, from packed pieces that kept their ``tokens``: ``(sequence_id, tokens)``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "tokens")))
    return packed.groupBy("sequence_id").agg(F.aggregate(parts, F.lit(b""), lambda all_, x: F.concat(all_, x["tokens"])).alias("tokens"))


def packed_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of the documents table lies in sequences of 1024 tokens, with a checksum of its tokens."""
    pieces = cut_documents(spark.read.parquet(table_path(root, "documents")), read_tokenizer())
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32")))
