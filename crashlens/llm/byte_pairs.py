"""Byte-level BPE encoding and decoding of whole text columns.

A text is split by the vocabulary's pattern and every piece is encoded on its own.  The
pieces that a task hasn't met yet are encoded together: they stand as rows of padded
matrices, one for each range of lengths, and in each round every row merges its leftmost
pair of lowest rank.  Pair ranks come from a hash table in numpy.  A merge shortens a row
by one, so the matrix is packed again after each round, and rows without a pair leave it.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.words import mix, slices
from crashlens.sources.tables import table_path

#: How texts are split before merging: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

_NONE = np.int64(1) << 40
_LENGTHS = (4, 8, 12, 16, 24, 32, 48, 64, 128, 256, 512)
_REMEMBERED = 200_000
_PIECES_AT_ONCE = 1 << 20


class Merges:
    """The merge table of a vocabulary: for a pair of adjacent tokens, the token they make."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_to_id = np.array([ranks[bytes([i])] for i in range(256)], np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = pairs
        keys, values = np.fromiter(pairs, np.int64, len(pairs)), np.fromiter(pairs.values(), np.int64, len(pairs))
        self.mask = np.int64((1 << max(4, (4 * len(pairs)).bit_length())) - 1)
        self.keys, self.values = np.full(self.mask + 1, -1), np.full(self.mask + 1, _NONE)
        slot = self._slot(keys)
        while len(keys):
            first = np.zeros(len(keys), bool)
            first[np.unique(slot, return_index=True)[1]] = True
            first &= self.keys[slot] < 0
            self.keys[slot[first]], self.values[slot[first]] = keys[first], values[first]
            keys, values, slot = keys[~first], values[~first], (slot[~first] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return mix(keys.view(np.uint64)).view(np.int64) & self.mask

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged token of each pair, or a number above all tokens. A negative token stands for padding."""
        keys = (left << 32 | right).ravel()
        out = np.full(len(keys), _NONE)
        at = np.flatnonzero((left.ravel() >= 0) & (right.ravel() >= 0))
        slot = self._slot(keys[at])
        while len(at):
            there = self.keys[slot]
            found = there == keys[at]
            out[at[found]] = self.values[slot[found]]
            on = ~found & (there >= 0)
            at, slot = at[on], (slot[on] + 1) & self.mask
        return out.reshape(left.shape)

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all pieces, one after another, and how many each piece has."""
        found: list = [None] * len(pieces)
        by_length: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            whole = self.ranks.get(piece)
            if whole is not None:
                found[i] = (whole,)
            elif len(piece) > _LENGTHS[-1]:
                found[i] = self._encode_long(piece)
            else:
                by_length.setdefault(next(n for n in _LENGTHS if len(piece) <= n), []).append(i)
        for width, rows in by_length.items():
            for at in range(0, len(rows), step := max(1, (1 << 20) // width)):
                self._encode_rows(pieces, np.array(rows[at : at + step]), width, found)
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((x for own in found for x in own), np.int32, int(counts.sum())), counts

    def _encode_rows(self, pieces: list[bytes], rows: np.ndarray, width: int, found: list) -> None:
        padded = b"".join(pieces[i].ljust(width, b"\0") for i in rows.tolist())
        tokens = self.bytes_to_id[np.frombuffer(padded, np.uint8)].reshape(-1, width)
        tokens[np.arange(width) >= np.array([len(pieces[i]) for i in rows.tolist()])[:, None]] = -1
        ranks = self.look_up(tokens[:, :-1], tokens[:, 1:])
        while len(rows):
            best = ranks.argmin(axis=1)
            each = np.arange(len(rows))
            merged = ranks[each, best]
            done = merged == _NONE
            if done.any():
                for i, own in zip(rows[done].tolist(), tokens[done].tolist(), strict=True):
                    found[i] = own[: own.index(-1)] if own[-1] < 0 else own
                rows, tokens, ranks, best, merged = (x[~done] for x in (rows, tokens, ranks, best, merged))
                each = np.arange(len(rows))
                if not len(rows):
                    return
            tokens[each, best] = merged
            tokens = _without(tokens, best + 1)
            if tokens.shape[1] == 1:
                ranks = np.full((len(rows), 1), _NONE)
                continue
            # Only the pairs on either side of the new token change.
            ranks = _without(ranks, np.minimum(best, ranks.shape[1] - 1))
            for at in (best - 1, best):
                own = np.flatnonzero((at >= 0) & (at < ranks.shape[1]))
                ranks[own, at[own]] = self.look_up(tokens[own, at[own]], tokens[own, at[own] + 1])

    def _encode_long(self, piece: bytes) -> list[int]:
        """The same merges for one very long piece, in time that hardly grows faster than its length."""
        tokens = self.bytes_to_id[np.frombuffer(piece, np.uint8)].tolist()
        n = len(tokens)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        get = self.pairs.get
        heap = [(r, i) for i in range(n - 1) if (r := get(tokens[i] << 32 | tokens[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if tokens[i] < 0 or j >= n or get(tokens[i] << 32 | tokens[j]) != rank:
                continue
            tokens[i], tokens[j], after[i] = rank, -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for a in (before[i], i):
                if a >= 0 and after[a] < n and (r := get(tokens[a] << 32 | tokens[after[a]])) is not None:
                    heapq.heappush(heap, (r, a))
        return [x for x in tokens if x >= 0]


def _without(matrix: np.ndarray, column: np.ndarray) -> np.ndarray:
    """The matrix without one element of each row."""
    kept = np.ones(matrix.shape, bool)
    kept[np.arange(len(matrix)), column] = False
    return matrix[kept].reshape(len(matrix), -1)


class _Pieces(dict):
    """Numbers the distinct pieces as they come; ``new`` has those without tokens yet."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []
        self.tokens, self.first = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        self.new.append(piece)
        return number

    def learn(self, merges: Merges) -> None:
        tokens, counts = merges.encode([x.encode() for x in self.new])
        self.tokens = np.concatenate((self.tokens, tokens))
        self.first = np.concatenate((self.first, self.first[-1] + np.cumsum(counts)))
        self.new = []


@lru_cache(1)
def _merges(ranks: bytes) -> Merges:
    return Merges(_parse(ranks))


def _parse(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}


def _pieces(split, text: str) -> Iterator[list[str]]:
    """The pieces of a text, in lists of limited length."""
    if len(text) <= _PIECES_AT_ONCE:
        yield split.findall(text)
        return
    some = []
    for match in split.finditer(text):
        some.append(match[0])
        if len(some) == _PIECES_AT_ONCE:
            yield some
            some = []
    yield some


def _gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges of ``values`` that begin at ``starts``, one after another."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


def _encoder(ranks: bytes, pattern: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges, split, known = _merges(ranks), regex.compile(pattern), _Pieces()
        for batch in batches:
            for part in slices(batch, most=2 << 20):
                if len(known) > _REMEMBERED:
                    known = _Pieces()
                numbers, counts = [], []
                for text in part.column("text").to_pylist():
                    own = [np.fromiter(map(known.__getitem__, some), np.int32, len(some)) for some in _pieces(split, text or "")]
                    numbers += own
                    counts.append(sum(map(len, own)))
                known.learn(merges)
                numbers = np.concatenate(numbers)
                lengths = np.diff(known.first)[numbers]
                tokens = _gather(known.tokens, known.first[numbers], lengths)
                ends = np.concatenate(([0], np.cumsum(lengths)))[np.concatenate(([0], np.cumsum(counts)))]
                yield pa.record_batch([part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens))], names=["doc_id", "tokens"])
    return encode


def _decoder(ranks: bytes):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_id = {rank: token for token, rank in _parse(ranks).items()}
        words = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts, data = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(words), np.uint8)
        for batch in batches:
            decoded = []
            for row in batch.column("tokens"):
                tokens = row.values.to_numpy() if row.is_valid else np.zeros(0, np.int32)
                decoded.append(_gather(data, starts[tokens], lengths[tokens]).tobytes())
            yield pa.record_batch([*batch.columns, pa.array(decoded, pa.binary())], names=[*batch.schema.names, "decoded"])
    return decode


def read_ranks(path: str | None = None) -> bytes:
    """The rank file of a vocabulary: a token in base64 and its rank on each line."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)).read_bytes()


def encode(docs: DataFrame, ranks: bytes, pattern: str = SPLIT) -> DataFrame:
    """``(doc_id, tokens)`` for every row of ``docs`` (columns doc_id and text; others are ignored).

    A null or empty text has no tokens.  Strings that other tools treat as special tokens are ordinary text.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_encoder(ranks, pattern), "doc_id long, tokens array<int>")


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that the row's ``tokens`` stand for; null tokens give no bytes."""
    encoded = encoded.select("doc_id", "tokens")
    return encoded.mapInArrow(_decoder(ranks), "doc_id long, tokens array<int>, decoded binary")


def token_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Token count of every text, with digests of its tokens and of the text decoded from them."""
    return decode(encode(docs, ranks), ranks).select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_digests_job(spark: SparkSession, root: str) -> DataFrame:
    """Token digests of the documents table, by the vocabulary in TOKENIZER_DIR."""
    return token_digests(spark.read.parquet(table_path(root, "documents")), read_ranks())
