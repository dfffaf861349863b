"""Exchange large sets of hashes between tasks, packed by hash range.

A task that holds millions of 64-bit hashes sends them as one row for each range of the
hash space instead of one row for each hash.  All equal hashes meet in the group of
their range, whose size is even because hashes are, and a hash that a task holds many
times can be sent once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def range_bits(docs: DataFrame, column: str = "text", bytes_each: int = 4 << 20) -> int:
    """How many leading hash bits make a range, so that each range serves about ``bytes_each`` of text."""
    total = docs.agg(F.sum(F.octet_length(column)).alias("n")).first()["n"] or 0
    return max(9, int(np.ceil(np.log2(max(total, 1) / bytes_each))))


def ranges(sorted_hashes: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The occupied ranges of sorted hashes: the range's number and where its hashes lie."""
    if not len(sorted_hashes):
        return
    number = sorted_hashes >> np.uint64(64 - bits)
    cuts = np.flatnonzero(np.concatenate(([True], number[1:] != number[:-1])))
    for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(number)], strict=True):
        yield int(number[a]), slice(a, b)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins in a sorted array."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.zeros(0, np.int64)


def pack(hashes: np.ndarray) -> bytes:
    """The upper 48 bits of sorted hashes, in six bytes each.

    The upper two bytes stand together, where they hardly change and compress to nothing.
    48 bits tell apart what one task or one pair of texts compares; they aren't meant to
    number the distinct values of a whole corpus.
    """
    return (hashes >> np.uint64(48)).astype(np.uint16).tobytes() + (hashes >> np.uint64(16)).astype(np.uint32).tobytes()


def unpack(packed: bytes) -> np.ndarray:
    """The hashes behind ``pack``, with zeros for the bits that it leaves out."""
    n = len(packed) // 6
    upper, lower = np.frombuffer(packed, np.uint16, n), np.frombuffer(packed, np.uint32, n, 2 * n)
    return (upper.astype(np.uint64) << np.uint64(48)) | (lower.astype(np.uint64) << np.uint64(16))


def pack_small(numbers: np.ndarray) -> bytes:
    """Whole numbers in two bytes each, or in four if one needs them."""
    return numbers.astype(np.uint32 if len(numbers) and numbers.max() > 65535 else np.uint16).tobytes()


def unpack_small(packed: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers behind ``pack_small``."""
    return np.frombuffer(packed, np.uint32 if len(packed) == 4 * n else np.uint16).astype(np.uint32)
