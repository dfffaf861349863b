"""Word hashes of whole text columns, computed on the column's bytes.

A text's words are its runs of bytes outside a separator set, with A-Z lower-cased.
Every word gets a 64-bit hash (a polynomial over its bytes, then mixed), so shingles,
counts and comparisons need no Python object per word.  Two different words share a
hash with a chance of about 1 in 10^19 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Every ASCII character but letters and digits: for words without their punctuation.
PUNCTUATION = bytes(i for i in range(128) if not chr(i).isalnum())

_BASE = 0x9E3779B97F4A7C15 | 1
_SEGMENT = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    out[1:] = np.uint64(base)
    return np.multiply.accumulate(out)


_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_CODES[65:91] = _CODES[97:123]
_UP = _powers(_BASE, 1)
_DOWN = _UP


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _UP, _DOWN
    if len(_UP) < n:
        _UP, _DOWN = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)
    return _UP, _DOWN


@dataclass
class Words:
    """The words of some texts. Text i has words ``first[i]`` to ``first[i + 1]``, each with its hash and byte range."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def owner(self) -> np.ndarray:
        """For each word the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def slices(batch: pa.RecordBatch, column: str = "text", most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds about ``most`` bytes of text, or one longer text."""
    offsets = text_bytes(batch.column(column))[1]
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes behind a text column and its offsets; a null text is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Find and hash the words of every text."""
    data, offsets = text_bytes(texts)
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    inside = inside[data]
    edges = offsets[offsets < len(data)]
    before = np.empty_like(inside)
    before[:1], before[1:] = False, inside[:-1]
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:], after[:-1] = False, inside[1:]
    after[edges[edges > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(_hash(data, starts, ends), np.searchsorted(starts, offsets), starts, ends)


def _hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + _SEGMENT, "right")))
        up, down = _power_tables(max(_SEGMENT, int(ends[to - 1] - low)) + 1)
        sums = np.zeros(ends[to - 1] - low + 1, np.uint64)
        np.cumsum(_CODES[data[low : ends[to - 1]]] * up[: len(sums) - 1], out=sums[1:])
        s = starts[at:to] - low
        out[at:to] = mix((sums[ends[at:to] - low] - sums[s]) * down[s])
        at = to
    return out


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every run of ``n`` successive word hashes; entry i starts at word i."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(hashes) - n + 1, np.uint64)
    for i in range(n):
        out = out * np.uint64(_BASE) + hashes[i : i + len(out)]
    return mix(out)


def shingle_sets(words: Words, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``n``-word shingles of every text, sorted, and the offsets of each text's set.

    A text of fewer words has its whole word sequence as its only shingle; one without words has none.
    """
    grams = window_hashes(words.hashes, n)
    sets, sizes = [], np.zeros(len(words.first), np.int64)
    for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
        if b - a >= n:
            own = np.sort(grams[a : b - n + 1])
            own = own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif b > a:
            own = window_hashes(words.hashes[a:b], b - a) + np.uint64(b - a)
        else:
            continue
        sets.append(own)
        sizes[i + 1] = len(own)
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), np.cumsum(sizes)
