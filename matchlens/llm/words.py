"""Words of whole texts as numpy arrays.

Word boundaries and 64-bit word hashes are computed from the UTF-8 bytes of an
Arrow column with array operations, so no Python object is made per word. A word
is a run of bytes other than ASCII white space. Equal words have equal hashes in
every process and on every machine.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SEGMENT = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_BYTES = np.random.default_rng(20240229).integers(0, _MASK, 256, dtype=np.uint64, endpoint=True)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


@dataclass
class Words:
    """All words of a block of texts, in order; text ``i`` has the words ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def blocks(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int, max_rows: int = 8192) -> Iterator[pa.RecordBatch]:
    """The same rows in blocks whose texts hold about ``max_bytes``; one longer text is a block of its own."""
    for batch in batches:
        sizes = np.diff(text_bytes(batch.column(column))[1])
        at, total = 0, 0
        for i, size in enumerate(sizes):
            if i > at and (total + size > max_bytes or i - at >= max_rows):
                yield batch.slice(at, i - at)
                at, total = i, 0
            total += size
        if at < batch.num_rows:
            yield batch.slice(at)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text begins; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        steps = np.full(SEGMENT + 1, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return of(_BASE), of(pow(_BASE, -1, 1 << 64))


def split_words(column: pa.Array, lower: bool = False) -> Words:
    """Words of every text of ``column``; ``lower`` gives A-Z and a-z the same hash."""
    data, offsets = text_bytes(column)
    solid = ~SPACE[data]
    begin, end = solid.copy(), solid.copy()
    begin[1:] &= ~solid[:-1]
    end[:-1] &= ~solid[1:]
    first = offsets[:-1][offsets[:-1] < len(data)]
    last = offsets[1:][offsets[1:] > 0] - 1
    begin[first] = solid[first]
    end[last] = solid[last]
    starts, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
    return Words(span_hashes(data, starts, ends, lower), np.searchsorted(starts, offsets), starts, ends, data, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hashes of the byte spans ``starts:ends`` (in order, not overlapping) from prefix sums, a segment at a time."""
    table, (power, inverse) = _FOLDED if lower else _BYTES, _powers()
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = int(np.searchsorted(ends, low + SEGMENT, "right"))
        if to <= at:
            word = data[low : ends[at]].tobytes()
            digest = hashlib.blake2b(word.lower() if lower else word, digest_size=8).digest()
            out[at], at = np.frombuffer(digest, np.uint64)[0], at + 1
            continue
        part = table[data[low : ends[to - 1]]]
        part *= power[: len(part)]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part, out=sums[1:])
        s, e = starts[at:to] - low, ends[at:to] - low
        out[at:to] = (sums[e] - sums[s]) * inverse[s] + (e - s).astype(np.uint64)
        at = to
    return mix(out)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words inside one text, and the index of its first word."""
    h = words.hashes
    n = len(h) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = h[:n].copy()
    for i in range(1, size):
        total = _fold(total, h[i : i + n])
    left = words.bounds[1:][words.owner[:n]] - np.arange(n)
    whole = np.flatnonzero(left >= size)
    return mix(total[whole]), whole


def _fold(total: np.ndarray, more: np.ndarray) -> np.ndarray:
    return (total ^ (total >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) + more


SET_BITS = 50
_SET = np.uint64((1 << SET_BITS) - 1)


def shingle_sets(words: Words, size: int) -> np.ndarray:
    """The distinct ``size``-word shingles of every text, sorted, as ``text index << 50 | hash``.

    A text with fewer words has its whole sequence as its one shingle; a text
    without words has none. Takes up to 16,384 texts at a time.
    """
    hashes, first = windows(words, size)
    keys = [(words.owner[first].astype(np.uint64) << np.uint64(SET_BITS)) | (hashes & _SET)]
    counts = words.counts
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            total = words.hashes[words.bounds[short]]
            for i in range(1, n):
                total = _fold(total, words.hashes[words.bounds[short] + i])
            keys.append((short.astype(np.uint64) << np.uint64(SET_BITS)) | (mix(total + np.uint64(n)) & _SET))
    return np.unique(np.concatenate(keys))


def owners(keys: np.ndarray) -> np.ndarray:
    """The text index of each key made by :func:`shingle_sets`."""
    return (keys >> np.uint64(SET_BITS)).astype(np.int64)


def set_values(keys: np.ndarray) -> np.ndarray:
    """The shingle part of each key, the same for equal shingles of different texts."""
    return keys & _SET
