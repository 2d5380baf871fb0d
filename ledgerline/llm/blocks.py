"""Whole texts as byte arrays: numpy views of Arrow columns, word boundaries and rolling hashes.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. A block is a slice of an Arrow batch of a few megabytes, or one document if it is longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
BASE = 0x9E3779B97F4A7C15


def text_blocks(
    batch: pa.RecordBatch, column: str = "text", size: int = BLOCK_BYTES
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, UTF-8 bytes, offsets) for slices of a batch, of ``size`` bytes or one longer
    text; null counts as empty."""
    texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_bounds(
    data: np.ndarray, offsets: np.ndarray, space: np.ndarray = SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document number of every word; words never cross documents. ``space`` tells for
    each byte whether it separates words."""
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    inside = np.concatenate([[False], ~space[data], [False]])
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def per_document(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``marks`` (one value a byte) within each document."""
    total = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits can be used (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


PRIMES = (2147483647, 2147483629, 2147483587)  # the greatest under 2**31


@lru_cache(maxsize=12)
def _powers(base: int, prime: int, log_size: int) -> np.ndarray:
    """1, base, base**2 and so on, modulo ``prime``."""
    powers = np.ones(1, np.uint64)
    for k in range(log_size):
        powers = np.concatenate([powers, powers * np.uint64(pow(base, 1 << k, prime)) % np.uint64(prime)])
    return powers.astype(np.uint32)


class PrefixPolynomial:
    """Fingerprints of any substrings of ``data``, each in constant time, after Rabin and Karp.

    Prefix sums of a polynomial modulo a prime are made independent of the position with the
    inverse of the base, so equal substrings have equal fingerprints (under 2**31) wherever they start.
    """

    def __init__(self, data: np.ndarray, prime: int = PRIMES[0], base: int = BASE):
        self._base, self._prime = base % prime, prime
        self._log_size = max(12, int(len(data)).bit_length())
        terms = (data + np.uint64(1)) * _powers(self._base, prime, self._log_size)[: len(data)]
        if len(data) > 1 << 24:  # then the sum of long substrings would pass 64 bits
            terms %= np.uint64(prime)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        prime = np.uint64(self._prime)
        inverse = _powers(pow(self._base, -1, self._prime), self._prime, self._log_size)
        return (self._sums[ends] - self._sums[starts]) % prime * inverse[starts] % prime


class RollingHash:
    """64-bit hashes of any substrings of ``data``, from their fingerprints modulo two primes."""

    def __init__(self, data: np.ndarray):
        self._high, self._low = (PrefixPolynomial(data, prime) for prime in PRIMES[:2])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix(self._high.of(starts, ends) << np.uint64(32) | self._low.of(starts, ends))


def windows(hashes: np.ndarray, document: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` consecutive words and the number of its first word; runs
    never cross documents."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(document[:count] == document[size - 1 :])
    total = np.zeros(len(first), np.uint64)
    for k in range(size):
        total = (total + hashes[first + k]) * np.uint64(BASE)
    return mix(total), first
