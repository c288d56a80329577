"""Words and word n-grams of whole text columns, hashed in NumPy inside Arrow-batched tasks.

A word is a run of bytes other than space and the control characters 9 to 13.
UTF-8 never uses those bytes inside a longer character, so cutting bytes and
cutting characters give the same words. Texts are hashed a slice of the batch
at a time, whatever their length; what stays in memory is 8 bytes per word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# Every ASCII character that is neither a letter nor a digit.
PUNCTUATION = np.array([n < 128 and not chr(n).isalnum() for n in range(256)])
_SAME = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_SAME >= 65) & (_SAME <= 90), _SAME + 32, _SAME).astype(np.uint8)
_BASE = 0x9E3779B97F4A7C15  # odd, so its powers can be inverted modulo 2**64
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def _powers_of(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class _Powers:
    """Powers of the hash base and of its inverse, up to the longest slice seen so far."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            self.up, self.down = _powers_of(_BASE, size), _powers_of(pow(_BASE, -1, 2**64), size)
        return self.up[:n], self.down[:n]


_powers = _Powers()


@dataclass
class Words:
    """Hashes of all words of a column in order; row i holds ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the row bounds in them; null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def hash_words(column: pa.Array | pa.ChunkedArray, lower: bool = True, gaps: np.ndarray = SPACE) -> Words:
    """Hash every word of every row, A-Z lower-cased first if ``lower``; null and empty rows have none.

    ``gaps`` says for each byte value whether it parts words.
    """
    data, bounds = utf8(column)
    hashes, firsts, lasts = [], [], []
    at = 0
    while at < len(data):
        end = _slice_end(data, bounds, at, gaps)
        part = data[at:end]
        gap = gaps[part]
        cut = np.zeros(len(part) + 1, bool)  # a row begins here, so a word does too
        inside = bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, end, "right")] - at
        cut[inside] = cut[0] = cut[-1] = True
        before = np.concatenate([[True], gap[:-1]])
        after = np.concatenate([gap[1:], [True]])
        starts = np.flatnonzero(~gap & (before | cut[:-1]))
        ends = np.flatnonzero(~gap & (after | cut[1:])) + 1
        up, down = _powers.upto(len(part) + 1)
        table = _BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(table[part] * up[:-1], out=sums[1:])
        hashes.append(mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)))
        firsts.append(starts + at)
        lasts.append(ends + at)
        at = end
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    firsts = join(firsts, np.int64)
    return Words(join(hashes, np.uint64), np.searchsorted(firsts, bounds), firsts, join(lasts, np.int64))


def _slice_end(data: np.ndarray, bounds: np.ndarray, at: int, is_gap: np.ndarray) -> int:
    """Where a slice that begins at ``at`` may end without cutting a word in two."""
    size = SLICE_BYTES
    while at + size < len(data):
        row = bounds[np.searchsorted(bounds, at + size, "right") - 1]
        gaps = np.flatnonzero(is_gap[data[at + size - 4096 : at + size]])
        space = at + size - 4096 + gaps[-1] if len(gaps) else at
        if max(row, space) > at:
            return int(max(row, space))
        size *= 2
    return len(data)


def ngram_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-word runs of every row, as ascending hashes, and the row bounds in them.

    A row with fewer than n words has its whole sequence as its only run; a row
    without words has none.
    """
    hashes, bounds = words.hashes, words.bounds
    counts = np.diff(bounds)
    runs = ngram_runs(hashes, n)
    sets = []
    for i in range(len(counts)):
        if counts[i] >= n:
            found = np.sort(runs[bounds[i] : bounds[i + 1] - n + 1])
            sets.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        else:
            sets.append(ngram_runs(hashes[bounds[i] : bounds[i + 1]], int(counts[i])))
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.concatenate([[0], np.cumsum(sizes)])


def ngram_runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of n words of one sequence."""
    if n == 0 or len(hashes) < n:
        return np.zeros(0, np.uint64)
    total = np.full(len(hashes) - n + 1, n, np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + hashes[k : k + len(total)]
    return mix(total)
