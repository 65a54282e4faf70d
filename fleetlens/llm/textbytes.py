"""Vectorised views of whole texts as UTF-8 bytes, for use inside Arrow tasks.

Texts arrive as Arrow columns; their bytes are read in place and cut into words
and hashed with numpy, a block of documents at a time, so no Python object is
made per word. A null text counts as empty.

Word hashes are 64-bit polynomial hashes over random byte codes. They depend on
the word's bytes alone, never on the block, the task or the machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.Generator(np.random.PCG64(20240301)).integers(1, 1 << 63, 256, dtype=np.uint64) * _U(2) + _U(1)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Membership table of the bytes in the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


# Words between ASCII white space.
SPACED = ~byte_set((0x20, 0x20), (0x09, 0x0D))
# Words of letters and digits; every byte beyond ASCII counts as a letter.
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
# Lines.
LINES = ~byte_set((0x0A, 0x0A))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first_row, end_row, data, bounds)``: the joined bytes of some rows
    and where each row starts in them (one more entry for the end). A text longer
    than ``block_bytes`` makes a block of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    n = len(column)
    if n == 0:
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset:column.offset + n + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(at, at[first] + block_bytes, side="right")) - 1
        end = min(n, max(end, first + 1))
        yield first, end, raw[at[first]:at[end]], at[first:end + 1] - at[first]
        first = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> _U(30))
    h = h * _U(0xBF58476D1CE4E5B9)
    h ^= h >> _U(27)
    h *= _U(0x94D049BB133111EB)
    h ^= h >> _U(31)
    return h


_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, _U), np.ones(1, _U))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, kept for the next block."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, min(2 * len(_powers[0]), BLOCK_BYTES + 1))
        grown = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            grown.append(np.multiply.accumulate(steps))
        if size > 8 * BLOCK_BYTES:
            return grown[0], grown[1]
        _powers = (grown[0], grown[1])
    return _powers


@dataclass
class Words:
    """Words of a block: byte positions, hashes, and each row's range of words."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def find_words(data: np.ndarray, bounds: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end positions of the maximal runs of ``letters`` within each row."""
    inside = letters[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """64-bit hash of the bytes in each span; equal bytes give equal hashes anywhere."""
    powers, inverses = _power_tables(len(data) + 1)
    codes = _CODES[LOWER] if fold_case else _CODES
    sums = np.empty(len(data) + 1, dtype=np.uint64)
    sums[0] = 0
    terms = codes[data]
    terms *= powers[:len(data)]
    np.cumsum(terms, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def words_of(data: np.ndarray, bounds: np.ndarray, letters: np.ndarray = SPACED, fold_case: bool = False) -> Words:
    starts, ends = find_words(data, bounds, letters)
    return Words(starts, ends, span_hashes(data, starts, ends, fold_case), np.searchsorted(starts, bounds))


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words inside one row, and its first word."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = words.hashes[:n].copy()
    for k in range(1, size):
        h *= _U(_BASE)
        h += words.hashes[k:k + n]
    last = np.repeat(words.bounds[1:], words.counts)[:n]
    first = np.flatnonzero(np.arange(size, n + size) <= last)
    return mix(h[first]), first


def row_sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` over each row's range."""
    sums = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def covered(first: np.ndarray, length: int | np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in some ``[first, first + length)``."""
    change = np.bincount(first, minlength=n + 1)[:n + 1] - np.bincount(first + length, minlength=n + 1)[:n + 1]
    return np.cumsum(change[:n]) > 0


def arrow_rows(schema: pa.Schema, **columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], type=f.type) for f in schema], schema=schema)
