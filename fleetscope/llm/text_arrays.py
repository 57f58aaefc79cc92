"""Whole Arrow batches of text as flat numpy arrays: bytes, words and rolling hashes.

A batch's texts lie back to back in one byte buffer, so a handful of numpy passes
tokenise and hash all of them at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa

#: Odd base of the polynomial hash modulo 2**64.
BASE = 0x5851F42D4C957F2D
#: Texts are handled in slices of about this many bytes, so working arrays stay small.
SLICE_BYTES = 2 << 20
#: Slices of more bytes get a hash of their own.
LONG_SLICE = 128

_powers: list[np.ndarray] = []


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, UTF-8 bytes, row offsets into them); null texts are empty."""
    column = column.fill_null("").cast(pa.large_string())
    rows = len(column)
    if not rows:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64, count=column.offset + rows + 1)[column.offset :]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < rows:
        end = int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1
        end = min(rows, max(first + 1, end))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words (runs without ASCII whitespace), and each text's offset into them."""
    n = len(data)
    inside = (data != 32) & ((data < 9) | (data > 13))
    opens = np.ones(n, dtype=bool)
    opens[1:] = ~inside[:-1]
    opens[offsets[:-1][offsets[:-1] < n]] = True
    closes = np.ones(n, dtype=bool)
    closes[:-1] = ~inside[1:]
    last = offsets[1:] - 1
    closes[last[last >= 0]] = True
    starts = np.flatnonzero(inside & opens)
    ends = np.flatnonzero(inside & closes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, kept between batches unless one huge text needed them."""
    if _powers and len(_powers[0]) >= n:
        return _powers
    tables = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        table = np.full(1 << max(16, int(n).bit_length()), base, dtype=np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    if n <= 2 * SLICE_BYTES:
        _powers[:] = tables
    return tables


def scramble(values: np.ndarray) -> np.ndarray:
    """Bijective mixing of 64-bit values, so that every bit depends on all bits."""
    values = values ^ (values >> np.uint64(33))
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


class SliceHasher:
    """Hashes of any slices of one symbol sequence, each in constant time."""

    def __init__(self, symbols: np.ndarray):
        self.forward, self.inverse = _power_tables(len(symbols) + 1)
        self.sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
        terms = symbols.astype(np.uint64)
        terms += np.uint64(1)
        terms *= self.forward[: len(symbols)]
        np.cumsum(terms, out=self.sums[1:])

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return scramble((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def grams(self, size: int) -> np.ndarray:
        """Hash of the ``size`` symbols from each position on."""
        count = max(0, len(self.sums) - size)
        return scramble((self.sums[size:] - self.sums[:count]) * self.inverse[:count])


def slice_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of slices of bytes, whatever their size.

    Some long texts that differ in a regular way have equal polynomials modulo 2**64, so long slices are hashed one by one.
    """
    hashes = SliceHasher(data).slices(starts, ends)
    for i in np.flatnonzero(ends - starts > LONG_SLICE):
        hashes[i] = int.from_bytes(blake2b(data[starts[i] : ends[i]], digest_size=8).digest(), "little")
    return hashes
