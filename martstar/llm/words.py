"""Word boundaries and word hashes of whole Arrow text columns, without per-word Python.

Texts stay in their UTF-8 buffer. A polynomial prefix sum over the bytes gives
every word a 64-bit hash in a handful of numpy passes, and the same trick over
word hashes gives hashes of word n-grams. Work proceeds in slices of a few
million bytes, so memory does not follow the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
SLICE_BYTES = 2 << 20

_rng = np.random.Generator(np.random.PCG64(20240607))
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) | U64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)

#: Bytes that belong to words: everything but ASCII white space.
SPACED = np.ones(256, dtype=bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False
#: Bytes that belong to words: ASCII letters and digits, and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits are usable as a hash."""
    values = values ^ (values >> U64(32))
    values = values * U64(0xD6E8FEB86659FD93)
    values = values ^ (values >> U64(32))
    values = values * U64(0xD6E8FEB86659FD93)
    return values ^ (values >> U64(32))


def _power_table(factor: int, size: int) -> np.ndarray:
    table = _powers.get(factor)
    if table is None or len(table) < size:
        table = np.full(max(size, SLICE_BYTES + 1), factor, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if len(table) <= 2 * SLICE_BYTES:
            _powers[factor] = table
    return table


@dataclass
class Words:
    """The words of a run of texts: ``bounds[i]:bounds[i + 1]`` are those of text ``i``."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def room(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        return np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self.starts))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its texts; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows with about ``size`` text bytes, and at least one row.

    Yields each run with the bytes of its texts and their offsets."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, offsets = text_buffer(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
            end = min(end, batch.num_rows)
            yield (batch.slice(row, end - row), data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
            row = end


def find_words(data: np.ndarray, offsets: np.ndarray, members: np.ndarray = SPACED, lower: bool = False) -> Words:
    """Words are maximal runs of the bytes in ``members`` within one text."""
    if lower:
        data = _LOWER[data]
    size = len(data)
    inside = members[data]
    filled = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[filled] = inside[filled]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    last = filled[1:] - 1
    closes[last] = inside[last]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    prefix = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, size + 1)[:size], out=prefix[1:])
    hashes = mix((prefix[ends] - prefix[starts]) * _power_table(_INVERSE, size + 1)[starts])
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), hashes)


def gram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words, as if the words were one text."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    if length <= 12:
        total = hashes[:count].copy()
        for step in range(1, length):
            total *= U64(_BASE)
            total += hashes[step:step + count]
        return mix(total)
    prefix = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * _power_table(_BASE, len(hashes) + 1)[:len(hashes)], out=prefix[1:])
    return mix((prefix[length:] - prefix[:-length]) * _power_table(_INVERSE, len(hashes) + 1)[:count])


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest of each ``width`` consecutive values; the rightmost of equals."""
    count = len(values) - width + 1
    if count <= 0:
        return np.zeros(0, dtype=np.int64)
    best, where, reach = values, np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        later, later_where = best[step:], where[step:]
        keep = len(later)
        take = later <= best[:keep]
        best, where = np.where(take, later, best[:keep]), np.where(take, later_where, where[:keep])
        reach += step
    return where[:count]


def lists(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Group consecutive ``values`` into lists with these lengths."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), values)
