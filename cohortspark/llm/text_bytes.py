"""Vectorised word and line hashes over Arrow string columns.

A column's UTF-8 buffer is scanned once with numpy: separators split it into
pieces (words or lines) and every piece gets a 64-bit polynomial hash. No
Python object is made per word, and work arrays are bounded by a block of the
buffer, not by the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
BLOCK = 1 << 19

_RANDOM = np.random.default_rng(20240229)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _RANDOM.integers(1, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = values ^ (values >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def buffer_of(column: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its row offsets; nulls count as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    ends = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or ends[-1] == ends[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[ends[0]:ends[-1]]
    return (_LOWER[data] if fold_case else data), ends - ends[0]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def piece_hashes(data: np.ndarray, offsets: np.ndarray, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash every maximal run of non-separator bytes inside each row.

    Returns the hashes in text order and ``bounds``, where row ``i`` owns the
    pieces ``bounds[i]:bounds[i + 1]``.
    """
    codes = _BYTE_CODES.copy()
    codes[np.frombuffer(separators, np.uint8)] = 0
    inside = (codes != 0)[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    rows = offsets[:-1][offsets[:-1] < len(data)]
    begins[rows] = inside[rows]
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, offsets)
    out = np.empty(len(starts), np.uint64)
    room = min(len(data), 2 * BLOCK) + 1
    up, down = _powers(_BASE, room), _powers(_BASE_INVERSE, room)
    first = 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(starts, low + BLOCK)))
        high = starts[last] if last < len(starts) else len(data)
        if high - low > len(up):  # one piece longer than a block
            up = _powers(_BASE, high - low)
        values = codes[data[low:high]] * up[:high - low]
        at = starts[first:last] - low
        out[first:last] = np.add.reduceat(values, at) * down[at]
        first = last
    return mix(out), bounds


def row_shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words of one row.

    Fewer words than ``width`` make one shingle of all of them; no words, none.
    """
    size = min(width, len(words))
    if not size:
        return words
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total += words[k:len(words) - size + 1 + k] * _PLACES[k]
    return np.unique(mix(total + np.uint64(size)))


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of exactly ``width`` words, in order."""
    total = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        total += words[k:k + len(total)] * _PLACES[k]
    return mix(total)


def text_slices(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``most_bytes`` of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
    for low, high in zip(cuts, cuts[1:]):
        if high > low:
            yield batch.slice(low, high - low)
    pa.default_memory_pool().release_unused()  # of the batches before this one
