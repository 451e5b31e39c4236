"""Words and their hashes, found in whole Arrow text columns at once.

The operators that scan text in Python work on the UTF-8 bytes of a batch
with numpy: a table of 256 flags says which bytes belong to a word, and each
word gets a 64-bit hash.  A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RNG = np.random.default_rng(20240301)
BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = int(_RNG.integers(1, 2**62)) * 2 + 1
_SHIFT = np.uint64(32)
_MIX = np.uint64(0x9E3779B97F4A7C15)


#: Words hashed in one step, which bounds the memory it takes.
HASHED_AT_ONCE = 1 << 18


def byte_table(excluded: bytes) -> np.ndarray:
    """Flags of the bytes that belong to words: all but ``excluded``.  Bytes
    of non-ASCII characters are always part of a word."""
    table = np.ones(256, dtype=bool)
    table[list(excluded)] = False
    return table


#: Runs of anything but ASCII white space.
NON_SPACE = byte_table(b" \t\n\x0b\x0c\r")
#: Runs of digits, a-z and non-ASCII characters, for text in lower case.
ALPHANUMERIC = byte_table(bytes(c for c in range(128) if not (48 <= c <= 57 or 97 <= c <= 122)))
#: For ``bytes.translate``: A-Z in lower case, everything else as it is.
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows, fewer at a time, which bounds the memory that arrays
    over their bytes and words take."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def bounded_batches(batches: Iterator[pa.RecordBatch], column: int, rows: int = 1000, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows, at most ``rows`` and about ``size`` bytes of the text
    ``column`` at a time, so that many long texts do not meet in one step.  A
    single longer text comes alone."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start, done = 0, 0
        while start < batch.num_rows:
            until = min(start + rows, max(start + 1, int(np.searchsorted(ends, done + size, side="right"))))
            yield batch.slice(start, until - start)
            start, done = until, ends[until - 1]


def flat_bytes(column: pa.Array, translate: bytes | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts (one more
    entry for the end)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64, count=len(column) + 1, offset=8 * column.offset)
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    raw = memoryview(data)[bounds[0]:bounds[-1]]
    if translate is not None:
        raw = bytes(raw).translate(translate)
    return np.frombuffer(raw, dtype=np.uint8), bounds - bounds[0]


def find_words(data: np.ndarray, bounds: np.ndarray,
               table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each text the number of
    words before it (one more entry for the total)."""
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return none, none, np.zeros(len(bounds), dtype=np.int64)
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = table[data]
    begins, ends = inside.copy(), np.zeros(len(data) + 1, dtype=bool)
    begins[1:] &= ~inside[:-1]
    ends[1:] = inside[:-1] & ~inside[1:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts - 1]]
    begins[cuts] = True
    ends[cuts] = True
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends), np.searchsorted(starts, bounds)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; a bijection."""
    values = (values ^ (values >> _SHIFT)) * _MIX
    return values ^ (values >> _SHIFT)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    for k in range(0, len(starts), HASHED_AT_ONCE):
        begin, lengths = starts[k:k + HASHED_AT_ONCE], (ends - starts)[k:k + HASHED_AT_ONCE]
        powers = np.full(int(lengths.max()), _BASE, dtype=np.uint64)
        powers[0] = 1
        powers = np.cumprod(powers, dtype=np.uint64)
        before = np.cumsum(lengths) - lengths
        place = np.arange(int(lengths.sum())) - np.repeat(before, lengths)
        letters = data[place + np.repeat(begin, lengths)]
        total = np.add.reduceat(BYTE_VALUES[letters] * powers[place], before)
        hashes[k:k + HASHED_AT_ONCE] = mix(total + lengths.astype(np.uint64))
    return hashes


def hash_windows(words: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive word hashes."""
    count = len(words) - width + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(count, np.uint64(width))
    for k in range(width):
        total = total * np.uint64(_BASE) + words[k:k + count]
    return mix(total)
