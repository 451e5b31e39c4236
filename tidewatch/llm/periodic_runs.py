"""Passages that repeat themselves: the same words over and over.

A *run* is a stretch of words in which every word equals the one ``period``
words before, with the smallest such period, long enough (see ``is_long``) and
not extendable on either side.  All runs of a text are found, in time that does
not depend on how far apart the repeats are.

Periods below ``SMALL`` are found directly, by comparing each word with the one
so many words further on.  Longer ones come from *string synchronising sets*: at
each scale of 8, 16, 32 and so on words, the places whose window of words has the
least hash nearby.  Whether a place is chosen depends on the words around it
alone, so a repeat has the same places as the original, and two neighbouring
places with equal surroundings propose their distance as a period.  Stretches
with a far smaller period would have a chosen place in every repeat; they are
known from the smaller scales by then and left out.  Each proposal is extended
both ways with hashes of 1, 2, 4 and so on words.

Results for unusual rows: a null or empty text and one without words have no
runs and an empty collapsed text; repeated rows and null keys each give their own
row; an empty table gives an empty result.  A very long text is taken alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm import textscan

#: Periods from here on are found by synchronising sets.  A power of two.
SMALL = 8
_NEVER = np.uint64(2**64 - 1)
_FACTOR = np.uint64(0xD6E8FEB86659FD93)

#: Starts, ends (exclusive) and periods of runs.
Runs = tuple[np.ndarray, np.ndarray, np.ndarray]


def is_long(start: np.ndarray, end: np.ndarray, period: np.ndarray | int) -> np.ndarray:
    """Four repeats make a run, and six words at least."""
    return end - start >= np.maximum(6, 4 * period)


def _small_periods(words: np.ndarray) -> Iterator[Runs]:
    """Stretches of words that equal the word a few places further on."""
    for period in range(1, SMALL):
        same = words[period:] == words[:-period]
        edges = np.flatnonzero(np.diff(same.astype(np.int8), prepend=0, append=0))
        start, end = edges[::2], edges[1::2] + period
        long = is_long(start, end, period)
        yield start[long], end[long], np.full(int(long.sum()), period)


def _window_hashes(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of every 1, 2, 4 ... consecutive words, up to ``longest``."""
    levels = [words]
    while 2 << (len(levels) - 1) <= longest:
        part, size = levels[-1], 1 << (len(levels) - 1)
        levels.append(textscan.mix(part[:-size] * _FACTOR + part[size:]))
    return levels


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values, from the least values
    so far and still to come within blocks of that width."""
    blocks = np.full(-(-len(values) // width) * width, _NEVER)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    so_far = np.minimum.accumulate(blocks, axis=1).ravel()
    to_come = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(to_come[:count], so_far[width - 1:width - 1 + count])


def _within(runs: Runs, size: int, count: int) -> np.ndarray:
    """Which of ``count`` windows of ``size`` words lie in one of the runs."""
    start, end, _ = runs
    fits = end - start >= size
    change = np.bincount(start[fits], minlength=count + 1) - np.bincount(end[fits] - size + 1, minlength=count + 1)
    return np.cumsum(change[:count]) > 0


def synchronising_set(hashes: np.ndarray, size: int, periodic: np.ndarray) -> np.ndarray:
    """The places i where the least hash of the windows i to i + size is the
    first or the last of them.  ``hashes`` are those of windows of ``size``
    words; ``periodic`` windows do not count."""
    values = np.where(periodic, _NEVER, hashes)
    least = _sliding_least(values, size + 1)
    return np.flatnonzero((least != _NEVER) & ((values[:-size] == least) | (values[size:] == least)))


def _extended(levels: list[np.ndarray], start: np.ndarray, period: np.ndarray) -> Runs:
    """The longest stretches with these periods around these places."""
    def repeats(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Whether the windows at these places come again one period later."""
        inside = (at >= 0) & (at + period < len(hashes))
        at = np.where(inside, at, 0)
        return inside & (hashes[at] == hashes[np.where(inside, at + period, 0)])

    low, high = start, start
    for k in reversed(range(len(levels))):
        high = high + repeats(levels[k], high) * (1 << k)
        low = low - repeats(levels[k], low - (1 << k)) * (1 << k)
    return low, high + period, period


def _joined(found: list[Runs]) -> Runs:
    """All runs by start and end; of those that cover the same words, only the
    one with the smallest period is one."""
    start, end, period = (np.concatenate(column) for column in zip(*found))
    order = np.lexsort([period, end, start])
    start, end, period = start[order], end[order], period[order]
    new = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[:len(start)]
    return start[new], end[new], period[new]


def runs_of(words: np.ndarray, longest: int) -> Runs:
    """All runs in a row of word hashes; none is longer than ``longest``."""
    runs = _joined(list(_small_periods(words)))
    if longest < 4 * SMALL:
        return runs
    levels = _window_hashes(words, longest)
    for k in range(SMALL.bit_length() - 1, len(levels) - 2):
        size, hashes = 1 << k, levels[k]
        if len(hashes) <= size:
            break
        known = runs[2] <= size // 4
        chosen = synchronising_set(hashes, size, _within(tuple(column[known] for column in runs), size, len(hashes)))
        chosen = chosen[chosen < len(levels[k + 1])]
        around = levels[k + 1][chosen]
        order = np.argsort(around, kind="stable")
        period = np.diff(chosen[order])
        near = (around[order][1:] == around[order][:-1]) & (period >= size) & (period < 2 * size)
        if near.any():
            start, end, period = _extended(levels, chosen[order][:-1][near], period[near])
            long = is_long(start, end, period)
            runs = _joined([runs, (start[long], end[long], period[long])])
    return runs


def _runs_by_text(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, Runs]]:
    """The runs of every text that has some, in its own word numbers.  Texts of
    similar length are searched together, as they need the same scales."""
    starts, ends, first = textscan.find_words(data, bounds, textscan.NON_SPACE)
    counts = np.diff(first)
    words = textscan.hash_words(data, starts, ends)
    # no word equals one of another text, so no run crosses texts
    words = textscan.mix(words + np.repeat(np.arange(len(counts), dtype=np.uint64), counts) * _FACTOR)
    classes = np.maximum(np.frexp(counts)[1], (4 * SMALL - 1).bit_length())
    for own in np.unique(classes[counts >= 6]):
        texts = np.flatnonzero((classes == own) & (counts >= 6))
        base = np.append(0, np.cumsum(counts[texts]))
        place = np.arange(base[-1]) + np.repeat(first[texts] - base[:-1], counts[texts])
        start, end, period = runs_of(words[place], int(counts[texts].max()))
        owner = np.searchsorted(base, start, side="right") - 1
        edges = np.flatnonzero(np.diff(owner, prepend=-1, append=len(texts)))
        for a, b in zip(edges[:-1], edges[1:]):
            yield int(texts[owner[a]]), (start[a:b] - base[owner[a]], end[a:b] - base[owner[a]], period[a:b])


def _collapsed(words: list[bytes], runs: Runs) -> bytes:
    """The words without those that any run repeats."""
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[0] + runs[2], 1)
    np.add.at(change, runs[1], -1)
    return b" ".join(compress(words, np.cumsum(change) == 0))


def find_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key; ``runs``, each with ``start`` (a word's
    number from 0), ``length`` and ``period`` in words, by start and period; and
    ``collapsed``, the words joined by single spaces, of each run the first
    period only."""
    key_type = docs.schema[key].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textscan.bounded_batches(batches, 1):
            data, bounds = textscan.flat_bytes(batch.column(1))
            raw, found = data.tobytes(), dict(_runs_by_text(data, bounds))
            left, listed, counts = [], [], np.zeros(batch.num_rows, dtype=np.int32)
            for k, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                words = raw[a:b].split()
                left.append(_collapsed(words, found[k]) if k in found else b" ".join(words))
                if k in found:
                    start, end, period = found[k]
                    order = np.lexsort([period, start])
                    listed.append(np.stack([start, end - start, period])[:, order])
                    counts[k] = len(start)
            start, length, period = np.concatenate([np.zeros((3, 0), dtype=np.int64), *listed], axis=1)
            runs = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)], ["start", "length", "period"])
            offsets = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(offsets, runs), pa.array(left, pa.binary()).cast(pa.string())],
                [key, "runs", "collapsed"])

    return docs.select(key, text).mapInArrow(
        search, f"`{key}` {key_type}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """The most repeated run of every document, the first and shortest of equal
    ones, and checksums of all runs and of the collapsed text."""
    # as doubles, two different ratios of numbers below 2**26 are never equal
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("ratio"), (-r["start"]).alias("back"), (-r["period"]).alias("less"), r["length"].alias("length"))))
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("best", best).select(
        key, F.size("runs").cast("long").alias("n_runs"), (-F.col("best.back")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.less")).alias("period"), F.floor(1000 * F.col("best.length") / -F.col("best.less")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(listed, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
