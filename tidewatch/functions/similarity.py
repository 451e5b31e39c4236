"""Gestalt pattern matching (Ratcliff/Obershelp) of two strings.

score(a, b) = 2M / (len(a) + len(b)), where M counts the characters matched by
taking the longest common substring (earliest in ``a``, then earliest in
``b``, among equals) and recursing on the parts left and right of it.  The
score is case- and space-sensitive and not symmetric.  Python's ``difflib``
implements exactly this recursion; the junk heuristic is switched off so long
strings score by the same definition as short ones.
"""

from __future__ import annotations

from difflib import SequenceMatcher

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

DEFAULT_CUTOFF = 0.6


def gestalt_ratio(a: str, b: str) -> float:
    """Score of ``a`` against ``b`` (for a location ``a`` and a site ``b``)."""
    return SequenceMatcher(None, a, b, autojunk=False).ratio()


def common_subsequence(places: dict[str, int], length: int, a: str) -> int:
    """Length of the longest common subsequence of ``a`` and a text of
    ``length`` characters, whose places are given as one bit set for each
    character.  Each character of ``a`` takes a few steps on whole numbers."""
    full = (1 << length) - 1
    free = full
    for ch in a:
        hit = free & places.get(ch, 0)
        free = ((free + hit) | (free - hit)) & full
    return length - free.bit_count()


def character_places(text: str) -> dict[str, int]:
    """For each character of ``text``, the set of its places as bits."""
    places: dict[str, int] = {}
    for k, ch in enumerate(text):
        places[ch] = places.get(ch, 0) | 1 << k
    return places


#: Bits of a text's places in one number; the highest is left for the carry.
_WORD = 63
#: Characters are counted in so many classes, which can only raise a bound.
_CLASSES = 64


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def _class_counts(texts: list[str]) -> np.ndarray:
    return np.array([np.bincount(_code_points(t) % _CLASSES, minlength=_CLASSES) for t in texts], dtype=np.int32)


def _all_places(texts: list[str]) -> dict[str, np.ndarray]:
    """``character_places`` of many texts at once: for each character an array
    with a column for each text."""
    words = max(len(t) for t in texts) // _WORD + 1
    found: dict[str, np.ndarray] = {}
    for k, text in enumerate(texts):
        for ch, bits in character_places(text).items():
            own = found.setdefault(ch, np.zeros((words, len(texts)), dtype=np.uint64))
            for w in range(bits.bit_length() // _WORD + 1):
                own[w, k] = bits >> w * _WORD & (1 << _WORD) - 1
    return found


def _common_subsequences(places: dict[str, np.ndarray], some: slice, a: str) -> np.ndarray:
    """``common_subsequence`` of ``a`` and each of ``some`` texts."""
    full, top = np.uint64((1 << _WORD) - 1), np.uint64(_WORD)
    free = np.full_like(next(iter(places.values()))[:, some], full)
    for ch in a:
        if ch in places:
            hit = free & places[ch][:, some]
            moved = free + hit
            for w in range(1, len(moved)):
                moved[w] += moved[w - 1] >> top
            free = (moved & full) | (free ^ hit)
    return (_WORD - np.bitwise_count(free).astype(np.int64)).sum(axis=0)


def alike(left: list[str], right: list[str], cutoff: float) -> list[tuple[str, str]]:
    """The pairs of a ``left`` and a ``right`` text that score at least ``cutoff``
    in one direction or the other.  Common characters, then the longest common
    subsequence bound the score of many pairs at once; the rest are scored."""
    found = []
    widths = [(len(t) // _WORD).bit_length() for t in right]
    counts = _class_counts(left)
    for width in sorted(set(widths)):  # texts of much the same length share a table
        own = sorted((t for t, w in zip(right, widths) if w == width), key=len)
        sizes, own_counts, places = np.array([len(t) for t in own]), _class_counts(own), None
        for x, count in zip(left, counts):
            total = np.maximum(sizes + len(x), 1)
            near = np.flatnonzero(2.0 * np.minimum(sizes, len(x)) / total >= cutoff)
            if not len(near):
                continue
            some = slice(near[0], near[-1] + 1)
            near = np.flatnonzero(2.0 * np.minimum(own_counts[some], count).sum(axis=1) / total[some] >= cutoff)
            if not len(near):
                continue
            some = slice(some.start + near[0], some.start + near[-1] + 1)
            places = places or _all_places(own)
            common = _common_subsequences(places, some, x) if places else np.zeros(some.stop - some.start)
            for k in np.flatnonzero(2.0 * common / total[some] >= cutoff):
                y = own[some.start + k]
                if x != y and (gestalt_ratio(x, y) >= cutoff or gestalt_ratio(y, x) >= cutoff):
                    found.append((x, y))
    return found


def length_bound(len_a, len_b, cutoff: float) -> Column:
    """Necessary condition for score >= cutoff: M <= min(len), so
    2 * min(len_a, len_b) / (len_a + len_b) must reach the cutoff.  Used as a
    join condition, it removes pairs that cannot match and loses none."""
    total = len_a + len_b
    return (F.lit(2.0) * F.least(len_a, len_b) >= F.lit(cutoff) * total) & (total > 0)


def _scores(a: pd.Series, b: pd.Series, cutoff: float) -> pd.Series:
    out = []
    matchers: dict[str, tuple[SequenceMatcher, dict[str, int]]] = {}
    for x, y in zip(a, b):
        if x is None or y is None:
            out.append(None)
            continue
        if y not in matchers:
            matchers[y] = SequenceMatcher(None, "", y, autojunk=False), character_places(y)
        sm, places = matchers[y]
        sm.set_seq1(x)
        # cheap upper bounds first, as difflib's own close-match search does
        if (sm.real_quick_ratio() < cutoff or sm.quick_ratio() < cutoff):
            out.append(None)
            continue
        # matched characters keep their order, so they form a common subsequence
        if cutoff > 0 and 2.0 * common_subsequence(places, len(y), x) / (len(x) + len(y)) < cutoff:
            out.append(None)
            continue
        r = sm.ratio()
        out.append(r if r >= cutoff else None)
    return pd.Series(out, dtype="float64")


def gestalt_score(a, b, cutoff: float = 0.0) -> Column:
    """Vectorised score column; NULL where the score is below ``cutoff``.

    The matcher for each distinct ``b`` is built once per Arrow batch.  Upper
    bounds from character counts and from the longest common subsequence skip
    the full recursion for pairs that cannot reach the cutoff."""

    @pandas_udf("double")
    def _udf(x: pd.Series, y: pd.Series) -> pd.Series:
        return _scores(x, y, cutoff)

    # Declared non-deterministic only so the optimizer evaluates it once: a
    # filter on the score would otherwise be pushed below the projection with
    # a second copy of the UDF.
    return _udf.asNondeterministic()(a, b)
