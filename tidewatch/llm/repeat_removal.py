"""Removing long passages that occurred before, to the byte.

A byte goes when a stretch of ``LENGTH`` bytes that covers it also starts
earlier: in a document with a smaller key, or further up in the same one.

The stretches that begin at neighbouring bytes mostly share an *anchor*, the
place with the least hash among the ``GRAM``-byte strings in them.  Equal
stretches have the same anchor at the same distance, wherever they occur.  So
not every suffix of the texts is sorted, only one for each anchor, cut where
its stretches end and followed by what stands before the anchor.

Anchors whose string occurs once in the corpus are left out.  Every task sorts
its suffixes and sends them as front-coded runs: of each suffix, the number of
bytes it shares with the one before, and the rest.  A loser tree merges the
runs.  It knows how many bytes each suffix shares with the last one it put
out and never compares these again.  Equal suffixes then follow one another
and all but the earliest are repeats.  Suffixes that differ but have the same
anchor string may still share some stretches, which are compared one by one.

Results for unusual rows: a null text is empty, a text shorter than ``LENGTH``
stays whole, keys are integers and unique (a null key counts as the smallest
integer), and an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm import textscan
from tidewatch.llm.slot_filter import SlotFilter, slot_filter
from tidewatch.session import stored

LENGTH, GRAM = 100, 32
#: Bytes of text looked at in one step; places in a step fit the low bits of a hash.
STEP, PLACE_BITS = 2 << 20, 28
#: Bytes of text whose suffixes a task sorts into one set of runs.  More at once
#: merge more repeats before anything is sent, and take more memory.
SORTED_AT_ONCE = 16 << 20
#: Suffixes that are merged in one group, about.
MERGED_AT_ONCE = 40_000
#: Different suffixes of one anchor string that a task compares itself; the
#: stretches of larger groups are spread over the cluster.
COMPARED_AT_ONCE = 20_000

_ODD = 0x9E3779B97F4A7C15


def hash_stretches(values: np.ndarray, length: int, factor: int = _ODD) -> np.ndarray:
    """A hash of every ``length`` consecutive values, built from hashes of
    1, 2, 4 and so on of them."""
    total, done, part, size = None, 0, values, 1
    while True:
        if length & size:
            if total is None:
                total, done = part, size
            else:
                n = min(len(total), len(part) - done)
                total, done = total[:max(n, 0)] * np.uint64(factor) + part[done:done + max(n, 0)], done + size
        if done == length:
            return textscan.mix(total)
        n = max(len(part) - size, 0)
        part, factor, size = part[:n] * np.uint64(factor) + part[size:size + n], factor * factor % 2**64, size * 2


def _anchors(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each anchor: the hash of its string, its place, the first and the
    last place where a stretch with this anchor begins, and the text's number."""
    doc = 0
    while doc < len(bounds) - 1:
        until = max(doc + 1, int(np.searchsorted(bounds, bounds[doc] + STEP, side="right")) - 1)
        base, part = bounds[doc], data[bounds[doc]:bounds[until]]
        if len(part) >= LENGTH:
            grams = hash_stretches(textscan.BYTE_VALUES[part], GRAM)
            low = np.uint64((1 << PLACE_BITS) - 1)
            least, size, width = (grams & ~low) | np.arange(len(grams), dtype=np.uint64), 1, LENGTH - GRAM + 1
            while size * 2 <= width:
                least, size = np.minimum(least[:-size], least[size:]), size * 2
            least = np.minimum(least[:len(least) - (width - size)], least[width - size:])
            at = (least & low).astype(np.int64)
            owner = np.repeat(np.arange(doc, until), np.diff(bounds[doc:until + 1]))[:len(at)]
            whole = np.arange(len(at)) + LENGTH <= bounds[owner + 1] - base
            change = np.append(True, (at[1:] != at[:-1]) | (owner[1:] != owner[:-1]))
            first = np.flatnonzero(whole & (change | ~np.append(False, whole[:-1])))
            last = np.flatnonzero(whole & (np.append(change[1:], True) | ~np.append(whole[1:], False)))
            yield grams[at[first]], at[first] + base, first + base, last + base, owner[first]
        doc = until


def _repeated_anchors(docs: DataFrame) -> tuple[SlotFilter, int]:
    """A filter for the anchor strings that occur more than once, and how many
    anchors there are."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textscan.bounded_batches(batches, 0):
            for grams, *_ in _anchors(*textscan.flat_bytes(batch.column(0))):
                yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64))], ["gram"])

    counts = docs.select("text").mapInArrow(read, "gram long").groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    repeated = stored(counts.where("n > 1"), "anchors")
    count, total = repeated.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    return slot_filter(repeated.select("gram"), count), total


def _shared(a: bytes, b: bytes, known: int) -> int:
    """How many bytes two strings share from their start; ``known`` they do."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[known:n]) ^ int.from_bytes(b[known:n])
    return n - (differ.bit_length() + 7) // 8


def _front_coded(strings: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """Of each sorted string: what it shares with the one before, its size, and the rest."""
    shared = [0, *[_shared(a, b, 0) for a, b in zip(strings, strings[1:])]]
    return bytes(shared), bytes(map(len, strings)), b"".join([s[k:] for s, k in zip(strings, shared)])


def _read_run(shared: bytes, sizes: bytes, rest: bytes) -> Iterator[tuple[bytes, int]]:
    """The strings of a front-coded run, each with what it shares with the last."""
    string, at = b"", 0
    for same, size in zip(shared, sizes):
        string = string[:same] + rest[at:at + size - same]
        at += size - same
        yield string, same


def merge_runs(runs: list[Iterator[tuple[bytes, int]]]) -> Iterator[tuple[int, bytes, int]]:
    """All strings of sorted runs in order: the run's number, the string, and
    how many bytes it shares with the string before.

    A loser tree: every inner node keeps the run that lost there.  Of two
    strings, the one that shares more with the last output comes first, and
    only if they share equally much are the bytes after that compared.
    """
    count = len(runs)
    heads: list[bytes | None] = [b""] * count
    shared = [0] * count
    losers = [-1] * count

    def advance(run: int) -> None:
        heads[run], shared[run] = next(runs[run], (None, -1))

    def replay(run: int) -> int:
        """Let a run's new string play up to the root; the winner, or -1 while
        a place on the way was still empty."""
        node = (run + count) // 2
        while node:
            other = losers[node]
            if other < 0:
                losers[node] = run
                return -1
            if shared[other] > shared[run]:
                losers[node], run = run, other
            elif shared[other] == shared[run] and heads[run] is not None:
                a, b = heads[run], heads[other]
                same = _shared(a, b, shared[run])
                if a[same:same + 1] > b[same:same + 1]:
                    losers[node], run = run, other
                shared[losers[node]] = same
            node //= 2
        return run

    winner = -1
    for run in range(count):
        advance(run)
        winner = replay(run)
    while winner >= 0 and heads[winner] is not None:
        yield winner, heads[winner], shared[winner]
        advance(winner)
        winner = replay(winner)


def _joined(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping and touching spans of a document made one."""
    order = np.lexsort([start, doc])
    doc, start, end = doc[order], start[order], end[order]
    if len(doc):
        # spans are short and begin in order, so the furthest end so far is that of the document's own
        base = np.cumsum(np.append(0, doc[1:] != doc[:-1])) * (1 << 40)
        upto = np.maximum.accumulate(end + base)
        new = np.append(True, start[1:] + base[1:] > upto[:-1])
        last = np.append(np.flatnonzero(new)[1:], len(doc)) - 1
        return doc[new], start[new], (upto - base)[last]
    return doc, start, end


_RUNS = "part long, shared binary, sizes binary, rest binary, docs binary, starts binary"


def _sorted_runs(docs: DataFrame, repeated: SlotFilter, parts: int) -> DataFrame:
    """Front-coded runs of the suffixes at repeated anchors, by part of the
    anchor strings.  Suffixes that a run has more than once are sent once; the
    spans of the later ones come as runs without strings."""
    sent = docs.sparkSession.sparkContext.broadcast(repeated)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textscan.bounded_batches(batches, 1, rows=10_000, size=SORTED_AT_ONCE):
            data, bounds = textscan.flat_bytes(batch.column(1))
            keys = batch.column(0).fill_null(np.iinfo(np.int64).min).to_numpy()
            raw = data.tobytes()
            columns = []
            for anchors in _anchors(data, bounds):
                some = sent.value.has(anchors[0])
                columns.append([column[some] for column in anchors])
            if not columns:
                continue
            grams, at, first, last, owner = (np.concatenate(x) for x in zip(*columns))
            part = (grams % np.uint64(parts)).astype(np.int64)
            doc, start = keys[owner], first - bounds[owner]
            order = np.lexsort([start, doc, part])
            covered = []
            edges = np.flatnonzero(np.diff(part[order], prepend=-1, append=-1))
            for a, b in zip(edges[:-1], edges[1:]):
                own = order[a:b]
                strings = [raw[m:z + LENGTH] + raw[f:m] + bytes((m - f,)) for m, f, z in zip(at[own].tolist(), first[own].tolist(), last[own].tolist())]
                by_string = sorted(range(len(own)), key=strings.__getitem__)
                ordered = [strings[k] for k in by_string]
                new = np.array([True, *[x != y for x, y in zip(ordered, ordered[1:])]])
                chosen = own[by_string]
                covered.append(chosen[~new])
                chosen = chosen[new]
                coded = _front_coded([s for s, fresh in zip(ordered, new) if fresh])
                yield _row(int(part[own[0]]), *coded, doc[chosen], start[chosen])
            again = np.concatenate([np.zeros(0, dtype=np.int64), *covered])
            spans = _joined(doc[again], start[again], (last + LENGTH - bounds[owner])[again])
            yield _row(int(start.sum()) % parts, b"", b"", spans[2].tobytes(), *spans[:2])

    return docs.select("key", "text").mapInArrow(sort, _RUNS)


def _row(part: int, shared: bytes, sizes: bytes, rest: bytes, docs: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    values = [[part], [shared], [sizes], [rest], [docs.tobytes()], [starts.tobytes()]]
    return pa.RecordBatch.from_arrays([pa.array(v, pa.binary() if k else pa.int64()) for k, v in enumerate(values)],
                                      ["part", "shared", "sizes", "rest", "docs", "starts"])


def _stretches(member: tuple[int, int, bytes]) -> Iterator[tuple[int, bytes]]:
    """Where each stretch of a suffix begins, and its bytes."""
    _, start, string = member
    cut = len(string) - 1 - string[-1]
    text = string[cut:-1] + string[:cut]
    return ((start + k, text[k:k + LENGTH]) for k in range(len(text) - LENGTH + 1))


def _merge_part(runs: pd.DataFrame) -> pd.DataFrame:
    """Merge a part's runs.  Gives the spans to remove, and for groups too large
    to compare here every stretch with its hash."""
    spans: list[tuple[int, int, int]] = []
    loose: list[tuple[int, int, int, bytes]] = []
    ready = [[np.frombuffer(row[c], dtype=np.int64) for c in ("docs", "starts", "rest")] for row in runs[runs["sizes"].map(len) == 0].to_dict("records")]
    runs = runs[runs["sizes"].map(len) > 0]
    places = [zip(np.frombuffer(d, dtype=np.int64).tolist(), np.frombuffer(s, dtype=np.int64).tolist()) for d, s in zip(runs["docs"], runs["starts"])]

    def compare(members: list, large: bool) -> None:
        if large:
            loose.extend((doc, at, at + LENGTH, hashlib.blake2b(text, digest_size=16).digest())
                         for m in members for doc in [m[0]] for at, text in _stretches(m))
        elif len(members) > 1:
            seen = set()
            for member in sorted(members):
                for at, text in _stretches(member):
                    if text in seen:
                        spans.append((member[0], at, at + LENGTH))
                    else:
                        seen.add(text)

    members: list[tuple[int, int, bytes]] = []
    large = False
    for run, string, shared in merge_runs([_read_run(*row) for row in zip(runs["shared"], runs["sizes"], runs["rest"])]):
        place = next(places[run])
        if members and shared == len(string) == len(members[-1][2]):
            first, later = sorted([members[-1][:2], place])
            members[-1] = (*first, string)
            spans.append((*later, later[1] + len(string) - 1))
            continue
        if shared < GRAM or len(members) > COMPARED_AT_ONCE:
            large = large or shared >= GRAM
            compare(members, large)
            members, large = [], large and shared >= GRAM
        members.append((*place, string))
    compare(members, large)
    columns = np.array(spans, dtype=np.int64).reshape(-1, 3).T
    doc, start, end = _joined(*(np.concatenate([columns[k], *[r[k] for r in ready]]) for k in range(3)))
    return pd.concat([pd.DataFrame({"doc": doc, "start": start, "end": end, "hash": None}),
                      pd.DataFrame(loose, columns=["doc", "start", "end", "hash"])]).astype({"doc": "int64", "start": "int64", "end": "int64"})


def repeated_spans(docs: DataFrame) -> DataFrame:
    """The spans of bytes (doc, start, end) to remove from ``docs`` (key, text);
    those of one document may overlap."""
    repeated, anchors = _repeated_anchors(docs)
    runs = _sorted_runs(docs, repeated, max(1, anchors // MERGED_AT_ONCE))
    merged = stored(runs.groupBy("part").applyInPandas(_merge_part, "doc long, start long, end long, hash binary"), "repeats")
    loose = merged.where("hash is not null")
    first = loose.groupBy("hash").agg(F.min(F.struct("doc", "start")).alias("first"))
    later = loose.join(first, "hash").where(F.struct("doc", "start") != F.col("first"))
    return merged.where("hash is null").drop("hash").unionByName(later.select("doc", "start", "end"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, ``n_bytes``, ``n_removed``, ``n_spans``
    (stretches removed in one piece), and ``kept``, the bytes left."""
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    spans = repeated_spans(docs).groupBy("doc").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, starts, ends in zip(batch.column(1), batch.column(2), batch.column(3)):
                raw, kept, upto, n = (text.as_py() or "").encode("utf-8", "surrogatepass"), [], 0, 0
                if starts.is_valid:
                    _, begin, end = _joined(np.zeros(len(starts), dtype=np.int64), starts.values.to_numpy(), ends.values.to_numpy())
                    n = len(begin)
                    for a, b in zip(begin.tolist(), end.tolist()):
                        kept.append(raw[upto:a])
                        upto = b
                left = b"".join([*kept, raw[upto:]])
                rows.append((len(raw), len(raw) - len(left), n, left))
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array([r[k] for r in rows], pa.int64() if k < 3 else pa.binary()) for k in range(4)]],
                                             [key, "n_bytes", "n_removed", "n_spans", "kept"])

    smallest = F.lit(-(2**63)).cast("long")
    both = docs.join(spans, F.coalesce("key", smallest) == F.col("doc"), "left")
    return both.select("key", "text", "starts", "ends").mapInArrow(cut, f"`{key}` long, n_bytes long, n_removed long, n_spans long, kept binary")
