"""Finding and removing benchmark items in training text.

The words of the test items form a suffix automaton: a small graph in which
reading a text word by word tells, at each word, the longest stretch ending
there that some item has too.  A stretch counts when it has ``window`` words,
or is the whole of an item that is shorter.  Texts are read many stretches
at a time in numpy, and only where enough known words follow one another.

Results for unusual rows: a null text or item has no words and matches
nothing; repeated items count once for each item id; with no items nothing is
found; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm import textscan
from tidewatch.llm.columns import unused

#: An automaton is sent to all executors, so it holds at most so many words of
#: items (unless one item alone has more); further items get a pass of their own.
BLOCK_WORDS = 2_000_000


def _words(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """The texts' bytes, where each begins, the hash, start and end of every
    word, and the number of words before each text."""
    data, bounds = textscan.flat_bytes(texts, textscan.LOWER)
    starts, ends, first = textscan.find_words(data, bounds, textscan.ALPHANUMERIC)
    return data, bounds, textscan.hash_words(data, starts, ends), starts, ends, first


class Automaton:
    """Suffix automaton of several word sequences, stored in arrays."""

    def __init__(self, items: list[tuple[str, np.ndarray]], window: int):
        self.window = window
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *[words for _, words in items]]))
        self.shortest = min([window, *[len(words) for _, words in items if len(words)]])
        step: list[dict[int, int]] = [{}]
        link, length = [-1], [0]
        whole: dict[int, set[str]] = {}
        inside: dict[int, set[str]] = {}

        def extend(last: int, word: int) -> int:
            known = step[last].get(word)
            if known is not None and length[known] == length[last] + 1:
                return known
            if known is None:
                state = len(step)
                step.append({})
                link.append(0)
                length.append(length[last] + 1)
                at = last
                while at >= 0 and word not in step[at]:
                    step[at][word] = state
                    at = link[at]
                if at < 0:
                    return state
                known = step[at][word]
                if length[known] == length[at] + 1:
                    link[state] = known
                    return state
            else:
                state, at = None, last
            copy = len(step)
            step.append(dict(step[known]))
            link.append(link[known])
            length.append(length[at] + 1)
            link[known] = copy
            if state is not None:
                link[state] = copy
            while at >= 0 and step[at].get(word) == known:
                step[at][word] = copy
                at = link[at]
            return copy if state is None else state

        numbered = [(name, np.searchsorted(self.vocabulary, words).tolist()) for name, words in items if len(words)]
        for _, words in numbered:
            last = 0
            for word in words:
                last = extend(last, word)
        # for each state that holds ``window`` words: the items that have them
        for name, words in numbered:
            at = 0
            for k, word in enumerate(words):
                at = step[at][word]
                if k + 1 >= window:
                    while length[link[at]] >= window:
                        at = link[at]
                    inside.setdefault(at, set()).add(name)
            if len(words) < window:
                whole.setdefault(at, set()).add(name)
        self.link, self.length = np.array(link), np.array(length)
        # the ancestor that stands for the last ``window`` words
        cap = list(range(len(link)))
        # the longest short item that ends a state's words, the state's own or a shorter one
        ending = [0] * len(link)
        for state in np.argsort(self.length, kind="stable").tolist()[1:]:
            if length[link[state]] >= window:
                cap[state] = cap[link[state]]
            ending[state] = state if state in whole else ending[link[state]]
        self.cap, self.ending = np.array(cap), np.array(ending)
        self.inside = {k: sorted(v) for k, v in inside.items()}
        self.whole = {}
        for state in whole:
            names, at = set(), state
            while at:
                names |= whole.get(at, set())
                at = link[at]
            self.whole[state] = sorted(names)
        edges = sorted((s * len(self.vocabulary) + w, t) for s, out in enumerate(step) for w, t in out.items())
        self.edges = np.array([e for e, _ in edges] or [-1], dtype=np.int64)
        self.targets = np.array([t for _, t in edges] or [0], dtype=np.int64)

    def _step(self, state: np.ndarray, length: np.ndarray, word: np.ndarray) -> None:
        """Read one more word in each stretch."""
        todo = np.arange(len(state))
        while len(todo):
            edge = state[todo] * len(self.vocabulary) + word[todo]
            at = np.minimum(np.searchsorted(self.edges, edge), len(self.edges) - 1)
            found = self.edges[at] == edge
            done = todo[found]
            state[done] = self.cap[self.targets[at[found]]]
            length[done] = np.minimum(length[done] + 1, self.window)
            todo = todo[~found]
            length[todo[state[todo] == 0]] = 0
            todo = todo[state[todo] != 0]
            state[todo] = self.link[state[todo]]
            length[todo] = self.length[state[todo]]

    def matches(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each match of a window or a short item in ``words`` (texts begin
        at ``first``): its last word, its length, the state, and whether the
        state stands for a short item."""
        none = np.zeros(0, dtype=np.int64)
        if not len(self.vocabulary) or not len(words):
            return none, none, none, none.astype(bool)
        number = np.searchsorted(self.vocabulary, words)
        number[number == len(self.vocabulary)] = 0
        known = self.vocabulary[number] == words
        begins, ends = known.copy(), np.append(~known, True)[1:]
        begins[1:] &= ~known[:-1]
        edge = first[1:-1][(first[1:-1] > 0) & (first[1:-1] < len(words))]
        begins[edge] = known[edge]
        ends[edge - 1] = True
        starts, stops = np.flatnonzero(begins), np.flatnonzero(ends & known) + 1
        long = stops - starts >= self.shortest
        starts, stops = starts[long], stops[long]
        order = np.argsort(starts - stops, kind="stable")
        starts, sizes = starts[order], (stops - starts)[order]
        state, length = np.zeros(len(starts), dtype=np.int64), np.zeros(len(starts), dtype=np.int64)
        found = []
        active = len(sizes) - np.searchsorted(sizes[::-1], np.arange(sizes[0] if len(sizes) else 0), side="right")
        for k, n in enumerate(active):
            self._step(state[:n], length[:n], number[starts[:n] + k])
            full = np.flatnonzero(length[:n] >= self.window)
            found.append((starts[full] + k, length[full], state[full], np.zeros(len(full), dtype=bool)))
            if self.whole:
                # a state's own item ends here only if all its words were read
                own = np.where(length[:n] >= self.length[state[:n]], state[:n], self.link[state[:n]])
                short = np.where(own > 0, self.ending[own], 0)
                some = np.flatnonzero(short)
                found.append((starts[some] + k, self.length[short[some]], short[some], np.ones(len(some), dtype=bool)))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (none, none, none, none.astype(bool))


def _automata(items: DataFrame, window: int, item_id: str, text: str) -> Iterator[Automaton]:
    """Automata of the items, a block of them at a time."""
    block, size = [], 0
    for row in items.select(F.col(item_id).cast("string").alias("id"), F.col(text).alias("text")).toLocalIterator():
        words = _words(pa.array([row["text"]], pa.string()))[2]
        if block and size + len(words) > BLOCK_WORDS:
            yield Automaton(block, window)
            block, size = [], 0
        block.append((row["id"] or "", words))
        size += len(words)
    yield Automaton(block, window)


_FOUND = ("struct<n_words: bigint, items: array<string>, "
          "spans: array<struct<first: bigint, last: bigint, start: bigint, end: bigint>>>")


def _scan(texts: pa.Array, earlier: pa.Array, automaton: Automaton) -> list[dict]:
    """For each text what ``_FOUND`` says, with what an earlier pass found."""
    data, bounds, words, starts, ends, first = _words(texts)
    last, length, state, short = automaton.matches(words, first)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, last - length + 1, 1)
    np.add.at(change, last + 1, -1)
    found = [{"n_words": n, "items": [], "spans": []} for n in np.diff(first).tolist()]
    for doc, row in enumerate(earlier.to_pylist()):
        if row and row["spans"]:
            found[doc]["items"] = row["items"]
            for span in row["spans"]:
                change[first[doc] + span["first"]] += 1
                change[first[doc] + span["last"] + 1] -= 1
    doc = np.searchsorted(first, last, side="right") - 1
    for d, s, is_short in np.unique(np.stack([doc, state, short.astype(np.int64)]), axis=1).T.tolist():
        found[d]["items"] = sorted({*found[d]["items"], *(automaton.whole if is_short else automaton.inside)[s]})
    hit = np.flatnonzero(np.cumsum(change[:-1]) > 0)
    owner = np.searchsorted(first, hit, side="right") - 1
    new = np.flatnonzero((np.diff(hit, prepend=-2) > 1) | (np.diff(owner, prepend=-1) > 0))
    for a, b in zip(new.tolist(), [*new[1:].tolist(), len(hit)][:len(new)]):
        d, begin, end = owner[a], hit[a], hit[b - 1]
        # characters are counted over the bytes that begin one
        at = int(np.count_nonzero((data[bounds[d]:starts[begin]] & 0xC0) != 0x80))
        long = int(np.count_nonzero((data[starts[begin]:ends[end]] & 0xC0) != 0x80))
        found[d]["spans"].append({"first": int(begin - first[d]), "last": int(end - first[d]), "start": at, "end": at + long})
    return found


def _marked(docs: DataFrame, items: DataFrame, window: int, text: str, item_id: str, to: str) -> DataFrame:
    """``docs`` with the struct column ``to`` of what was found in each text."""
    spark = docs.sparkSession
    names = docs.columns
    df = docs.withColumn(to, F.lit(None).cast(_FOUND))
    for automaton in _automata(items, window, item_id, text):
        sent = spark.sparkContext.broadcast(automaton)

        def scan(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = _scan(batch.column(names.index(text)), batch.column(len(names)), sent.value)
                columns = [*batch.columns[:-1], pa.array(found, batch.schema.field(len(names)).type)]
                yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

        df = df.mapInArrow(scan, df.schema)
    return df


def _hits(spans: Column) -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)


def find_items(docs: DataFrame, items: DataFrame, window: int = 10, key: str = "doc_id", text: str = "text",
               item_id: str = "item_id") -> DataFrame:
    """One row per document: its number of words, how many of them lie in a
    match (``n_hit``), and the ids of the items that match, as sorted strings."""
    found = _marked(docs.select(F.col(key).alias("key"), F.col(text).alias(text)), items, window, text, item_id, "found")
    return found.select(F.col("key").alias(key), "found.n_words", _hits(F.col("found.spans")).alias("n_hit"), "found.items")


def remove_items(docs: DataFrame, items: DataFrame, window: int = 10, most: float = 0.5, text: str = "text",
                 item_id: str = "item_id") -> DataFrame:
    """``docs`` without the matched stretches of text, all else as it was.  A
    document of which more than the share ``most`` of its words matches goes."""
    found = unused(docs, "found")
    df = _marked(docs, items, window, text, item_id, found)
    spans = F.col(found)["spans"]
    df = df.where(_hits(spans) <= F.lit(most) * F.col(found)["n_words"])
    begin = lambda k: F.coalesce(F.get(spans, k - 1)["end"], F.lit(0))
    stop = lambda k: F.coalesce(F.get(spans, k)["start"], F.char_length(F.col(text)))
    parts = F.transform(F.sequence(F.lit(0), F.size(spans)),
                        lambda k: F.substring(F.col(text), (begin(k) + 1).cast("int"), (stop(k) - begin(k)).cast("int")))
    return df.withColumn(text, F.when(F.size(spans) > 0, F.array_join(parts, "")).otherwise(F.col(text))).drop(found)
