"""Repeating passages against a search of every period."""

import random

import pytest

from tidewatch.llm.periodic_runs import find_runs, run_digests


def every_run(words: list) -> list:
    """(start, length, period) of all runs, each period tried on every word."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end + period - at >= max(6, 4 * period):
                found.setdefault((at, end + period - at), period)
            at = max(end, at + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up(rng: random.Random) -> str:
    """Random passages, some repeated with a cut end, over few or many words."""
    letters, words = "abcdefghij"[:rng.choice([1, 2, 2, 3, 10])], []
    for _ in range(rng.randint(0, 7)):
        part = [rng.choice(letters) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 33, 64]))]
        words += (part * rng.choice([1, 1, 3, 4, 5, 9]))[:-rng.randint(0, len(part)) or None]
    return rng.choice([" ", "\n", " \t"]).join(words)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "é é é é é é", "Ab " * 30_000, *[made_up(rng) for _ in range(300)]]
    rows = [(k, t, "x") for k, t in enumerate(texts)] + [(None, "a b " * 4, "x"), (7, "a " * 6, "y")]
    return spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(4)


def test_all_runs_are_found(docs):
    texts = {(r["doc_id"], r["text"]) for r in docs.collect()}
    found = find_runs(docs).collect()
    assert len(found) == docs.count()
    want = []
    for key, text in texts:
        words = (text or "").split()
        runs = every_run(words) if len(words) < 20_000 else [(0, len(words), 1)]
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        want.append((key, runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    order = lambda row: (row[0] is None, row[0] or 0, row[2])
    assert sorted(((r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in found), key=order) == sorted(want, key=order)


def test_most_repeated_run(spark):
    text = "a b c d " * 4 + "x " * 6 + "y " * 6
    best = run_digests(find_runs(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"))).orderBy("doc_id").collect()
    assert tuple(best[0])[1:6] == (3, 16, 6, 1, 6000)
    assert tuple(best[1])[1:6] == (0, None, None, None, None) and None not in tuple(best[1])[6:]


def test_no_documents(docs):
    assert run_digests(find_runs(docs.limit(0))).count() == 0
