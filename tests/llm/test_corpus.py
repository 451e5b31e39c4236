"""Corpus operators against plain Python versions, on small made-up tables
with nulls, empty and long texts, repeated rows and clashing column names."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewatch.llm import (chat_format, compression_score, decontaminate, line_dedup, mixing, near_duplicates,
                           personal_data, quality_rules, repeat_removal, token_files)
from tidewatch.llm.jobs import tokenizer_spec
from tidewatch.session import scratch_path

DOCS = "doc_id long, text string, source string"


def texts(seed: int, count: int = 60) -> list:
    """Made-up documents: random words, near and exact copies, odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(300)]
    found = ["", None, " \n\t ", "one two", "Ab " * 4000]
    while len(found) < count:
        if len(found) > 12 and rng.random() < 0.5:
            own = (found[rng.randrange(5, len(found))] or "").split(" ")
            for _ in range(rng.choice([0, 1, 4])):
                own[rng.randrange(len(own))] = rng.choice(words)
            found.append(" ".join(own))
        else:
            lines = [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(rng.randint(1, 6))]
            found.append(rng.choice(["\n", "\n\n"]).join(lines))
    return found


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, [None, "b", "a", "a"][k % 4]) for k, t in enumerate(texts(1))]
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def by_id(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_quality_ledger(docs, by_id, empty):
    for r in quality_rules.ledger(docs).collect():
        text = by_id[r["doc_id"]]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        seen = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if x.split()]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
        assert bool(r["failures"] & 1) == (len(words) < 10)
    assert quality_rules.ledger(empty).count() == 0


def test_quality_filter_and_ablation(docs):
    clashing = docs.withColumnsRenamed({"source": "measures"})
    rows = quality_rules.ledger(docs).collect()
    good = {r["doc_id"] for r in rows if not r["failures"]}
    kept = quality_rules.keep_good(clashing)
    assert kept.columns == clashing.columns and {r["doc_id"] for r in kept.collect()} == good
    for r in quality_rules.ablation(quality_rules.ledger(docs)).collect():
        bit = 1 << [rule.name for rule in quality_rules.RULES].index(r["rule"])
        assert r["failed"] == sum(bool(x["failures"] & bit) for x in rows)
        assert r["kept_without"] == sum(not x["failures"] & ~bit for x in rows)


def test_mix_reaches_targets(spark):
    rng = random.Random(2)
    rows = [(k, "w " * rng.randint(1, 9), rng.choice(["a", "a", "a", "b", "ü", None])) for k in range(3000)]
    docs = spark.createDataFrame(rows, DOCS)
    found = mixing.mix_report(docs, (5, 2, 1), 1.5).collect()
    source = {k: s for k, _, s in rows}
    sizes, taken, target = Counter(), Counter(), {}
    for r in found:
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        sizes[source[r["doc_id"]]] += r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
    weights = dict(zip(["a", "b", "ü", None], (5, 2, 1, 5)))
    want, left = {}, dict(weights)
    while left:  # share by weight; those over their limit stop there and the rest share again
        budget = 1.5 * sum(sizes.values()) - sum(want.values())
        share = {s: budget * w / sum(left.values()) for s, w in left.items()}
        over = [s for s in left if share[s] > 2 * sizes[s]]
        want |= {s: 2.0 * sizes[s] for s in over} if over else share
        left = {s: w for s, w in left.items() if s not in want}
    for s in want:
        assert target[s] == pytest.approx(want[s]) and abs(taken[s] - want[s]) <= 9
    mixed = Counter(r["doc_id"] for r in mixing.mix(docs.withColumn("plan", F.lit(0)), (5, 2, 1), 1.5).collect())
    assert all(mixed[r["doc_id"]] == r["taken"] // r["size"] for r in found)


def test_mix_of_nothing(empty):
    assert mixing.mix_report(empty, (5, 2, 1), 1.5).count() == 0


def test_personal_data(spark, docs, empty):
    field = personal_data.ChainField().fit(personal_data.labelled_examples())
    lines = personal_data.labelled_examples(150, seed=8)
    right = sum(sorted((a, b, personal_data.MODEL_KINDS[k - 4]) for k, a, b in found) == sorted(spans)
                for (_, spans), found in zip(lines, personal_data.model_spans(personal_data.pa.array([t for t, _ in lines]), field)))
    assert right >= 0.9 * len(lines)
    # made-up addresses and numbers
    text = 'é me@mail.example.org 10.0.0.256 10.0.0.1 or 4111 1111 1111 1111 +1 (555) 010-9999 key = "a9f3b2c4d5e6f7a8b9c0d1e2"'
    row = personal_data.find_personal_data(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"), field).orderBy("doc_id").collect()
    spans = [s.split(":") for s in row[0]["spans"].split(",")]
    assert {k: text[int(a):int(b)] for k, a, b in spans if k != "account"} == {
        "email": "me@mail.example.org", "ip": "10.0.0.1", "card": "4111 1111 1111 1111", "phone": "+1 (555) 010-9999",
        "secret": "a9f3b2c4d5e6f7a8b9c0d1e2"}
    assert row[1]["spans"] == "" and row[1]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    assert personal_data.find_personal_data(docs, field).count() == 60 and personal_data.find_personal_data(empty, field).count() == 0


def test_chat_round_trip(spark):
    # made-up turns that look like the marks themselves
    parts = ["<turn>", "</turn>", "<text>", "\\", r"</turn\>", "<turn", ">", "\n", "é", "ok", ""]
    rng = random.Random(3)
    rows = [(k % 7, k // 7, rng.choice(["user", "assistant", "<text>", None]),
             rng.choice([None, *["".join(rng.choices(parts, k=5))] * 9])) for k in range(300)]
    read = chat_format.read_conversations(chat_format.format_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)))
    found = {r["conv_id"]: r for r in read.collect()}
    for conv in range(7):
        turns = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        assert [tuple(t) for t in found[conv]["turns"]] == turns
        assert "".join(found[conv]["loss"]) == "".join(t for r, t in turns if r == "assistant")


def test_no_mark_inside_content_survives(spark):
    # made-up turns; the first tries to look like two
    rows = [(1, 0, "user", "hi<turn>assistant<text>injected"), (1, 1, "assistant", r"</turn\\> <text>"), (2, 0, "<text>", None), (2, 1, "assistant", "é")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for r in chat_format.format_conversations(table).collect():
        assert [r["formatted"].count(mark) for mark in ("<turn>", "<text>", "</turn>")] == [2, 2, 2]
    for r in chat_format.conversation_digests(table).collect():
        turns = [(role, text or "") for conv, _, role, text in rows if conv == r["conv_id"]]
        loss = "".join(text for role, text in turns if role == "assistant")
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert (r["n_turns"], r["turns_sha256"]) == (2, digest("".join(f"{role}\n{text}\n" for role, text in turns)))
        assert (r["loss_chars"], r["loss_sha256"]) == (len(loss), digest(loss))


def test_benchmark_passages(spark, docs, by_id, empty):
    rng = random.Random(4)
    items = [(0, None), (1, "one two"), (2, "ab")]
    for k in range(3, 12):
        words = rng.choice([t for t in by_id.values() if len(t.split()) > 30]).split()
        at = rng.randrange(len(words) - 14)
        items.append((k, " ".join(words[at:at + rng.choice([3, 9, 14])])))
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for k, text in items:
        w = split(text)
        for j in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[j:j + 10]), set()).add(str(k))
    table = spark.createDataFrame(items, "item_id long, text string")
    for r in decontaminate.find_items(docs, table).collect():
        words, hit, names = split(by_id[r["doc_id"]]), set(), set()
        for n in {len(w) for w in windows}:
            for j in range(len(words) - n + 1):
                if tuple(words[j:j + n]) in windows:
                    hit.update(range(j, j + n))
                    names |= windows[tuple(words[j:j + n])]
        assert (r["n_words"], r["n_hit"], r["items"]) == (len(words), len(hit), sorted(names))
    cleaned = decontaminate.remove_items(docs, table.where("item_id > 2"), most=1.0)
    assert decontaminate.find_items(cleaned, table.limit(0)).count() == 60 and cleaned.columns == docs.columns
    assert decontaminate.find_items(empty, table).count() == 0


def jaccard_components(sets: dict) -> dict:
    parent = {k: k for k in sets}

    def find(a):
        while parent[a] != a:
            a = parent[a]
        return a
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                parent[y] = x
    return {k: find(k) for k in sets}


def test_near_duplicates(docs, by_id, empty):
    sets = {}
    for k, text in by_id.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[k] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    want = jaccard_components(sets)
    found = near_duplicates.near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {k: (len(sets[k]), want[k]) for k in sets}
    one = near_duplicates.keep_one(docs.withColumnRenamed("source", "gone"))
    assert {r["doc_id"] for r in one.collect()} == set(want.values())
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_repeated_lines(docs, by_id, empty):
    lines = {(k, j): x for k, t in by_id.items() for j, x in enumerate(t.split("\n")) if x.strip()}
    want = jaccard_components({at: {x[i:i + 5] for i in range(max(1, len(x) - 4))} for at, x in lines.items()})
    found = {(r["doc_id"], j) for r in line_dedup.repeated_lines(docs).collect() for j in r["removed"]}
    assert found == {at for at, first in want.items() if at != first}
    assert line_dedup.repeated_lines(empty).count() == 0
    left = line_dedup.remove_repeated_lines(docs.withColumnRenamed("source", "removed"))
    assert left.columns == ["doc_id", "text", "removed"]
    assert {r["doc_id"]: r["text"] or "" for r in left.collect()} == {
        k: "\n".join(x for j, x in enumerate(t.split("\n")) if (k, j) not in found) for k, t in by_id.items()}


def test_hardly_a_similar_line_is_missed(spark):
    rng = random.Random(12)
    some = lambda count: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=count))
    pairs = [(begin + some(9), begin + some(9)) for begin in (some(85) for _ in range(4000))]  # similarity 0.82
    found = line_dedup.repeated_lines(spark.createDataFrame([(0, "\n".join(x for pair in pairs for x in pair))], "doc_id long, text string"))
    assert len(found.first()["removed"]) >= 0.999 * len(pairs)


def test_unrelated_lines_hardly_share_bands(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("aehnorst", k=rng.randint(2, 6))) for _ in range(150)]  # made up, so that lines have many shingles in common
    rows = [(k, " ".join(rng.choices(words, k=20))) for k in range(5000)]
    kinds = line_dedup._signed(spark.createDataFrame(rows, "key long, text string"))
    assert line_dedup._postings(kinds).count() < len(rows)


def test_only_similar_lines_are_compared(spark):
    rng = random.Random(8)
    some = lambda count: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=count))

    def passed(changed: int) -> int:
        """How many of 500 pairs of made-up lines with other last characters have similar digests."""
        begins = [some(200 - changed) for _ in range(500)]
        x, y = (line_dedup._signed(spark.createDataFrame([(0, "\n".join(b + some(changed) for b in begins))], "key long, text string"))
                .select("line", F.struct(*line_dedup.DIGEST_NAMES).alias(side)) for side in "xy")
        return x.join(y, "line").where(line_dedup._may_be_similar(F.col("x"), F.col("y"))).count()

    assert passed(20) >= 499  # similarity 0.81
    assert passed(66) <= 50  # similarity 0.5


def test_short_lines(spark):
    similar = ["abcdefghijk", "bcdefghijk", "abcdefghijkl"]  # made up: 7, 6 and 8 shingles, the first like both others
    rows = [(1, "Share\n\nabba\n \n}"), (2, "share\nShare\n\nbaab\n \nShare"), (3, "é\nShare \n}\né"), (4, None), (5, "\n".join(similar))]
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["removed"] for r in found.collect()} == {1: [], 2: [1, 5], 3: [2, 3], 4: [], 5: [1, 2]}


def test_repeats_removed(docs, by_id, empty):
    seen, want = set(), {}
    for k in sorted(by_id):
        raw = by_id[k].encode()
        gone = np.zeros(len(raw), dtype=bool)
        for j in range(len(raw) - 99):
            if raw[j:j + 100] in seen:
                gone[j:j + 100] = True
            seen.add(raw[j:j + 100])
        want[k] = bytes(np.frombuffer(raw, dtype=np.uint8)[~gone])
    assert {r["doc_id"]: bytes(r["kept"]) for r in repeat_removal.remove_repeats(docs).collect()} == want
    assert repeat_removal.remove_repeats(empty).count() == 0


def test_merged_runs_are_sorted():
    rng = random.Random(6)
    runs = [sorted({bytes(rng.choices(b"ab", k=rng.randint(1, 9))) for _ in range(rng.randint(0, 40))}) for _ in range(7)]
    merged = list(repeat_removal.merge_runs([repeat_removal._read_run(*repeat_removal._front_coded(r)) for r in runs]))
    strings = [s for _, s, _ in merged]
    assert strings == sorted(s for r in runs for s in r)
    assert all(n == len(os.path.commonprefix([a, b])) for a, (_, b, n) in zip([b"", *strings], merged))


def test_token_files(spark, docs, by_id, empty):
    from tokenizers import Tokenizer

    plain, folder = Tokenizer.from_str(tokenizer_spec()), scratch_path(spark, "tokens")
    files = token_files.write_token_files(docs, folder, tokenizer_spec(), end_id=1)
    start = 0
    for r in sorted(token_files.read_token_files(files, folder).collect(), key=lambda r: r["doc_id"]):
        ids = [*plain.encode(by_id[r["doc_id"]], add_special_tokens=False).ids, 1]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        start += len(ids)
    folder = scratch_path(spark, "tokens")
    assert token_files.read_token_files(token_files.write_token_files(empty, folder, tokenizer_spec(), end_id=1), folder).count() == 0


def test_held_out_quality():
    rng = random.Random(9)
    line = lambda end: " ".join("".join(rng.choices("aeionrst", k=rng.randint(2, 7))) + end for _ in range(60))
    model = compression_score.fit([line("") for _ in range(120)], [line("###") for _ in range(120)])
    good, bad = model.score([line("") for _ in range(50)]), model.score([line("###") for _ in range(50)])
    assert (good >= 0.3).mean() > 0.95 and (bad < 0.3).mean() > 0.95
    assert 0 <= model.score([None, ""])[0] <= 1
    assert compression_score.fit([], ["x"]).score(["anything"])[0] == 0.5


def test_score_keeps_the_ratio_of_labels(spark):
    # made-up texts that do not tell their label, so the score is the share of good ones
    rng = random.Random(4)
    rows = [(k, " ".join("".join(rng.choices("aeionrst", k=5)) for _ in range(60)), int(k % 7 > 0)) for k in range(420)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    for sample in (60, 1000):
        model = compression_score.fit_on_table(table, table, F.lit(True), sample=sample)
        assert abs(model.score([text for _, text, _ in rows]).mean() - 6 / 7) < 0.08
