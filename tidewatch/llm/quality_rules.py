"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once for each document.  The ledger stores the
measurements and one bit for each failed rule, so that a policy (a named set
of rules) can be applied, compared with another or changed later without
reading the texts again.

Results for unusual rows: a null or blank text has no words and fails
``few_words``; repeated rows are judged alike; an empty table gives an empty
ledger; extra columns are carried through by ``keep_good`` and left out of
the ledger.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.columns import unused

WORD = r"[^\x20\x09-\x0D]+"
#: Words in a window that counts as repeated when the text has it again.
WINDOW = 5

MEASURES = ["n_words", "word_chars", "n_symbols", "n_shouts", "n_lines", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Rule:
    """A named test that bad text fails; ``fails`` gets the measurements."""

    name: str
    fails: Callable[[dict[str, Column]], Column]


#: A rule's place in this list is its bit, so new rules go to the end.
RULES = [
    Rule("few_words", lambda m: m["n_words"] < 10),
    Rule("repeated_words", lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"]),
    Rule("many_symbols", lambda m: 10 * m["n_symbols"] > 3 * m["n_words"]),
    Rule("shouting", lambda m: 10 * m["n_shouts"] > 3 * m["n_words"]),
    Rule("repeated_lines", lambda m: 10 * m["n_dup_lines"] > 3 * m["n_lines"]),
]

#: Versions of the policy; each rejects what fails one of its rules.
POLICIES = {
    "length_and_repetition": ["few_words", "repeated_words"],
    "standard": ["few_words", "repeated_words", "many_symbols", "shouting", "repeated_lines"],
}


def policy_mask(policy: str) -> int:
    """The bits of the rules that belong to a policy."""
    bits = {rule.name: 1 << k for k, rule in enumerate(RULES)}
    return sum(bits[name] for name in POLICIES[policy])


def _measured(docs: DataFrame, text: str, to: str) -> DataFrame:
    """``docs`` with a struct column ``to`` of the measurements.

    A window of words is known by its hash.  Only texts in which a hash
    occurs twice have their windows sorted, to find which places repeat.
    """
    whole, words, windows, ordered = (unused(docs, n) for n in ("whole", "words", "windows", "ordered"))
    source = docs.columns
    df = docs.withColumn(whole, F.coalesce(F.col(text), F.lit("")))
    df = df.withColumn(words, F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)))
    n = F.size(words)
    df = df.withColumn(windows, F.when(n > WINDOW, F.transform(
        F.sequence(F.lit(0), n - WINDOW),
        lambda i: F.xxhash64(*[F.get(F.col(words), i + k) for k in range(WINDOW)]))))
    df = df.withColumn(ordered, F.when(
        F.size(F.array_distinct(windows)) < F.size(windows),
        F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
    repeats = F.filter(ordered, lambda x, k: same(x, F.get(F.col(ordered), k - 1)) | same(x, F.get(F.col(ordered), k + 1)))
    covered = F.aggregate(
        F.sort_array(F.transform(repeats, lambda x: x["i"])),
        F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last")),
        lambda done, i: F.struct((done["words"] + F.least(F.lit(WINDOW), i - done["last"])).alias("words"), i.alias("last")),
        lambda done: done["words"])
    lines = F.filter(F.split(F.col(whole), "\n"), lambda line: line.rlike(WORD))
    values = {
        "n_words": n,
        "word_chars": F.char_length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(whole, F.lit("[#*$%&|<>]")),
        "n_shouts": F.regexp_count(whole, F.lit("!")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
    }
    return df.select(*[F.col(f"`{c}`") for c in source],
                     F.struct(*[values[m].cast("long").alias(m) for m in MEASURES]).alias(to))


def _failures(measures: dict[str, Column]) -> Column:
    bits = [F.when(rule.fails(measures), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES)]
    total = F.lit(0).cast("long")
    for bit in bits:
        total = total.bitwiseOR(bit.cast("long"))
    return total


def ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, the measurements and ``failures``, the
    bits of the rules it fails."""
    measured = _measured(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "text", "m")
    flat = measured.select(F.col("key").alias(key), "m.*")
    return flat.withColumn("failures", _failures({m: F.col(m) for m in MEASURES}))


def kept(failures: Column, policy: str) -> Column:
    """Whether a document with these failures passes the policy."""
    return failures.bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def keep_good(docs: DataFrame, policy: str = "standard", text: str = "text") -> DataFrame:
    """The documents that pass the policy, all columns as they were."""
    measures = unused(docs, "measures")
    df = _measured(docs, text, measures)
    good = kept(_failures({m: F.col(measures)[m] for m in MEASURES}), policy)
    # as a generated row the verdict is computed once; a plain column's terms would be repeated in the filter
    return df.select("*", F.explode(F.array(good)).alias(unused(df, "good"))).where(F.col(unused(df, "good"))).select(
        *[F.col(f"`{c}`") for c in docs.columns])


def ablation(rows: DataFrame, policy: str = "standard") -> DataFrame:
    """For each rule of a policy: how many documents fail it, and how many
    would be kept if the policy did without it.  Documents are first counted
    by their failure bits, so that only one row for each combination of
    failures is looked at."""
    mask = F.lit(policy_mask(policy)).cast("long")
    patterns = rows.groupBy(F.col("failures").bitwiseAND(mask).alias("failures")).agg(F.count(F.lit(1)).alias("docs"))
    rules = F.array(*[F.struct(F.lit(rule.name).alias("rule"), F.lit(1 << k).cast("long").alias("bit"))
                      for k, rule in enumerate(RULES) if rule.name in POLICIES[policy]])
    each = patterns.select("failures", "docs", F.inline(rules))
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("failures").bitwiseAND(F.col("bit")) != 0, F.col("docs")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("failures") == F.col("bit"), F.col("docs")).otherwise(0)).alias("failed_only_this"),
        F.sum(F.when(F.col("failures").bitwiseAND(F.bitwise_not("bit")) == 0, F.col("docs")).otherwise(0)).alias("kept_without"))
