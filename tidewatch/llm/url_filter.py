"""Allowing and blocking pages by their address.

A short list of rules such as ``example.org/de/`` decides first.  It also labels
the addresses it covers, and gradient-boosted trees learn from these what the rest
deserve, by lexical features only: length, depth, share of digits, entropy of
the characters, number of parameters, and how often labelled addresses with the
same host ending were blocked.

Results for unusual rows: an address that is null or has no ``://`` has an empty
host and path, fits no rule and is judged by its features all the same; repeated
rows get the same verdict; if the labels are all of one kind, that is the verdict
for the rest, and without any label it is to allow; an empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: Host endings are counted in so many hash buckets, however many there are.
ENDINGS = 256
#: Labelled addresses that the trees learn from at most.
SAMPLE = 20_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or the fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of the ``rules`` (host and path, verdict) that fits, as a
    struct (rule, verdict), or null.  A rule fits its host and all below it."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        own_host, slash, rest = rule.partition("/")
        fits = ((host == own_host) | host.endswith(f".{own_host}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits for each of the visible ASCII characters."""
    def measured(visible: Column) -> Column:
        size = F.char_length(visible)
        shares = F.transform(F.array_distinct(F.regexp_extract_all(visible, F.lit("."), F.lit(0))),
                             lambda c: (size - F.char_length(F.replace(visible, c, F.lit("")))) / size)
        return F.aggregate(shares, F.lit(0.0), lambda total, share: total - share * F.log2(share))

    # as the element of an array, so that the characters are picked out only once
    return F.get(F.transform(F.array(F.regexp_replace(text, r"[^\x21-\x7E]", "")), measured), 0)


def lexical_features(url: Column) -> dict[str, Column]:
    """Numbers that describe the characters of an address."""
    url = F.coalesce(url, F.lit(""))
    size = F.char_length(url)
    return {
        "url_length": size, "host_length": F.char_length(host_of(url)), "host_parts": F.size(F.split(host_of(url), r"\.")),
        "hyphens": F.regexp_count(host_of(url), F.lit("-")), "depth": F.regexp_count(path_of(url), F.lit("/[^/]")),
        "digit_ratio": F.coalesce(F.try_divide(F.regexp_count(url, F.lit("[0-9]")), size), F.lit(0.0)), "entropy": _entropy(url),
        "parameters": F.regexp_count(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), F.lit("[^&]+"))}


def _ending(host: Column) -> Column:
    return F.pmod(F.xxhash64(F.substring_index(host, ".", -1)), F.lit(ENDINGS)).cast("int")


def block_rates(labelled: DataFrame) -> list[float]:
    """The share of blocked ones among all ``labelled`` (url, blocked) addresses
    by host ending, drawn towards the overall share where there are few."""
    counts = {r["ending"]: (r["blocked"], r["all"]) for r in labelled.groupBy(_ending(host_of(F.col("url"))).alias("ending")).agg(
        F.sum("blocked").alias("blocked"), F.count(F.lit(1)).alias("all")).collect()}
    overall = sum(b for b, _ in counts.values()) / max(1, sum(n for _, n in counts.values()))
    return [(counts.get(k, (0, 0))[0] + 10 * overall) / (counts.get(k, (0, 0))[1] + 10) for k in range(ENDINGS)]


def predict_blocked(urls: DataFrame, labelled: DataFrame, sample: int = SAMPLE, seed: int = 7) -> DataFrame:
    """``urls`` with ``blocked`` (0 or 1) as learned from ``labelled`` (url,
    blocked).  The trees see the ``sample`` labelled addresses with the least
    hashes; the rates of the host endings come from all of them."""
    kinds = [r[0] for r in labelled.select("blocked").distinct().collect()]
    if len(kinds) < 2:
        return urls.withColumn("blocked", F.lit(kinds[0] if kinds else 0))
    rates = F.array(*[F.lit(rate) for rate in block_rates(labelled)])
    names = [*lexical_features(F.lit("")), "block_rate"]

    def described(df: DataFrame) -> DataFrame:
        own = lexical_features(F.col("url")) | {"block_rate": F.get(rates, _ending(host_of(F.coalesce("url", F.lit("")))))}
        return VectorAssembler(inputCols=names, outputCol="features").transform(df.withColumns(own)).drop(*names)

    some = labelled.orderBy(F.xxhash64("url"), "url").limit(sample)
    trees = GBTClassifier(labelCol="blocked", maxIter=10, maxDepth=4, seed=seed).fit(described(some))
    found = trees.setRawPredictionCol("").setProbabilityCol("").transform(described(urls))
    return found.withColumn("blocked", F.col("prediction").cast("int")).drop("features", "prediction")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], key: str = "page_id", url: str = "url") -> DataFrame:
    """One row per page: its key, ``host``, ``path``, the ``rule`` that fits, if
    any, and the ``verdict``."""
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"))
    rows = rows.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    rows = rows.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    labelled = rows.where(F.col("found").isNotNull()).select("url", (F.col("found.verdict") == BLOCK).cast("int").alias("blocked"))
    learned = F.when(F.col("blocked") == 1, BLOCK).otherwise(ALLOW)
    return predict_blocked(rows, labelled).select(
        F.col("key").alias(key), "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", learned).alias("verdict"))
