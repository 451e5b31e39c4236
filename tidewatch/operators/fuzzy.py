"""Fuzzy matching of names to incident location texts.

Candidate pairs come from an equi-join on length buckets: a pair can only
reach the cutoff if the shorter string is at least cutoff / (2 - cutoff) of
the longer one, so only buckets of log-length within two steps are paired
(no pair that could match is lost).  The names side is broadcast when its
size is proven small; otherwise both sides shuffle on the bucket with a salt,
so one popular length never lands in a single task.  Scores are computed in
an Arrow-batched UDF after a cheap length filter in the JVM.

Texts of one table are compared with each other in blocks: each pair of blocks is
a group of its own, so the pairs are spread evenly whatever the texts are.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.similarity import DEFAULT_CUTOFF, alike, gestalt_score, length_bound
from tidewatch.operators.catalog import fits_broadcast
from tidewatch.session import ship_package

SALT_BUCKETS = 32
#: Texts of a block, until there are ``MOST_BLOCKS``; then blocks grow.
BLOCK, MOST_BLOCKS = 256, 64


def _length_bucket(length, cutoff: float):
    if cutoff <= 0:
        return F.lit(0).cast("bigint")
    ratio = cutoff / (2.0 - cutoff)
    width = math.log(1.0 / ratio) if ratio < 1 else 1.0
    return F.floor(F.log(length.cast("double")) / F.lit(width)).cast("bigint")


def similar_pairs(names: DataFrame, locations: DataFrame, cutoff: float = DEFAULT_CUTOFF,
                  name_col: str = "name", location_col: str = "location_text") -> DataFrame:
    """Every (name, location) pair with score(location, name) >= cutoff.

    ``names`` and ``locations`` hold distinct, non-null strings.  Output:
    name, location_text, score."""
    ship_package(names.sparkSession)
    steps = F.array(*[F.lit(k) for k in (-2, -1, 0, 1, 2)])
    n = (names.select(F.col(name_col).alias("name"))
         .where(F.col("name").isNotNull())
         .withColumn("_ln", F.length("name")))
    loc = (locations.select(F.col(location_col).alias("location_text"))
           .where(F.col("location_text").isNotNull())
           .withColumn("_ll", F.length("location_text")))
    if cutoff > 0:
        n = n.where(F.col("_ln") > 0)
        loc = loc.where(F.col("_ll") > 0)
    small = fits_broadcast(n)
    salts = 1 if small else SALT_BUCKETS
    n = (n.withColumn("_b0", _length_bucket(F.col("_ln"), cutoff))
         .select("*", F.explode(steps).alias("_d"))
         .select("*", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_salt"))
         .withColumn("_b", F.col("_b0") + F.col("_d")).drop("_b0", "_d"))
    loc = loc.withColumns({
        "_b": _length_bucket(F.col("_ll"), cutoff),
        "_salt": F.pmod(F.xxhash64("location_text"), F.lit(salts)).cast("int"),
    })
    if small:
        n = F.broadcast(n)
    pairs = loc.join(n, ["_b", "_salt"]).where(length_bound(F.col("_ll"), F.col("_ln"), cutoff))
    scored = pairs.select("name", "location_text",
                          gestalt_score(F.col("location_text"), F.col("name"), cutoff).alias("score"))
    return scored.where(F.col("score").isNotNull() & (F.col("score") >= F.lit(cutoff)))


def linked_texts(texts: DataFrame, cutoff: float, text_col: str = "location_text") -> DataFrame:
    """Every pair (src, dst) of the distinct, non-null ``texts`` that scores at
    least ``cutoff`` in one direction or the other, once."""
    ship_package(texts.sparkSession)
    blocks = min(MOST_BLOCKS, texts.count() // BLOCK + 1)
    own, other = F.col("own"), F.col("other")
    dealt = (texts.select(F.col(text_col).alias("text"), F.pmod(F.xxhash64(text_col), F.lit(blocks)).cast("int").alias("own"))
             .select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"))
             .select("text", "own", F.least(own, other).alias("a"), F.greatest(own, other).alias("b")))

    def compare(key: tuple[int, int], rows: pd.DataFrame) -> pd.DataFrame:
        a, b = (rows.loc[rows["own"] == k, "text"].tolist() for k in key)
        pairs = alike(a, b, cutoff)
        return pd.DataFrame([p for p in pairs if key[0] != key[1] or p[0] < p[1]], columns=["src", "dst"], dtype=object)

    # a fixed number of partitions, as few bytes would otherwise end up in one task
    return dealt.repartition(blocks * (blocks + 1) // 2, "a", "b").groupBy("a", "b").applyInPandas(compare, "src string, dst string")


def best_matches(names: DataFrame, locations: DataFrame, cutoff: float = DEFAULT_CUTOFF,
                 name_col: str = "name", location_col: str = "location_text") -> DataFrame:
    """Per name with any pair at or above the cutoff: the location with the
    highest score, ties to the greatest text.  Output: name,
    matched_location, score."""
    pairs = similar_pairs(names, locations, cutoff, name_col, location_col)
    return (pairs.groupBy("name")
            .agg(F.max(F.struct("score", "location_text")).alias("_b"))
            .select("name", F.col("_b.location_text").alias("matched_location"),
                    F.col("_b.score").alias("score")))
