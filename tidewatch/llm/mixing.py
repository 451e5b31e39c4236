"""Mixing sources to target weights.

Each source gets a target number of words.  It takes all its documents as many
whole times as the target allows, and then once more those whose hash lies
below a threshold.  Words are summed by source and hash bucket; only the
bucket that holds the threshold is summed again in finer buckets, so the
documents are never sorted.  The hash is of the key alone: reruns agree, and a
larger target takes all that a smaller one takes.

Results for unusual rows: a null or blank text has size 0; a null source is a
source of its own, the last in order; rows with equal keys are taken or left
together; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.columns import unused
from tidewatch.session import scratch_path

WORD = r"[^\x20\x09-\x0D]+"
#: Each refinement looks at so many more bits of the hash.
LEVEL_BITS, LEVELS = 15, 4


def _hash(key: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), key), 64 - LEVEL_BITS * LEVELS)


def _group(source: Column) -> Column:
    """The source as a join key that is never null."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Target words for each row of ``sizes`` (source, source_size).

    The sources, by code point with null last, weigh ``weights`` in turn and
    share ``share`` times all words.  No target is over ``most`` times its
    source's size; what exceeds that goes to the others by weight.  Sources
    reach that limit in the order of limit to weight, so running sums in this
    order tell what is left for the rest.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    table = F.array(*[F.lit(float(w)) for w in weights])
    df = (sizes.withColumn("weight", F.get(table, turn % len(weights)))
          .withColumn("limit", F.col("source_size") * F.lit(float(most))))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onwards = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    df = df.withColumn("level", left / F.sum("weight").over(onwards))
    below = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    df = df.withColumn("level", F.first(below, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return df.select("source", "source_size",
                     F.coalesce(F.least(F.col("level") * F.col("weight"), F.col("limit")), F.col("limit")).alias("target"))


def _thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """For each group the hash ``below`` which documents are taken once more."""
    state = targets.select("group", F.lit(0).cast("long").alias("parent"),
                           (F.col("target") - F.col("times") * F.col("source_size")).alias("budget"))
    for level in range(1, LEVELS + 1):
        shift = LEVEL_BITS * (LEVELS - level)
        sums = (sized.groupBy("group", F.shiftright("hash", shift).alias("bucket")).agg(F.sum("size").alias("words"))
                .withColumn("parent", F.shiftright("bucket", LEVEL_BITS)) if level == 1 else
                sized.withColumn("parent", F.shiftright("hash", shift + LEVEL_BITS))
                .join(state.select("group", "parent"), ["group", "parent"], "left_semi")
                .groupBy("group", "parent", F.shiftright("hash", shift).alias("bucket")).agg(F.sum("size").alias("words")))
        upto = F.sum("words").over(Window.partitionBy("group").orderBy("bucket"))
        over = sums.withColumn("upto", upto).join(state.select("group", "parent", "budget"), ["group", "parent"]).where(F.col("upto") > F.col("budget"))
        left = F.col("budget") - (F.col("upto") - F.col("words"))
        state = (over.groupBy("group").agg(F.min_by(F.struct("bucket", left.alias("left"), "words"), "bucket").alias("at"))
                 .select("group", F.col("at.bucket").alias("parent"), F.col("at.left").alias("budget"), F.col("at.words").alias("words")))
    # of the last bucket, nearly always one document, take all or nothing, whichever comes nearer
    return state.select("group", (F.col("parent") + (2 * F.col("budget") >= F.col("words")).cast("long")).alias("below"))


def mix_plan(docs: DataFrame, weights: Sequence[float], share: float, most: float = 2.0,
             key: str = "doc_id", source: str = "source", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The sizes of all documents (key, group, hash, size), and for each source
    what it takes (group, source_size, target, times, below).  Both are
    written to the shared folder, so texts are read once and the short table
    of sources has a known size."""
    spark = docs.sparkSession
    folder = scratch_path(spark, "mix")
    (docs.select(F.col(key).alias("key"), F.col(source).cast("string").alias("source"),
                 F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
     .withColumns({"group": _group(F.col("source")), "hash": _hash(F.col("key"))}).write.parquet(f"{folder}/sizes"))
    sized = spark.read.parquet(f"{folder}/sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, share, most)
    times = F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1)))
    targets.withColumns({"times": times, "group": _group(F.col("source"))}).drop("source").write.parquet(f"{folder}/targets")
    targets = spark.read.parquet(f"{folder}/targets")
    targets.join(_thresholds(sized, targets), "group", "left").write.parquet(f"{folder}/sources")
    return sized.drop("source"), spark.read.parquet(f"{folder}/sources")


def _times(hashed: Column) -> Column:
    return F.col("times") + F.coalesce((hashed < F.col("below")).cast("long"), F.lit(0))


def mix_report(docs: DataFrame, weights: Sequence[float], share: float, most: float = 2.0, key: str = "doc_id") -> DataFrame:
    """One row per document: its size, its source's size and target, and the
    words of it that the mix takes, repeats counted."""
    sized, sources = mix_plan(docs, weights, share, most, key)
    return sized.join(sources, "group").select(
        F.col("key").alias(key), "size", "source_size", "target", (F.col("size") * _times(F.col("hash"))).alias("taken"))


def mix(docs: DataFrame, weights: Sequence[float], share: float, most: float = 2.0,
        key: str = "doc_id", source: str = "source") -> DataFrame:
    """The mixed documents, all columns as they were; a document that is taken
    twice has two rows."""
    _, sources = mix_plan(docs, weights, share, most, key, source)
    sources = sources.select("group", "times", "below")
    plan = unused(docs, "plan")
    sources = sources.select(F.struct("*").alias(plan))
    taken = docs.join(sources, _group(docs[source].cast("string")) == sources[plan]["group"])
    times = F.col(plan)["times"] + F.coalesce((_hash(F.col(key)) < F.col(plan)["below"]).cast("long"), F.lit(0))
    copies = taken.withColumn(plan, F.array_repeat(F.lit(0), times.cast("int")))
    return copies.select(*docs.columns, F.explode(plan).alias(plan)).drop(plan)
