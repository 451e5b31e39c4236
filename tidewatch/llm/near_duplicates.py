"""Documents that share most of their word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  Every set is put in one order, rare shingles first.  Sets that are
similar enough then share a shingle among their first few, the prefix, so
documents are joined on prefix shingles.  Length, position and a bound on how
much the rest of the sets differs (the suffix filter) drop most candidates,
and each pair left is verified once on the whole sets.  The bound comes from
sketches: a short one of fixed size first, then one that grows with the set.

Only one document of those with equal sets takes part.  Where many documents
share a prefix shingle, they are first compared with a pivot among them: the one
with the fewest rarer shingles before it, which edited copies have more of than
their original.
Afterwards only pairs that are not yet in one component are compared, so a
large group of near copies costs work in proportion to its size and no link
between components is missed.

Results for unusual rows: a text without words has an empty set, links with
nothing and is its own component; a text shorter than a shingle is one shingle
as a whole; rows with the same key count as one document; a null key has a
null component; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewatch.llm import textscan
from tidewatch.llm.columns import unused
from tidewatch.llm.slot_filter import slot_filter
from tidewatch.operators.graph import component_stars
from tidewatch.session import stored

#: Shingles are counted in so many hash buckets to tell common from rare ones.
#: The counts order the sets; any counts give the same links.
COUNT_BITS = 17
#: Bits of the short sketch by which the suffix filter bounds the difference of
#: two sets.  The long one has four to eight bits for each shingle.
SKETCH_BITS = 512


def _windows(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The shingle hashes of each text, repeats included."""
    data, bounds = textscan.flat_bytes(texts, textscan.LOWER)
    starts, ends, first = textscan.find_words(data, bounds, textscan.NON_SPACE)
    words = textscan.hash_words(data, starts, ends)
    every = textscan.hash_windows(words, width)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        yield every[a:b - width + 1] if b - a >= width else textscan.hash_windows(words[a:b], b - a) if b > a else every[:0]


def _commonness(docs: DataFrame, width: int) -> np.ndarray:
    """How common the shingles of each bucket are, as a class from 0 to 255."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, dtype=np.int64)
        for batch in textscan.bounded_batches(batches, 0):
            for shingles in _windows(batch.column(0), width):
                np.add.at(total, (shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64), 1)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    counts = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(1 << COUNT_BITS)
    total[counts["bucket"].to_numpy(dtype=np.int64)] = counts["n"].to_numpy(dtype=float)
    return np.minimum(255, np.round(6 * np.log2(total + 1))).astype(np.uint8)


def _need(percent: int, a: Column, b: Column) -> Column:
    """Shingles that sets of these sizes must share to be similar enough."""
    return F.ceil(percent * (a + b) / F.lit(100 + percent))


def _signatures(docs: DataFrame, width: int, percent: int, commonness: np.ndarray) -> DataFrame:
    """For each document: the size of its set, a 128-bit fingerprint of it, its
    prefix and its two sketches."""
    key_type = docs.schema["key"].dataType.simpleString()
    sent = docs.sparkSession.sparkContext.broadcast(commonness)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textscan.bounded_batches(batches, 1):
            sizes, marks, prefixes, sketches, long_sketches = [], [], [], [], []
            for shingles in _windows(batch.column(1), width):
                own = np.unique(shingles)
                n = len(own)
                order = np.argsort(sent.value[(own >> np.uint64(64 - COUNT_BITS)).astype(np.int64)], kind="stable")
                prefixes.append(own[order[:n - (percent * n + 99) // 100 + 1]].view(np.int64) if n else own.view(np.int64))
                bits = max(SKETCH_BITS, 1 << (4 * n).bit_length())
                flips = np.bincount((own % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
                long_sketches.append(np.packbits(flips.astype(np.uint8)).view(np.int64))
                sketches.append(np.bitwise_xor.reduce(long_sketches[-1].reshape(-1, SKETCH_BITS // 64), axis=0))
                marks.append(own.sum(dtype=np.uint64).tobytes() + textscan.mix(own).sum(dtype=np.uint64).tobytes())
                sizes.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(marks, pa.binary()),
                 pa.array(prefixes, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64())),
                 pa.array(long_sketches, pa.list_(pa.int64()))],
                ["key", "n", "mark", "prefix", "sketch", "long_sketch"])

    return docs.select("key", "text").mapInArrow(
        sign, f"key {key_type}, n long, mark binary, prefix array<long>, sketch array<long>, long_sketch array<long>")


def wanted_rows(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` is in one of the pairs (a, b), and few others.
    The rest is dropped where it is read, before any shuffle."""
    wanted = pairs.select(F.explode(F.array(F.xxhash64("a"), F.xxhash64("b"))).alias("hash"))
    sent = rows.sparkSession.sparkContext.broadcast(slot_filter(wanted, 2 * pairs.count()))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(list(range(1, batch.num_columns))).filter(pa.array(sent.value.has(batch.column(0).to_numpy())))

    return rows.select(F.xxhash64("key").alias("hash"), *rows.columns).mapInArrow(pick, rows.schema)


def _sets(docs: DataFrame, pairs: DataFrame, width: int) -> DataFrame:
    """The whole shingle sets of the documents in the pairs, and few others."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textscan.bounded_batches(batches, 1):
            sets = [np.unique(s).view(np.int64) for s in _windows(batch.column(1), width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["key", "value"])

    key_type = docs.schema["key"].dataType.simpleString()
    return wanted_rows(docs.select("key", "text"), pairs).mapInArrow(read, f"key {key_type}, value array<long>")


def _candidates(pairs: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs a < b of postings ``x`` and ``y`` that share a prefix
    shingle and pass the length and the position filter.  The latter holds for
    the first shingle that two similar sets share, which is enough."""
    x, y = F.col("x"), F.col("y")
    near = 100 * F.least(x["n"], y["n"]) >= percent * F.greatest(x["n"], y["n"])
    reach = F.least(x["n"] - x["place"], y["n"] - y["place"]) >= _need(percent, x["n"], y["n"])
    return pairs.where((x["key"] != y["key"]) & near & reach).select(
        F.least(x["key"], y["key"]).alias("a"), F.greatest(x["key"], y["key"]).alias("b")).distinct()


def _side_by_side(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """The pairs (a, b) with the arrays that ``values`` (key, value) has for
    both.  Each array is sent once for every pair it is in; of several arrays
    of one key the greatest counts."""
    found = pairs.select("*", F.explode(F.array("a", "b")).alias("key")).join(values, "key")
    return found.groupBy(*pairs.columns).agg(*[
        F.max(F.when(F.col("key") == F.col(side), F.col("value"))).alias(f"{side}_value") for side in ("a", "b")])


def _differ(p: Column, q: Column) -> Column:
    """The bits in which two sketches differ.  Each shingle that only one set
    has flips one bit, so the sets differ in as many shingles at least."""
    return F.aggregate(F.zip_with(p, q, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, bits: total + bits)


def _folded(sketch: Column, other: Column) -> Column:
    """``sketch`` at half its size if it is longer than ``other``."""
    half = F.floor(F.size(sketch) / 2).cast("int")
    halves = F.zip_with(F.slice(sketch, 1, half), F.slice(sketch, half + 1, half), lambda x, y: x.bitwiseXOR(y))
    return F.when(F.size(sketch) > F.size(other), halves).otherwise(sketch)


def _verified(pairs: DataFrame, signed: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose sets are similar enough, as edges (src, dst)."""
    for side in ("a", "b"):
        pairs = pairs.join(signed.select(F.col("key").alias(side), F.struct("n", "sketch").alias(f"{side}_set")), side)
    room = F.col("a_set.n") + F.col("b_set.n") - 2 * _need(percent, F.col("a_set.n"), F.col("b_set.n"))
    pairs = stored(pairs.where(_differ(F.col("a_set.sketch"), F.col("b_set.sketch")) <= room).select(
        "a", "b", room.alias("room")), "pairs")
    sketches = _side_by_side(pairs, wanted_rows(signed.select("key", F.col("long_sketch").alias("value")), pairs))
    a, b = F.col("a_value"), F.col("b_value")
    near = F.coalesce(_differ(_folded(a, b), _folded(b, a)) <= F.col("room"), F.lit(True))
    pairs = stored(sketches.where(near).select("a", "b").distinct(), "pairs")
    sets = _side_by_side(pairs, _sets(docs, pairs, width))
    both = F.size(F.array_intersect(a, b))
    return sets.where(100 * both >= percent * (F.size(a) + F.size(b) - both)).select(F.col("a").alias("src"), F.col("b").alias("dst"))


def _postings(first: DataFrame) -> DataFrame:
    """Postings (shingle, x) of the prefixes (key, n, prefix), but for shingles
    that only one document has.  Each knows the two before it in the document."""
    counts = first.select(F.explode("prefix").alias("shingle")).groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    common = stored(counts.where("n > 1").select("shingle"), "common")
    sent = first.sparkSession.sparkContext.broadcast(slot_filter(common, common.count()))
    key_type = first.schema["key"].dataType.simpleString()

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix = batch.column(2)
            sizes = prefix.value_lengths().to_numpy()
            shingles, begins = prefix.flatten().to_numpy(), np.cumsum(sizes) - sizes
            kept = np.flatnonzero(sent.value.has(shingles))
            row = np.repeat(np.arange(len(sizes)), sizes)[kept]
            own, first_of = shingles[kept], np.searchsorted(row, row)
            before = [pa.array(np.roll(own, k), mask=np.arange(len(own)) - k < first_of) for k in (1, 2)]
            x = pa.StructArray.from_arrays(
                [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(kept - begins[row], pa.int64()), *before],
                ["key", "n", "place", "before1", "before2"])
            yield pa.RecordBatch.from_arrays([pa.array(own), x], ["shingle", "x"])

    return first.select("key", "n", "prefix").mapInArrow(
        post, f"shingle long, x struct<key: {key_type}, n: long, place: long, before1: long, before2: long>")


def met_before(x: Column, y: Column) -> Column:
    """Whether two postings of one shingle share one just before it.  The pair
    then comes up there; the first shingle that two documents share stays."""
    same = [x[f"before{i}"].eqNullSafe(y[f"before{j}"]) & x[f"before{i}"].isNotNull() for i in (1, 2) for j in (1, 2)]
    return same[0] | same[1] | same[2] | same[3]


def pivot_pairs(postings: DataFrame, orders: list[Column]) -> DataFrame:
    """Every posting with a few pivots of its shingle: for each order, the one
    that comes first in it."""
    pivots = postings.groupBy("shingle").agg(F.array_distinct(F.array(*[F.min_by("x", order) for order in orders])).alias("pivots"))
    return postings.join(pivots, "shingle").select("x", F.explode("pivots").alias("y")).where(F.col("x") != F.col("y"))


def hash_order(salt: int) -> Column:
    """An order of postings in which related shingles mostly start alike."""
    return F.xxhash64("x.key", F.lit(salt))


def open_postings(postings: DataFrame, stars: DataFrame) -> DataFrame:
    """The postings of shingles whose documents are in more than one component
    so far, with their component (``part``) and the shingle's most frequent one
    (``main``)."""
    member = stars.select(F.col("id").alias("member"), "label")
    parts = postings.join(member, F.col("x.key") == F.col("member"), "left").select(
        "shingle", "x", F.coalesce("label", "x.key").alias("part"))
    counts = parts.groupBy("shingle", "part").agg(F.count(F.lit(1)).alias("n"))
    main = counts.groupBy("shingle").agg(F.max_by("part", F.struct("n", "part")).alias("main"), F.count(F.lit(1)).alias("parts"))
    return stored(parts.join(main.where("parts > 1").drop("parts"), "shingle"), "parts")


def open_pairs(parts: DataFrame, met: Callable[[Column, Column], Column]) -> DataFrame:
    """Pairs of postings of a shingle whose documents are in different
    components.  One side leaves out the shingle's most frequent component, so
    the members of a large component never meet each other.  ``met`` says of two
    postings that the pair comes up at another shingle too and can go here."""
    rare = parts.where(F.col("part") != F.col("main")).select("shingle", "x", F.col("part").alias("x_part"))
    return rare.join(parts.select("shingle", F.col("x").alias("y"), F.col("part").alias("y_part")), "shingle").where(
        (F.col("x_part") != F.col("y_part")) & ~met(F.col("x"), F.col("y")))


def link_all(postings: DataFrame, verified: Callable[[DataFrame], DataFrame], orders: list[Column],
             met: Callable[[Column, Column], Column] = lambda x, y: F.lit(False)) -> DataFrame:
    """Edges (src, dst) that join all documents linked through ``postings``
    (shingle, x).  ``verified`` turns pairs of postings (x, y) into edges.
    Pivots, the first in each of the ``orders``, join most members of large groups; then every pair still in
    different components is compared, but for those that have ``met``."""
    links = stored(verified(pivot_pairs(postings, orders)), "links")
    return links.unionByName(verified(open_pairs(open_postings(postings, component_stars(links)), met)))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, the size of its set of ``width``-word
    shingles (``n_shingles``), and ``component_id``, the least key among the
    documents that it reaches by links of ``percent`` per cent or more."""
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    signed = stored(_signatures(docs, width, percent, _commonness(docs, width)), "signatures")
    filled = signed.where("n > 0 and key is not null")
    classes = stored(filled.groupBy("mark").agg(F.min("key").alias("first")), "classes")
    first = filled.join(classes.select("mark", F.col("first").alias("key")), ["mark", "key"], "left_semi")
    postings = stored(_postings(first), "postings")
    fewest_rarer = [F.struct("x.place", hash_order(salt)) for salt in range(2)]
    links = link_all(postings, lambda pairs: _verified(_candidates(pairs, percent), signed, docs, width, percent), fewest_rarer, met_before)
    copies = filled.join(classes, "mark").where(F.col("key") != F.col("first")).select(
        F.col("key").alias("src"), F.col("first").alias("dst"))
    stars = component_stars(links.unionByName(copies))
    return signed.join(stars, signed["key"] == stars["id"], "left").select(
        signed["key"].alias(key), F.col("n").alias("n_shingles"), F.coalesce("label", "key").alias("component_id"))


def keep_one(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each component, the one with the least
    key, all columns as they were.  Rows without a key stay."""
    found = near_duplicates(docs, width, percent, key, text)
    gone = unused(docs, "gone")
    later = found.where(F.col(key) != F.col("component_id")).select(F.col(key).alias(gone)).distinct()
    return docs.join(later, docs[key] == later[gone], "left_anti")
