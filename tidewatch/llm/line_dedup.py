"""Lines that occur again, exactly or nearly, anywhere in the corpus.

Each line gets a MinHash signature of its character shingles.  Lines that agree in
a band of the signature are candidates; exact Jaccard similarity decides.  Lines
that are alike form components, and of each component the first line stays: the
one with the least key, then the highest in its text.

Equal lines take part once.  Bands that only one line has are dropped where they
are read.  A digest of the signature goes with each band: pairs that agree in a
band by chance, but hardly elsewhere, end there, and only the lines of the pairs left
are read again and compared.

Results for unusual rows: a null or empty text has no lines to remove; lines of
nothing but white space always stay, as they part paragraphs; a line shorter than
a shingle is one shingle as a whole; rows with the same key and text count as one
document; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm import textscan
from tidewatch.llm.columns import unused
from tidewatch.llm.near_duplicates import hash_order, open_pairs, open_postings, pivot_pairs
from tidewatch.llm.slot_filter import slot_filter
from tidewatch.operators.graph import component_stars
from tidewatch.session import stored

#: Characters of a shingle.
WIDTH = 5
#: Two lines of similarity 0.8 agree in one of the bands with a chance of 99.98 %.
#: With fewer rows in a band, most bands would join unrelated lines of a large table.
BANDS, ROWS = 22, 5
#: A column has two bands of 32 bits.
BAND_NAMES = [f"bands{k}" for k in range(BANDS // 2)]
#: The digest has two bits of each hash, 32 hashes in a column.  Lines of similarity 0.8
#: differ in 17 of them on average, and in over 32 with a chance of 0.005 %.  Of lines of
#: similarity 0.5 only one pair in 25 differs in so few.
DIGEST_NAMES, MOST_DIFFERENT = [f"digest{k}" for k in range(-(-BANDS * ROWS // 32))], 32
#: What postings know of a line: its mark, the hash of a document that has it, its digest.
KNOWN = ["mark", "home", *DIGEST_NAMES]
#: Bytes of text taken up at once, which bounds the memory of a step.
STEP = 1 << 16

_RNG = np.random.default_rng(11)
_CHAR = _RNG.integers(1, 2**63, WIDTH, dtype=np.uint64) | np.uint64(1)
_TIMES = _RNG.integers(1, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_PLUS = _RNG.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)
_HIGH = np.uint64(0xFFFFFFFF00000000)
_WHITE = np.array([c for c in range(0x3001) if chr(c).isspace()], dtype=np.uint32)
#: Stands for the characters that a short line lacks; no character has this number.
_BEYOND = np.uint64(0x110000)


def _shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Over all lines that are not blank: the shingle hashes, where each line's
    begin, the line's text and its number there (from 0)."""
    chars = np.frombuffer("\n".join(t or "" for t in texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    breaks = np.flatnonzero(chars == 10)
    begins, ends = np.append(0, breaks + 1), np.append(breaks, len(chars))
    counts = np.array([(t or "").count("\n") + 1 for t in texts], dtype=np.int64)
    visible = np.append(0, np.cumsum(~np.isin(chars, _WHITE)))
    some = np.flatnonzero(visible[ends] > visible[begins])
    owner = np.repeat(np.arange(len(texts)), counts)[some]
    number = (np.arange(len(begins)) - np.repeat(np.cumsum(counts) - counts, counts))[some]
    begins, ends = begins[some], ends[some]
    sizes = np.maximum(ends - begins - WIDTH + 1, 1)
    first = np.cumsum(sizes) - sizes
    place = np.arange(int(sizes.sum())) + np.repeat(begins - first, sizes)
    padded = np.append(chars, np.zeros(WIDTH, dtype=np.uint32))
    hashes = np.zeros(len(place), dtype=np.uint64)
    for k in range(WIDTH):
        hashes += padded[place + k] * _CHAR[k]
    for k in np.flatnonzero(ends - begins < WIDTH):
        own = np.append(chars[begins[k]:ends[k]].astype(np.uint64), np.full(WIDTH, _BEYOND))[:WIDTH]
        hashes[first[k]] = (own * _CHAR).sum(dtype=np.uint64)
    return textscan.mix(hashes), first, owner, number


def _marks(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 128-bit fingerprint of each line from its hashes in order."""
    place = np.arange(len(hashes), dtype=np.uint64) - np.repeat(first, np.diff(np.append(first, len(hashes)))).astype(np.uint64)
    rolled = hashes * (place * np.uint64(2) + np.uint64(1))
    return np.stack([np.add.reduceat(rolled, first), np.add.reduceat(textscan.mix(rolled), first)], axis=1)


def _binary(marks: np.ndarray) -> pa.Array:
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(marks), [None, pa.py_buffer(np.ascontiguousarray(marks))]).cast(pa.binary())


def _bands(hashes: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """The columns of each line's signature, two bands in each, and of its digest."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    mixed, bands = np.empty_like(short), np.zeros((len(BAND_NAMES), len(first)), dtype=np.uint64)
    digests = np.zeros((len(DIGEST_NAMES), len(first)), dtype=np.uint64)
    for band in range(BANDS):
        value = np.full(len(first), band, dtype=np.uint64)
        for k in range(band * ROWS, band * ROWS + ROWS):
            np.add(np.multiply(short, _TIMES[k], out=mixed), _PLUS[k], out=mixed)
            least = np.minimum.reduceat(mixed, first).astype(np.uint64)
            value = textscan.mix(value + np.uint64(1)) + least
            digests[k // 32] |= (textscan.mix(least) >> np.uint64(62)) << np.uint64(k % 32 * 2)
        bands[band // 2] |= textscan.mix(value) >> np.uint64(32) if band % 2 else textscan.mix(value) & _HIGH
    return [*bands.view(np.int64), *digests.view(np.int64)]


def _may_be_similar(x: Column, y: Column) -> Column:
    """Whether the digests of two lines differ in few enough hashes."""
    def different(name: str) -> Column:
        bits = x[name].bitwiseXOR(y[name])
        # the last bit of two is set if any was
        return F.bit_count(bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(0x5555555555555555)))

    return reduce(add, map(different, DIGEST_NAMES)) <= MOST_DIFFERENT


def _signed(docs: DataFrame) -> DataFrame:
    """A row for each line that is not blank: key, line number, mark, the hash of the
    key, the bands of its signature and the digest, which are null where a line before
    has the same."""
    key_type = docs.schema["key"].dataType.simpleString()
    names = ["key", "line", "mark", "home", *BAND_NAMES, *DIGEST_NAMES]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textscan.bounded_batches(batches, 1, size=STEP):
            hashes, first, owner, number = _shingles(batch.column(1).to_pylist())
            if not len(first):
                continue
            marks = _marks(hashes, first)
            repeated = np.ones(len(first), dtype=bool)
            repeated[np.unique(marks[:, 0], return_index=True)[1]] = False
            bands = [pa.array(band, mask=repeated) for band in _bands(hashes, first)]
            key, home = (batch.column(k).take(pa.array(owner)) for k in (0, 2))
            yield pa.RecordBatch.from_arrays([key, pa.array(number), _binary(marks), home, *bands], names)

    return docs.select("key", "text", F.xxhash64("key")).mapInArrow(sign, f"key {key_type}, line long, mark binary, home long, " + ", ".join(f"{b} long" for b in BAND_NAMES + DIGEST_NAMES))


def _postings(kinds: DataFrame) -> DataFrame:
    """Postings (shingle, x) of the bands that more than one kind of line has.
    ``several`` is false where only two have it."""
    # 32 bits of a band, then its number, so that only values of the same band are equal
    bands = [value + k for i, name in enumerate(BAND_NAMES) for k, value in (
        (2 * i, F.col(name).bitwiseAND(F.lit(_HIGH.astype(np.int64).item()))), (2 * i + 1, F.shiftleft(name, 32)))]
    counts = kinds.select(F.explode(F.array(*bands)).alias("band")).groupBy("band").agg(F.count(F.lit(1)).alias("n"))
    common = stored(counts.where("n > 1"), "bands")
    large = common.where("n > 2")
    sent = kinds.sparkSession.sparkContext.broadcast([slot_filter(some.select("band"), some.count()) for some in (common, large)])

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(BANDS):
                both = batch.column(len(KNOWN) + k // 2).to_numpy().view(np.uint64)
                band = ((both << np.uint64(32) if k % 2 else both & _HIGH) + np.uint64(k)).view(np.int64)
                shared, several = sent.value
                some = pa.array(shared.has(band))
                x = pa.StructArray.from_arrays([batch.column(at).filter(some) for at in range(len(KNOWN))], ["key", *KNOWN[1:]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(band).filter(some), x, pa.array(several.has(band)).filter(some)], ["shingle", "x", "several"])

    return kinds.select(*KNOWN, *BAND_NAMES).mapInArrow(
        post, "shingle long, x struct<key: binary, " + ", ".join(f"{name}: long" for name in KNOWN[1:]) + ">, several boolean")


def _texts(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The text of the lines whose marks are in the pairs (key, value), and few others.
    Only the documents that the pairs name are looked at."""
    head = lambda mark: F.conv(F.hex(F.substring(mark, 1, 8)), 16, -10).cast("long")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key"))
    homes, count = pairs.select(F.explode(F.array("a_home", "b_home")).alias("hash")), 2 * pairs.count()
    sent = docs.sparkSession.sparkContext.broadcast([slot_filter(some, count) for some in (wanted.select(head("key").alias("hash")), homes)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines_wanted, homes_wanted = sent.value
        named = (batch.filter(pa.array(homes_wanted.has(batch.column(1).to_numpy()))) for batch in batches)
        for batch in textscan.bounded_batches(named, 0, size=STEP):
            texts = [t or "" for t in batch.column(0).to_pylist()]
            hashes, first, owner, number = _shingles(texts)
            if not len(first):
                continue
            marks, lines = _marks(hashes, first), [t.split("\n") for t in texts]
            some = np.unique(marks[:, 0], return_index=True)[1]
            some = some[lines_wanted.has(marks[some, 0].byteswap())]  # the number that its bytes spell
            yield pa.RecordBatch.from_arrays(
                [_binary(marks[some]), pa.array([lines[owner[k]][number[k]] for k in some], pa.string())], ["key", "value"])

    return docs.select("text", F.xxhash64("key")).mapInArrow(read, "key binary, value string").dropDuplicates(["key"])


def _numbered_shingles(lines: pa.Array) -> np.ndarray:
    """The distinct shingles of each line, in order: ten bits for the line's
    number, as a batch has 1,000 at most, then 54 of the hash."""
    hashes, first, _, _ = _shingles(lines.to_pylist())
    number = np.repeat(np.arange(len(first), dtype=np.uint64), np.diff(np.append(first, len(hashes))))
    return np.unique(number << np.uint64(54) | hashes >> np.uint64(10))


def _similar(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of lines whose shingle sets have a Jaccard similarity of
    ``percent`` per cent or more, as edges (src, dst).  The sets are made here, as
    they are many times larger than the lines."""
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("key").alias(side), F.col("value").alias(f"{side}_text")), side)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textscan.bounded_batches(batches, 2, size=STEP):
            x, y = _numbered_shingles(batch.column(2)), _numbered_shingles(batch.column(3))
            n_x, n_y, both = (np.bincount((found >> np.uint64(54)).astype(np.int64), minlength=batch.num_rows)
                              for found in (x, y, np.intersect1d(x, y, assume_unique=True)))
            near = 100 * both >= percent * (n_x + n_y - both)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["src", "dst"]).filter(pa.array(near))

    return pairs.select("a", "b", "a_text", "b_text").mapInArrow(compare, "src binary, dst binary")


def _verified(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs of postings (x, y) that are similar enough, as edges (src, dst)."""
    x, y = (F.struct(f"{side}.key", f"{side}.home") for side in ("x", "y"))
    found = pairs.where((F.col("x.key") != F.col("y.key")) & _may_be_similar(F.col("x"), F.col("y"))).select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
    pairs = stored(found.select("a.key", "a.home", "b.key", "b.home").toDF("a", "a_home", "b", "b_home").distinct(), "pairs")
    return _similar(pairs, _texts(docs, pairs), percent)


def _links(postings: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Edges (src, dst) that join all similar lines.  Pivots join most members of
    large groups; then every pair still in different components is compared.
    Where only two lines have a band, the pivot has met the other."""
    links = stored(_verified(pivot_pairs(postings, [hash_order(salt) for salt in range(2)]), docs, percent), "links")
    parts = open_postings(postings.where("several"), component_stars(links))
    return links.unionByName(_verified(open_pairs(parts, lambda x, y: F.lit(False)), docs, percent))


def repeated_lines(docs: DataFrame, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, its number of lines, and ``removed``, the
    numbers (from 0) of those that another line stands for."""
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    lines = stored(_signed(docs), "lines")
    kinds = stored(lines.groupBy("mark").agg(F.count(F.lit(1)).alias("n"), *[F.max(b).alias(b) for b in ["home", *BAND_NAMES, *DIGEST_NAMES]]), "kinds")
    postings = stored(_postings(kinds), "postings")
    stars = component_stars(_links(postings, docs, percent))

    # only lines that occur again or are like others need a place in a group
    grouped = stars.unionByName(stars.select(F.col("label").alias("id"), "label")).unionByName(
        kinds.where("n > 1").select(F.col("mark").alias("id"), F.col("mark").alias("label"))).groupBy("id").agg(F.min("label").alias("part"))
    placed = lines.select("key", "line", "mark").join(grouped, F.col("mark") == F.col("id")).select("part", F.struct("key", "line").alias("at"))
    first = placed.groupBy("part").agg(F.min("at").alias("first"))
    gone = (placed.join(first, "part").where(F.col("at") != F.col("first")).groupBy("at.key")
            .agg(F.array_sort(F.collect_set("at.line")).alias("removed")))
    counted = docs.select("key", F.when(F.length("text") > 0, F.regexp_count("text", F.lit("\n")) + 1).otherwise(0).cast("long").alias("n_lines"))
    return counted.join(gone, "key", "left").select(
        F.col("key").alias(key), "n_lines", F.coalesce("removed", F.array().cast("array<long>")).alias("removed"))


def remove_repeated_lines(docs: DataFrame, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the repeated lines, all other columns as they were."""
    found, removed = unused(docs, "found_key"), unused(docs, "removed")
    gone = repeated_lines(docs, percent, key, text).where(F.size("removed") > 0).select(
        F.col(key).alias(found), F.col("removed").alias(removed)).distinct()
    df = docs.join(gone, docs[key] == gone[found], "left")
    lines = F.filter(F.split(F.col(text), "\n"), lambda _, k: ~F.array_contains(F.col(removed), k.cast("long")))
    return df.withColumn(text, F.when(F.col(removed).isNull(), F.col(text)).otherwise(F.array_join(lines, "\n"))).drop(found, removed)
