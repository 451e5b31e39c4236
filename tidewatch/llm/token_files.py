"""Token ids of a corpus as flat binary files.

Documents are encoded in the order of their keys, an end id after each.  Every
partition writes three files: ``.ids`` holds the ids back to back as unsigned
little-endian integers (16 bits where the vocabulary allows, else 32),
``.offsets`` the 64-bit position of each document's first id and one more for
the end, and ``.keys`` the documents' keys in Arrow's stream format.  A short
table lists the files that count, with the number of ids before each (a prefix
sum), so position ``base + offset`` is unique over the corpus.  Readers map
the files into memory.

A task that runs again writes files under new names and only one set of names
reaches the table, so lost executors do no harm.

Results for unusual rows: a null or empty text is one end id; rows with equal
keys follow one another, null keys come first; an empty table gives an empty
list of files.
"""

from __future__ import annotations

import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.textscan import flat_bytes, small_batches

#: A word's ids are remembered for at most so many different words at once.
WORDS_KEPT = 500_000

_TO_SPACE = bytes(32 if c in b"\t\n\r" else c for c in range(256))
_LETTER = np.array([chr(c).isascii() and chr(c).isalpha() for c in range(256)])
_PUNCTUATION = np.isin(np.arange(256), list(b".,"))


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and never joins
    characters across it, nor a letter with the full stop or comma after it.
    So texts are cut there, and each different piece is encoded once."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(with_added_tokens=True), dtype=bool)
        self.ends_word[[k for token, k in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.places: dict[str, int] = {}
        self.ids, self.ends = array("I"), array("q", [0])

    def _places(self, pieces: list[str]) -> np.ndarray:
        if len(self.places) > WORDS_KEPT:
            self.places, self.ids, self.ends = {}, array("I"), array("q", [0])
        new = [p for p in pieces if p not in self.places]
        words = [p for p in new if p[0] == " " and p[1:].isalpha()]
        for k in range(0, len(words), 1000):
            self._add_words(words[k:k + 1000])
        new = [p for p in new if p not in self.places]
        for piece, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self._add(piece, found.ids)
        return np.fromiter(map(self.places.__getitem__, pieces), dtype=np.int64, count=len(pieces))

    def _add(self, piece: str, ids: list[int]) -> None:
        self.places[piece] = len(self.places)
        self.ids.extend(ids)
        self.ends.append(len(self.ids))

    def _add_words(self, words: list[str]) -> None:
        """Encode plain words together, which is faster, and part them where a
        token ends a word.  If that gives another number of words, because a
        letter's lower case is not one letter, they are left to be encoded alone."""
        ids = self.tokenizer.encode("".join(words), add_special_tokens=False).ids
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) == len(words):
            for word, a, b in zip(words, [0, *ends.tolist()], ends.tolist()):
                self._add(word, ids[a:b])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids with ``end_id`` after each text, and how many each text has."""
        data, bounds = flat_bytes(texts, _TO_SPACE)
        if not len(data):
            return np.full(len(texts), end_id, dtype=np.uint32), np.ones(len(texts), dtype=np.int64)
        cut = np.zeros(len(data), dtype=bool)
        space = data == 32
        cut[1:] = (space[1:] & ~space[:-1]) | (_PUNCTUATION[data[1:]] & _LETTER[data[:-1]])
        cut[bounds[:-1][bounds[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        offsets = np.append(starts, len(data))
        pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data)).dictionary_encode()
        which = self._places(pieces.dictionary.to_pylist())[pieces.indices.to_numpy()]
        ends = np.frombuffer(self.ends, dtype=np.int64)
        known = np.frombuffer(self.ids, dtype=np.uint32) if len(self.ids) else np.zeros(0, dtype=np.uint32)
        sizes = ends[which + 1] - ends[which]
        before = np.concatenate([[0], np.cumsum(sizes)])
        ids = known[np.arange(before[-1]) + np.repeat(ends[which] - before[:-1], sizes)]
        upto = before[np.searchsorted(starts, bounds)]
        return np.insert(ids, upto[1:], end_id), np.diff(upto) + 1


@lru_cache(maxsize=1)
def _encoder(spec: str) -> WordEncoder:
    """One encoder for all tasks of a Python process, with the words it knows."""
    return WordEncoder(spec)


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode ``docs`` into files below ``folder``, which all executors share,
    and return the table of files: partition, name, base, n_docs, n_tokens,
    width (bytes of an id).  ``tokenizer`` is the content of a tokenizer file.
    """
    spark = docs.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        width = 2 if max(encoder.tokenizer.get_vocab_size(with_added_tokens=True) - 1, end_id) < 2**16 else 4
        store, path = _open(folder)
        store.create_dir(path)
        partition = TaskContext.get().partitionId()
        name = f"part-{partition:06d}-{uuid.uuid4().hex}"
        keys, counts, ids_file = None, [np.zeros(1, dtype=np.int64)], None
        for batch in small_batches(batches):
            if ids_file is None:
                ids_file = store.open_output_stream(f"{path}/{name}.ids")
                keys_file = store.open_output_stream(f"{path}/{name}.keys")
                keys = pa.ipc.new_stream(keys_file, pa.schema([batch.schema.field(0)]))
            ids, sizes = encoder.encode(batch.column(1), end_id)
            ids_file.write(ids.astype(f"<u{width}").tobytes())
            keys.write_batch(batch.select([0]))
            counts.append(sizes)
        if ids_file is None:
            return
        keys.close()
        keys_file.close()
        ids_file.close()
        offsets = np.cumsum(np.concatenate(counts))
        with store.open_output_stream(f"{path}/{name}.offsets") as out:
            out.write(offsets.astype("<i8").tobytes())
        yield pa.RecordBatch.from_pydict({"partition": pa.array([partition], pa.int32()), "name": [name],
                                          "n_docs": [len(offsets) - 1], "n_tokens": [int(offsets[-1])],
                                          "width": pa.array([width], pa.int32())})

    ordered = docs.select(key, text).repartitionByRange(F.col(key)).sortWithinPartitions(key)
    files = ordered.mapInArrow(write, "partition int, name string, n_docs long, n_tokens long, width int")
    files.write.parquet(f"{folder}/files-written")
    files = spark.read.parquet(f"{folder}/files-written")
    before = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    files.write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def _map(store: fs.FileSystem, path: str) -> pa.Buffer:
    """The whole file, mapped into memory where it is a local one."""
    if isinstance(store, fs.LocalFileSystem):
        with pa.memory_map(path) as source:
            return source.read_buffer()
    with store.open_input_file(path) as source:
        return source.read_buffer()


def read_token_files(files: DataFrame, folder: str, key_type: str = "long", key: str = "doc_id") -> DataFrame:
    """One row per document, from the files: its key, the position ``start``
    of its first id in the corpus, its number of ids, and their CRC-32 as
    little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        for batch in batches:
            for row in batch.to_pylist():
                at = f"{path}/{row['name']}"
                ids = np.frombuffer(_map(store, f"{at}.ids"), dtype=f"<u{row['width']}")
                offsets = np.frombuffer(_map(store, f"{at}.offsets"), dtype="<i8")
                done = 0
                for keys in pa.ipc.open_stream(_map(store, f"{at}.keys")):
                    own = offsets[done:done + len(keys) + 1]
                    sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(own[:-1], own[1:])]
                    yield pa.RecordBatch.from_arrays(
                        [keys.column(0), pa.array(own[:-1] + row["base"]), pa.array(np.diff(own)), pa.array(sums, pa.int64())],
                        [key, "start", "n_tokens", "ids_crc32"])
                    done += len(keys)

    spread = files.repartition(max(1, files.count()), "partition")
    return spread.mapInArrow(read, f"`{key}` {key_type}, start long, n_tokens long, ids_crc32 long")
