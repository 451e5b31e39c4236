"""Quality scores from how well a text compresses.

Two zstandard dictionaries are made of labelled texts, one of good and one of
bad ones.  A text that looks like the good ones gets shorter with the good
dictionary.  The difference of the two compressed sizes, as a share of their
sum, becomes a probability by logistic calibration on labelled texts that went
into neither dictionary.  These weigh as much as all labelled texts of their
kind, so a score means the same however small a part of them the sample is.

Results for unusual rows: a null or empty text has no difference and gets the
score that the calibration gives to 0; repeated rows score alike; without
labelled texts of both kinds every score is 0.5; an empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled texts of each kind that the model is fitted on, at most.
SAMPLE = 1500
#: Bytes of a dictionary.
DICTIONARY_BYTES = 60_000
#: Texts are compressed in pieces of so many bytes, or a long text would
#: outweigh the dictionary.
PIECE = 2048


@dataclass
class Model:
    """Dictionaries and calibration; small, so it goes to all executors."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    offset: float = 0.0

    def difference(self, texts: list[str | None]) -> np.ndarray:
        """(bad size - good size) / (bad size + good size) for each text."""
        packers = [zstandard.ZstdCompressor(level=3, dict_data=d, write_content_size=False, write_dict_id=False)
                   for d in self._dictionaries()]
        result = np.zeros(len(texts))
        for k, text in enumerate(texts):
            pieces = _pieces(text)
            good, bad = (sum(len(p.compress(piece)) for piece in pieces) for p in packers)
            result[k] = (bad - good) / max(1, bad + good)
        return result

    def _dictionaries(self) -> list[zstandard.ZstdCompressionDict]:
        made = [zstandard.ZstdCompressionDict(d) for d in (self.good, self.bad)]
        for d in made:
            d.precompute_compress(level=3)
        return made

    def score(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.difference(texts) + self.offset, -30, 30)))


def _pieces(text: str | None) -> list[bytes]:
    raw = (text or "").encode("utf-8", "surrogatepass")
    return [raw[i:i + PIECE] for i in range(0, len(raw), PIECE)]


def _dictionary(texts: list[str]) -> bytes:
    """A trained dictionary, or the texts themselves where they are too few to
    train one."""
    pieces = [piece for text in texts for piece in _pieces(text)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(pieces)[:DICTIONARY_BYTES]


def fit(good: list[str], bad: list[str], counts: tuple[int, int] | None = None) -> Model:
    """Every third text calibrates, the others make the dictionaries.
    ``counts`` says how many good and bad texts there are in all, if these are
    samples."""
    good, bad = [t for t in good if t], [t for t in bad if t]
    if min(len(good), len(bad)) < 3:
        return Model(b"good text ", b"bad text ")
    part = lambda texts, own: [t for k, t in enumerate(texts) if (k % 3 == 0) == own]
    model = Model(_dictionary(part(good, False)), _dictionary(part(bad, False)))
    x = model.difference(part(good, True) + part(bad, True))
    y = np.r_[np.ones(len(part(good, True))), np.zeros(len(part(bad, True)))]
    # each kind weighs as much as it has texts in all; the weights average 1, or the penalty would lose its hold
    share = np.array(counts or (len(good), len(bad))) / sum(counts or (len(good), len(bad)))
    weight = np.where(y == 1, share[0] / y.mean(), share[1] / (1 - y.mean()))
    scale = x.std() or 1.0
    features = np.stack([x / scale, np.ones(len(x))], axis=1)
    weights = np.zeros(2)
    for _ in range(50):  # Newton steps; the small penalty keeps separable data finite
        p = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (weight * (y - p)) - 0.01 * weights
        weights += np.linalg.solve((features * (weight * p * (1 - p))[:, None]).T @ features + 0.01 * np.eye(2), gradient)
    model.slope, model.offset = float(weights[0] / scale), float(weights[1])
    return model


def fit_on_table(docs: DataFrame, labels: DataFrame, may_use: Column, key: str = "doc_id", text: str = "text",
                 label: str = "quality", sample: int = SAMPLE) -> Model:
    """Fit on at most ``sample`` labelled documents of each kind, chosen by a
    hash of the key among the rows of ``labels`` for which ``may_use`` holds.
    All of these that have a text are counted for the calibration."""
    usable = labels.where(may_use & F.col(label).isin(0, 1)).select(key, label).distinct()
    with_text = usable.join(docs.where(F.length(text) > 0).select(key), key, "left_semi")
    counts = {row[label]: row["n"] for row in with_text.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    texts: dict[int, list[str]] = {}
    for kind in (1, 0):
        own = labels.where(may_use & (F.col(label) == kind)).select(key).distinct()
        chosen = own.orderBy(F.xxhash64(key), key).limit(sample)
        # at most ``sample`` keys
        rows = docs.select(key, text).join(F.broadcast(chosen), key, "left_semi").orderBy(F.xxhash64(key), key).collect()
        texts[kind] = [row[text] for row in rows]
    return fit(texts[1], texts[0], (counts.get(1, 0), counts.get(0, 0)))


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key and its ``score`` from 0 (bad) to 1."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sent.value.score(batch.column(1).to_pylist()))], [key, "score"])

    key_type = docs.select(key).schema[0].dataType.simpleString()
    return docs.select(key, text).mapInArrow(read, f"`{key}` {key_type}, score double")
