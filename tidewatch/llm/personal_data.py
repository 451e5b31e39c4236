"""Personal data in text: fixed patterns and a conditional random field.

E-mail addresses, IP addresses, card numbers and phone numbers follow fixed
patterns.  Account numbers and credentials do not; a linear-chain conditional
random field over the shapes of words finds them.  It is trained on a small
table of labelled texts and decoded line by line, many lines at once in numpy.
What it finds is added where no pattern matched.

Results for unusual rows: a null or empty text has no spans; repeated rows
give the same spans; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewatch.llm import textscan

#: Kinds in the order in which spans are listed: those of the patterns, then the model's.
PATTERN_KINDS, MODEL_KINDS = ["email", "ip", "card", "phone"], ["account", "secret"]

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def passes_luhn(digits: str) -> bool:
    """The checksum of card numbers: every second digit from the right is doubled."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[0::2] + [sum(divmod(2 * d, 10)) for d in values[1::2]]) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of what the patterns find, kinds by their number."""
    found = []
    if "@" in text:
        found += [(0, *m.span()) for m in EMAIL.finditer(text)]
    if "." in text:
        found += [(1, *m.span()) for m in IP.finditer(text) if all(int(part[-4:]) <= 255 and len(part.lstrip("0")) <= 3 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = re.sub("[^0-9]", "", m[0])
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def labelled_examples(count: int = 400, seed: int = 7) -> list[tuple[str, list[tuple[int, int, str]]]]:
    """A small labelled table made up by rule: lines of invented words with
    account numbers, credentials, and numbers that are neither."""
    rng = random.Random(seed)
    letters, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    some = lambda alphabet, low, high: "".join(rng.choices(alphabet, k=rng.randint(low, high)))
    rows = []
    for _ in range(count):
        line, spans = "", []
        for _ in range(rng.randint(3, 14)):
            kind, private, before, after = None, None, "", rng.choice(["", "", "", ",", ".", "!!", "###"])
            pick = rng.random()
            if pick < 0.1:
                kind, private = "account", some(digits, 11, 20)
            elif pick < 0.2:
                kind, private = "secret", some(rng.choice(["0123456789abcdef", letters + letters.upper() + digits]), 16, 44)
                if not (re.search("[0-9]", private) and re.search("[a-zA-Z]", private)):
                    private += "a7"
                before = rng.choice(["", f"{rng.choice(['token', 'key', 'password', 'secret', some(letters, 3, 8)])} {rng.choice('=:')} "])
                if rng.random() < 0.6:
                    before, after = before + '"', '"' + after
            elif pick < 0.35:
                before = rng.choice([some(digits, 1, 6), f"{some(digits, 1, 3)}.{some(digits, 1, 2)}", some(letters, 2, 6) + some(digits, 1, 3),
                                     f"20{some(digits, 2, 2)}-{some(digits, 2, 2)}-{some(digits, 2, 2)}", "=", "|", "3.0"])
            else:
                word = some(letters, 1, rng.choice([6, 12, 30]))
                before = rng.choice([word, word, word.capitalize(), word.upper()])
            if private:
                spans.append((len(line + before), len(line + before + private), kind))
            line += before + (private or "") + after + " "
        rows.append((line, spans))
    return rows


_DIGIT, _LETTER = (np.isin(np.arange(256), list(chars)) for chars in (b"0123456789", bytes(range(65, 91)) + bytes(range(97, 123))))
_MARKS = [b'"\'', b"=", b":", b"@", b"."]
_CLASSES = np.stack([_DIGIT, _LETTER, *[np.isin(np.arange(256), list(m)) for m in _MARKS], np.arange(256) >= 128]).astype(np.uint8)
N_FEATURES = 14


def word_shapes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The features of each word, as bits of a number."""
    if not len(starts):
        return np.zeros(0, dtype=np.int64)
    sizes = ends - starts
    edges = np.stack([starts, ends], axis=1).ravel()
    count = lambda row: np.add.reduceat(np.append(_CLASSES[row][data], np.uint8(0)), edges, dtype=np.int32)[::2]
    digits, letters, other = count(0), count(1), count(7)
    bits = [np.ones(len(starts), dtype=bool), digits > 0, digits >= 7, digits >= 11, letters > 0, (letters > 0) & (digits > 2),
            sizes >= 12, sizes >= 20, *[count(k) > 0 for k in range(2, 7)], other > 0]
    return sum(bit.astype(np.int64) << k for k, bit in enumerate(bits))


class ChainField:
    """A linear-chain conditional random field: a word's label depends on the
    shapes of the word and of its neighbours, and on the label before."""

    def __init__(self) -> None:
        self.labels = 1 + len(MODEL_KINDS)
        self.weights = np.zeros((3, N_FEATURES, self.labels))
        self.steps = np.zeros((self.labels, self.labels))

    def _scores(self, shapes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Score of each label at each word; lines begin at ``first``."""
        bits = (np.arange(1 << N_FEATURES)[:, None] >> np.arange(N_FEATURES)) & 1
        own, before, after = (bits @ w for w in self.weights)
        scores = own[shapes]
        begins = np.zeros(len(shapes) + 1, dtype=bool)
        begins[first] = True
        inner = np.flatnonzero(~begins[1:-1])
        scores[inner + 1] += before[shapes[inner]]
        scores[inner] += after[shapes[inner + 1]]
        return scores

    def decode(self, shapes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The most likely labels (Viterbi), all lines side by side."""
        scores, sizes = self._scores(shapes, first), np.diff(first)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = first[:-1][order], sizes[order]
        longest = int(sizes[0]) if len(sizes) else 0
        active = np.searchsorted(-sizes, -np.arange(longest), side="left")
        back = np.zeros(scores.shape, dtype=np.int8)
        for k in range(1, longest):
            at = starts[:active[k]] + k
            paths = scores[at - 1][:, :, None] + self.steps
            back[at] = paths.argmax(axis=1)
            scores[at] += paths.max(axis=1)
        labels = np.zeros(len(shapes), dtype=np.int8)
        some = starts[sizes > 0] + sizes[sizes > 0] - 1
        labels[some] = scores[some].argmax(axis=1)
        for k in range(longest - 1, 0, -1):
            at = starts[:active[k]] + k
            labels[at - 1] = back[at, labels[at]]
        return labels

    def fit(self, rows: list[tuple[str, list[tuple[int, int, str]]]], rounds: int = 300) -> ChainField:
        """Raise the likelihood of the labelled lines step by step (Adam)."""
        lines = []
        for text, spans in rows:
            data, starts, ends, _ = _split([text])
            label = np.zeros(len(starts), dtype=int)
            for start, end, kind in spans:
                a, b = (len(text[:x].encode()) for x in (start, end))
                label[(starts < b) & (ends > a)] = 1 + MODEL_KINDS.index(kind)
            lines.append((word_shapes(data, starts, ends), label))
        lines = [line for line in lines if len(line[0])]
        longest = max(len(s) for s, _ in lines)
        mask = np.array([[k < len(s) for k in range(longest)] for s, _ in lines])
        pad = lambda x: np.pad(x, (1, longest + 1 - len(x)))
        shapes = np.array([pad(s) for s, _ in lines])
        bits = ((shapes[:, :, None] >> np.arange(N_FEATURES)) & 1).astype(float)
        seen = np.stack([bits[:, 1:-1], bits[:, :-2], bits[:, 2:]])
        truth = np.eye(self.labels)[np.array([pad(y)[1:-1] for _, y in lines])] * mask[..., None]
        true_steps = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (self.weights, self.steps)]
        for round_ in range(1, rounds + 1):
            scores = np.einsum("sntf,sfk->ntk", seen, self.weights)
            ahead, behind = scores.copy(), np.zeros_like(scores)
            total = lambda x, axis: np.log(np.exp(x - x.max(axis=axis, keepdims=True)).sum(axis=axis)) + x.max(axis=axis)
            for k in range(1, longest):
                ahead[:, k] = np.where(mask[:, k, None], scores[:, k] + total(ahead[:, k - 1, :, None] + self.steps, 1), ahead[:, k - 1])
            for k in range(longest - 2, -1, -1):
                behind[:, k] = np.where(mask[:, k + 1, None], total(self.steps + (scores + behind)[:, k + 1, None, :], 2), 0)
            norm = total(ahead[:, -1], 1)[:, None, None]
            chance = np.exp(ahead + behind - norm) * mask[..., None]
            pairs = np.exp(ahead[:, :-1, :, None] + self.steps + (scores + behind)[:, 1:, None, :] - norm[..., None]) * mask[:, 1:, None, None]
            slopes = (np.einsum("sntf,ntk->sfk", seen, truth - chance) - 0.05 * self.weights, true_steps - pairs.sum(axis=(0, 1)) - 0.05 * self.steps)
            for w, slope, m in zip((self.weights, self.steps), slopes, moments):
                m[0] = 0.9 * m[0] + 0.1 * slope
                m[1] = 0.99 * m[1] + 0.01 * slope**2
                w += 0.1 * (m[0] / (1 - 0.9**round_)) / (np.sqrt(m[1] / (1 - 0.99**round_)) + 1e-8)
        return self


def _split(texts: pa.Array | list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, bounds = textscan.flat_bytes(pa.array(texts, pa.string()) if isinstance(texts, list) else texts)
    starts, ends, _ = textscan.find_words(data, bounds, textscan.NON_SPACE)
    return data, starts, ends, bounds


def model_spans(texts: pa.Array, field: ChainField) -> list[list[tuple[int, int, int]]]:
    """For each text the (kind, start, end) that the model finds, in bytes,
    without the punctuation around them."""
    data, starts, ends, bounds = _split(texts)
    lines = np.union1d(np.flatnonzero(data == 10), bounds)
    first = np.unique(np.searchsorted(starts, lines))
    labels = field.decode(word_shapes(data, starts, ends), np.union1d(first, [0, len(starts)]))
    found: list[list] = [[] for _ in range(len(bounds) - 1)]
    for k in np.flatnonzero(labels).tolist():
        doc = int(np.searchsorted(bounds, starts[k], side="right")) - 1
        core = np.flatnonzero((_DIGIT | _LETTER)[data[starts[k]:ends[k]]])
        if len(core):
            at = int(starts[k] - bounds[doc])
            found[doc].append((len(PATTERN_KINDS) + int(labels[k]) - 1, at + int(core[0]), at + int(core[-1]) + 1))
    return found


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{(PATTERN_KINDS + MODEL_KINDS)[kind]}:{start}:{end}" for kind, start, end in sorted(spans))


def find_personal_data(docs: DataFrame, field: ChainField, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key; how many spans of each kind it has, the
    patterns' and the model's; ``base_sha256``, the checksum of the patterns'
    spans; and ``spans``, all of them as ``kind:start:end`` in characters."""
    kinds = PATTERN_KINDS + MODEL_KINDS
    sent = docs.sparkSession.sparkContext.broadcast(field)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textscan.small_batches(batches):
            counts, sums, listed = [], [], []
            for text, more in zip(batch.column(1).to_pylist(), model_spans(batch.column(1), sent.value)):
                spans = pattern_spans(text or "")
                sums.append(hashlib.sha256(_listed(spans).encode()).hexdigest())
                if more:
                    raw = text.encode("utf-8", "surrogatepass")
                    place = lambda at: len(raw[:at].decode("utf-8", "surrogatepass"))
                    more = [(kind, place(a), place(b)) for kind, a, b in more]
                    spans = spans + [m for m in more if all(m[2] <= a or m[1] >= b for _, a, b in spans)]
                listed.append(_listed(spans))
                counts.append([sum(s[0] == k for s in spans) for k in range(len(kinds))])
            table = np.array(counts, dtype=np.int64).reshape(-1, len(kinds))
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(table[:, k]) for k in range(len(kinds))], pa.array(sums, pa.string()), pa.array(listed, pa.string())],
                                             [key, *[f"n_{k}" for k in kinds], "base_sha256", "spans"])

    key_type = docs.select(key).schema[0].dataType.simpleString()
    schema = f"`{key}` {key_type}, {', '.join(f'n_{k} long' for k in kinds)}, base_sha256 string, spans string"
    return docs.select(key, text).mapInArrow(find, schema)
