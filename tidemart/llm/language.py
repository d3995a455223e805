"""Language identification: sparse multinomial logistic regression on character n-grams.

Features are hashed letter n-grams (one to three letters, words parted by one
blank) weighted by TF-IDF, the term frequency being the n-gram's share of the
text. Weights are learned by follow-the-regularised-leader with an elastic-net
penalty, which leaves most of them at exactly zero; a temperature fitted on
documents kept out of the training turns scores into probabilities.

The model is fitted on a bounded sample (``DOCS_PER_LANGUAGE`` expected rows a
language, each text whole); prediction runs over all rows in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
DOCS_PER_LANGUAGE = 600
HASH_BITS = 18
ORDERS = (1, 2, 3)
SLICE_CHARS = 2_000_000
_MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@cache
def _letters() -> np.ndarray:
    """Code point -> its lower-case code point, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        if chr(code).isalpha():
            table[code] = ord(chr(code).lower()[0])
    return table


def _ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams of all texts (one row an order), where each text starts, and its number of letters."""
    joined = " ".join(texts) + "   "
    codes = _letters()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    starts = np.cumsum(lengths) - lengths
    size = int(lengths.sum())
    letters = np.add.reduceat((codes[:size] > 0).astype(np.int64), starts)
    hashes = np.zeros((len(ORDERS), size), np.uint32)
    for row, order in enumerate(ORDERS):
        mixed = np.full(size, order, np.uint32)
        for k in range(order):
            mixed = (mixed ^ codes[k : k + size]) * _MIX[k]
            mixed ^= mixed >> np.uint32(15)
        hashes[row] = mixed >> np.uint32(32 - HASH_BITS)
        hashes[row][codes[:size] == 0] = 0  # an n-gram starts at a letter; bucket 0 has no weight
    return hashes, starts, letters


@dataclass
class LanguageModel:
    """Learned languages with, per hash bucket and language, IDF times weight."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def scores(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities (text x language) and number of letters of each text."""
        hashes, starts, letters = _ngrams(texts)
        total = np.zeros((len(texts), len(self.languages)))
        for label in range(len(self.languages)):
            column = self.weights[label]
            for row in hashes:
                total[:, label] += np.add.reduceat(column[row], starts)
        total = (total / np.maximum(letters, 1)[:, None] + self.bias) / self.temperature
        return _softmax(total), letters


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def _features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram buckets of a text and each one's share of the text."""
    hashes, _, letters = _ngrams([text])
    buckets, counts = np.unique(hashes, return_counts=True)
    counts = counts[buckets > 0] / max(int(letters[0]), 1)
    return buckets[buckets > 0], counts


def fit(rows: list[tuple[str, str]], epochs: int = 4, alpha: float = 0.5, l1: float = 1e-3, l2: float = 1e-3) -> LanguageModel:
    """Fit (text, language) pairs by FTRL; every fifth pair only serves the temperature."""
    rows = [(text, language) for text, language in rows if any(map(str.isalpha, text))]
    languages = sorted({language for _, language in rows})
    n, buckets = len(languages), 1 << HASH_BITS
    data = [(*_features(text), languages.index(language)) for text, language in rows]
    held = data[::5] if len(data) >= 5 * n else []
    train = [x for k, x in enumerate(data) if not held or k % 5]
    found_in = np.zeros(buckets)
    for at, _, _ in train:
        found_in[at] += 1
    idf = np.log((1 + len(train)) / (1 + found_in)) + 1
    z, squares, bias = np.zeros((buckets, n)), np.zeros((buckets, n)), np.zeros(n)
    order = np.random.default_rng(7)

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((1 + np.sqrt(squares[at])) / alpha + l2)

    scale = 20.0  # shares of a text are small; this brings features near one
    for _ in range(epochs):
        for k in order.permutation(len(train)):
            at, share, label = train[k]
            x = (scale * share * idf[at])[:, None]
            w = weights(at)
            error = _softmax((x * w).sum(axis=0) + bias)
            error[label] -= 1
            gradient = x * error
            grown = squares[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / alpha * w
            squares[at] = grown
            bias -= 0.01 * error
    w = (scale * idf[:, None] * weights(np.arange(buckets))).T.astype(np.float32)
    w[:, 0] = 0
    model = LanguageModel(languages, np.ascontiguousarray(w), bias)
    if held and n > 1:
        raw = np.array([[(w[c][at] * share).sum() for c in range(n)] for at, share, _ in held]) + bias
        truth = np.array([label for _, _, label in held])
        loss = lambda t: -np.log(_softmax(raw / t)[np.arange(len(truth)), truth] + 1e-12).mean()
        model.temperature = float(min(np.geomspace(0.1, 10, 41), key=loss))
    return model


def train(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Fit on a hash sample of rows with text and lang, about ``docs_per_language`` rows a language."""
    labelled = labelled.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    share = {r["lang"]: min(1.0, docs_per_language / r["count"]) for r in labelled.groupBy("lang").count().collect()}
    if not share:
        return LanguageModel([], np.zeros((0, 1 << HASH_BITS), np.float32), np.zeros(0))
    spark = labelled.sparkSession
    shares = F.broadcast(spark.createDataFrame(list(share.items()), "lang string, share double"))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.col("share") * (1 << 30)
    sample = labelled.join(shares, "lang").where(drawn).select("text", "lang").collect()
    return fit(sorted((r["text"], r["lang"]) for r in sample))


def _labelled(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], list[float]]:
    """The language of each text and its probability; ``und`` and 0 if there is nothing to tell it by."""
    labels, scores = [], []
    for part in _slices([text or "" for text in texts]):
        if not model.languages:
            labels += [UNDETERMINED] * len(part)
            scores += [0.0] * len(part)
            continue
        chances, letters = model.scores(part)
        for row, best, n in zip(chances, chances.argmax(axis=1), letters):
            labels.append(model.languages[best] if n else UNDETERMINED)
            scores.append(float(row[best]) if n else 0.0)
    return labels, scores


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of each text: doc_id, lang_pred and score (0 to 1).

    Only ``text`` is looked at. A text that is null or has no letter, and every
    text when the model knows no language, gets ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, scores = _labelled(shared.value, batch["text"].to_pylist())
            columns = [batch["doc_id"], pa.array(labels, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def identified(docs: DataFrame, model: LanguageModel, least_score: float) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text is in a known language with at least ``least_score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, scores = _labelled(shared.value, batch["text"].to_pylist())
            yield batch.filter(pa.array([label != UNDETERMINED and s >= least_score for label, s in zip(labels, scores)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def _slices(texts: list[str]) -> Iterator[list[str]]:
    """Runs of whole texts of about SLICE_CHARS characters, to bound memory."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= SLICE_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


def held_out() -> Column:
    """Whether a document is kept out of training: one in five, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
