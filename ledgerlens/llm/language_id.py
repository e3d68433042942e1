"""Language identification with averaged hashed subword embeddings and a linear softmax.

A text is the mean of the embeddings of its letter n-grams (one to three
letters, word edges included), each looked up by hash. Embeddings and softmax are trained
together by stochastic gradient descent in numpy on a bounded sample of labelled
documents. Part of the sample is kept for calibration: a temperature makes the
scores probabilities, and texts scoring far below any rightly named one are rejected.

Because the classifier is linear, embeddings and softmax fold into one table with a
row per n-gram bucket and a column per language; scoring sums rows of that table.

Edge cases: a null text, or one without any letter, gets ``und`` with score 0 and is
rejected. Repeated rows are scored alike, once each. Without any labelled row every
text gets ``und``. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.storage import bounded_sample, documents, held_out, refuse_empty, small_batches, text_blocks

UNDETERMINED = "und"
ORDERS = (1, 2, 3)
BUCKET_BITS = 15


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # bucket x language, float32
    bias: np.ndarray
    temperature: float
    reject_below: float


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def subwords(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all letter n-grams of the texts, and the index of each one's text."""
    codes = np.frombuffer((" " + " ".join(t.lower() for t in texts) + "    ").encode("utf-32-le", "replace"), np.uint32)
    starts = np.cumsum([1] + [len(t.lower()) + 1 for t in texts[:-1]])
    owner = np.zeros(len(codes), np.int32)
    owner[starts[1:]] = 1
    owner = np.cumsum(owner, dtype=np.int32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, 32).astype(np.uint64)
    found, owners = [], []
    for n in ORDERS:
        size = len(codes) - n
        mixed, keep = np.zeros(size, np.uint64), letter[:size].copy()
        for j in range(n):
            mixed = mixed * np.uint64(0x100000001B3) + codes[j : j + size]
            if 0 < j < n - 1:
                keep &= letter[j : j + size]
        if n > 1:  # a gram may begin or end at a word's edge, not span one
            keep |= ~letter[:size] & letter[1 : 1 + size] & (letter[2 : 2 + size] if n > 2 else True)
        at = np.flatnonzero(keep)
        found.append((((mixed[at] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))
        owners.append(owner[np.minimum(at + (n > 1) * ~letter[at], len(owner) - 1)])
    return np.concatenate(found), np.concatenate(owners)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(texts: list[str], labels: list[str], dimensions: int = 16, epochs: int = 4, rate: float = 0.5) -> LanguageModel | None:
    """Fit on labelled texts; every fourth one serves calibration only."""
    languages = sorted(set(labels))
    bags = []
    for text, label in zip(texts, labels, strict=True):
        buckets, _ = subwords([text])
        if len(buckets):
            ids, counts = np.unique(buckets, return_counts=True)
            bags.append((ids, (counts / counts.sum()).astype(np.float32), languages.index(label)))
    if not bags:
        return None
    random = np.random.default_rng(7)
    order = random.permutation(len(bags))
    calibration = order[::4] if len(bags) >= 8 else order
    training = np.setdiff1d(order, calibration) if len(bags) >= 8 else order
    embeddings = random.normal(0, 0.1, (1 << BUCKET_BITS, dimensions)).astype(np.float32)
    weights, bias = np.zeros((len(languages), dimensions), np.float32), np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(training):
            ids, share, y = bags[i]
            mean = share @ embeddings[ids]
            error = _softmax(weights @ mean + bias)
            error[y] -= 1
            back = weights.T @ error
            weights -= step * np.outer(error, mean)
            bias -= 0.1 * step * error
            embeddings[ids] -= (step * len(ids) ** 0.5) * np.outer(share, back)
    table = embeddings @ weights.T
    logits = np.array([bags[i][1] @ table[bags[i][0]] for i in calibration]) + bias
    truth = np.array([bags[i][2] for i in calibration])
    temperature = min(np.geomspace(0.05, 5, 40), key=lambda t: -np.log(_softmax(logits / t)[range(len(truth)), truth] + 1e-12).mean())
    scores = _softmax(logits / temperature)
    right = scores.max(axis=1)[scores.argmax(axis=1) == truth]
    chance = 1 / len(languages)
    lowest = right.min() if len(right) else chance
    return LanguageModel(languages, table, bias, float(temperature), float(chance + (lowest - chance) / 4))


def predict(model: LanguageModel | None, texts: list[str]) -> tuple[list[str], np.ndarray]:
    """Language and calibrated score of each text."""
    names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    if model is None or not texts:
        return names, scores
    buckets, owner = subwords(texts)
    counts = np.bincount(owner, minlength=len(texts))
    sums = np.stack([np.bincount(owner, model.table[buckets, k], minlength=len(texts)) for k in range(len(model.languages))], axis=1)
    probability = _softmax((sums / np.maximum(counts, 1)[:, None] + model.bias) / model.temperature)
    for i in np.flatnonzero(counts):
        k = int(probability[i].argmax())
        names[i], scores[i] = model.languages[k], probability[i, k]
    return names, scores


def fit(docs: DataFrame, per_language: int = 400) -> LanguageModel | None:
    """Train on about ``per_language`` documents of each language that are not held out."""
    labelled = docs.select("doc_id", "text", "lang").filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out())
    chosen = bounded_sample(labelled, "lang", per_language)
    rows = chosen.select("text", "lang", F.xxhash64("doc_id").alias("k")).collect()
    if not rows:
        refuse_empty(chosen, labelled)
    rows.sort(key=lambda r: (r.k, r.text))
    return train([r.text for r in rows], [r.lang for r in rows])


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to all rows; column ``text`` is read."""
    added = "lang_pred string, score double, rejected boolean"
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "rejected")]
    docs = docs.select(*kept)
    handle = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = handle.value
        for batch in small_batches(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            names, scores = [], []
            for start, stop in text_blocks(texts, 250_000):
                some, values = predict(fitted, texts[start:stop])
                names += some
                scores.append(values)
            values = np.concatenate(scores) if scores else np.zeros(0)
            rejected = [n == UNDETERMINED or bool(s < fitted.reject_below) for n, s in zip(names, values, strict=True)]
            columns = [*batch.columns, pa.array(names, pa.string()), pa.array(values, pa.float64()), pa.array(rejected, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "lang_pred", "score", "rejected"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema) + ", " + added
    return docs.mapInArrow(score, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every stored document, with its calibrated score."""
    docs = documents(spark, tables_dir)
    named = identify(docs.select("doc_id", "text"), fit(docs))
    return named.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
