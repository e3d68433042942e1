"""Finding secrets in texts: fixed rules, and a character convolutional network for what they miss.

Rules find assigned passwords and tokens, cloud access keys and long hexadecimal strings. Every other string
that could be a secret (16 or more characters with a digit) is a candidate. A small
network, written and trained in numpy, reads the characters of the candidate and around it. It
learns from the findings in all documents: those that the rules confirm are secrets,
the other candidates are not. If they are many, tasks train on a part each and their networks are averaged, several times over. For half of the examples the context is blanked, so that the string itself counts
as well. Its scores are calibrated by a temperature, and the threshold is the highest that still
finds the wanted share (recall) of the secrets kept aside. Candidates over it are added as findings of kind ``model``.

Spans are counted in code points, with an exclusive end. Edge cases: null and empty texts have no findings. Repeated
rows are scanned alike. Without secrets, or without other candidates, only the rules count. Very long texts are read whole.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.storage import documents, small_batches, written

KINDS = ["assign", "access", "hex", "model"]
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_DIGIT = re.compile(r"[0-9]")

BEFORE, INSIDE, AFTER = 24, 40, 8
WIDTH = BEFORE + INSIDE + AFTER
SYMBOLS, EMBEDDING, KERNEL, FILTERS = 98, 8, 5, 24

Span = tuple[int, int, str]


def rule_spans(text: str) -> list[Span]:
    """``start, end, kind`` of what the rules find, by start and then kind."""
    found = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    return ordered(found)


def ordered(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def candidates(text: str, spans: list[Span]) -> list[tuple[int, int, bool]]:
    """Strings that could be secrets, and whether the rules confirm each."""
    return [(m.start(), m.end(), any(a < m.end() and m.start() < b for a, b, _ in spans)) for m in _CANDIDATE.finditer(text) if _DIGIT.search(m[0])]


def windows(text: str, start: int, end: int) -> list[bytes]:
    """Overlapping windows that together hold the whole candidate, the last one up to its end."""
    last = max(start, end - INSIDE)
    return [window(text, at, end) for at in (*range(start, last, INSIDE // 2), last)]


def window(text: str, start: int, end: int) -> bytes:
    """The characters around and in a candidate as numbers: 0 for none, 97 for any that is not ASCII."""
    parts = text[max(0, start - BEFORE) : start].rjust(BEFORE, "\0"), text[start : min(end, start + INSIDE)].ljust(INSIDE, "\0"), text[end : end + AFTER].ljust(AFTER, "\0")
    return bytes(0 if c == "\0" else ord(c) - 31 if " " <= c <= "~" else 96 if c < " " else 97 for c in "".join(parts))


@dataclass
class SecretModel:
    weights: list[np.ndarray]  # embedding, filters, filter bias, output, output bias
    temperature: float
    threshold: float


def _columns(x: np.ndarray, embedding: np.ndarray) -> np.ndarray:
    """Each position's run of ``KERNEL`` embedded characters."""
    e = embedding[x]
    return np.concatenate([e[:, j : WIDTH - KERNEL + 1 + j] for j in range(KERNEL)], axis=2)


def _logits(weights: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    embedding, filters, bias, out, shift = weights
    # Of each filter, the strongest answer before the candidate and from it on.
    answers = np.maximum(_columns(x, embedding) @ filters + bias, 0)
    pooled = np.concatenate([answers[:, : BEFORE - KERNEL + 1].max(axis=1), answers[:, BEFORE - KERNEL + 1 :].max(axis=1)], axis=1)
    return pooled @ out + shift


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def untrained() -> list[np.ndarray]:
    random = np.random.default_rng(3)
    scale = lambda *shape: random.normal(0, (2 / shape[0]) ** 0.5, shape).astype(np.float32)
    return [random.normal(0, 0.5, (SYMBOLS, EMBEDDING)).astype(np.float32), scale(KERNEL * EMBEDDING, FILTERS), np.zeros(FILTERS, np.float32), scale(2 * FILTERS), np.zeros(1, np.float32)]


def improved(weights: list[np.ndarray], x: np.ndarray, y: np.ndarray, secrets: float, steps: int, seed: int = 3) -> list[np.ndarray]:
    """Train the network further on windows ``x``; ``secrets`` is the share of secrets among all findings."""
    random = np.random.default_rng(seed)
    blank = x.copy()
    blank[:, :BEFORE], blank[:, -AFTER:] = 0, 0
    tx, ty = np.concatenate([x, blank]), np.concatenate([y] * 2)
    share = np.where(ty > 0, 0.5 / max(secrets, 1e-6), 0.5 / max(1 - secrets, 1e-6))  # both classes count alike
    mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    split, positions = BEFORE - KERNEL + 1, WIDTH - KERNEL + 1
    batches = max(1, len(ty) // 32)
    for _ in range(max(4, steps // batches)):  # few findings are seen more often
        for batch in np.array_split(random.permutation(len(ty)), batches):
            embedding, filters, bias, out, shift = weights
            columns = _columns(tx[batch], embedding)
            answers = columns @ filters + bias
            tops = [answers[:, :split].argmax(axis=1), answers[:, split:].argmax(axis=1) + split]
            rows = np.arange(len(batch))[:, None]
            best = np.concatenate([answers[rows, t, np.arange(FILTERS)] for t in tops], axis=1)
            error = ((_sigmoid(np.maximum(best, 0) @ out + shift) - ty[batch]) * share[batch] / len(batch)).astype(np.float32)
            back = np.outer(error, out) * (best > 0)
            to_answers = np.zeros_like(answers)
            for i, t in enumerate(tops):
                to_answers[rows, t, np.arange(FILTERS)] = back[:, i * FILTERS : (i + 1) * FILTERS]
            to_columns = to_answers @ filters.T
            to_embedding = np.zeros_like(embedding)
            for j in range(KERNEL):
                np.add.at(to_embedding, tx[batch][:, j : positions + j], to_columns[:, :, j * EMBEDDING : (j + 1) * EMBEDDING])
            gradients = [to_embedding, np.tensordot(columns, to_answers, ([0, 1], [0, 1])), to_answers.sum(axis=(0, 1)), np.maximum(best, 0).T @ error, error.sum(keepdims=True)]
            step += 1
            for i, g in enumerate(gradients):  # Adam
                mean[i] += 0.1 * (g - mean[i])
                square[i] += 0.001 * (g * g - square[i])
                weights[i] = weights[i] - 0.004 * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
    return weights


def calibrated(weights: list[np.ndarray], logits: np.ndarray, truth: np.ndarray, times: np.ndarray, recall: float) -> SecretModel:
    """Choose temperature and threshold by findings kept aside, each of which stands for ``times`` equal ones."""
    loss = lambda t: np.average(-np.log(np.where(truth > 0, _sigmoid(logits / t), _sigmoid(-logits / t)) + 1e-12), weights=times)
    temperature = float(min(np.geomspace(0.2, 10, 40), key=loss))
    order = np.flatnonzero(truth > 0)[np.argsort(logits[truth > 0], kind="stable")]
    up_to = np.cumsum(times[order])
    lowest = logits[order[np.searchsorted(up_to, int((1 - recall) * up_to[-1]), side="right")]]
    return SecretModel(weights, temperature, float(_sigmoid(lowest / temperature)))


def _windows(found: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(found), np.uint8).reshape(-1, WIDTH)


def train(windows: list[bytes], secret: list[bool], recall: float = 0.99, steps: int = 1200) -> SecretModel | None:
    """Fit the network; every fourth finding serves calibration and the threshold only."""
    if len(set(secret)) < 2:
        return None
    x, y = _windows(windows), np.array(secret, np.float32)
    aside = np.zeros(len(y), bool)
    for label in (0, 1):
        aside[np.flatnonzero(y == label)[3::4]] = True
    weights = improved(untrained(), x[~aside], y[~aside], float(y[~aside].mean()), steps)
    held = aside if aside.any() and len(set(y[aside])) == 2 else np.ones(len(y), bool)
    return calibrated(weights, _logits(weights, x[held]), y[held], np.ones(held.sum()), recall)


def train_apart(found: DataFrame, secrets: float, parts: int, recall: float = 0.99, rounds: int = 6, steps: int = 1200) -> SecretModel:
    """Fit the network to ``window`` and ``secret`` of more findings than one task should hold.

    In every round each of ``parts`` tasks trains the common network on its own findings, and the average of what they
    return is the next common one. Every fourth finding serves calibration and the threshold only, by counts of rounded scores.
    """
    number = F.xxhash64("window", F.lit("aside"))
    aside = F.pmod(number, F.lit(4)) == 3
    parted = written(found.filter(~aside).withColumn("part", F.pmod(F.xxhash64("window"), F.lit(parts))), "secret-training")
    weights = untrained()
    for turn in range(rounds):

        def learn(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("window")
            x, y = _windows(rows.column("window").to_pylist()), rows.column("secret").to_numpy().astype(np.float32)
            better = improved(weights, x, y, secrets, steps // rounds, turn)
            return pa.table({"n": [len(y)], "weights": [np.concatenate([w.ravel() for w in better]).astype(np.float32).tobytes()]})

        learned = sorted((r.n, bytes(r.weights)) for r in parted.repartition(parts, "part").groupBy("part").applyInArrow(learn, "n long, weights binary").collect())
        flat = np.average([np.frombuffer(w, np.float32) for _, w in learned], axis=0, weights=[n for n, _ in learned]).astype(np.float32)
        ends = np.cumsum([w.size for w in weights])[:-1]
        weights = [part.reshape(w.shape) for part, w in zip(np.split(flat, ends), weights, strict=True)]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("window").to_pylist()
            logits = [_logits(weights, _windows(names[i : i + 256])) for i in range(0, len(names), 256)]
            rounded = np.floor(np.clip(np.concatenate([np.zeros(0), *logits]), -60, 60) * 64).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(rounded), batch.column("secret")], names=["logit", "secret"])

    counts = lambda rows: rows.mapInArrow(judge, "logit int, secret boolean").groupBy("logit", "secret").count().orderBy("logit", "secret").collect()
    held = counts(found.filter(aside))
    if len({r["secret"] for r in held}) < 2:
        held = counts(found)
    logits, truth, times = (np.array([r[i] for r in held], np.float64) for i in range(3))
    return calibrated(weights, logits / 64, truth, times, recall)


def scores(model: SecretModel, windows: list[bytes]) -> np.ndarray:
    """The calibrated probability that each candidate is a secret."""
    out = [np.zeros(0)]
    for i in range(0, len(windows), 256):
        x = np.frombuffer(b"".join(windows[i : i + 256]), np.uint8).reshape(-1, WIDTH)
        out.append(_sigmoid(_logits(model.weights, x) / model.temperature))
    return np.concatenate(out)


def find_secrets(texts: list[str], model: SecretModel | None) -> list[list[Span]]:
    """All findings in each text."""
    found = [rule_spans(t) for t in texts]
    if model is not None:
        open_ones = [(i, a, b) for i, t in enumerate(texts) for a, b, known in candidates(t, found[i]) if not known]
        parts = [(k, w) for k, (i, a, b) in enumerate(open_ones) for w in windows(texts[i], a, b)]
        highest = np.zeros(len(open_ones))
        np.maximum.at(highest, [k for k, _ in parts], scores(model, [w for _, w in parts]))
        for (i, a, b), score in zip(open_ones, highest, strict=True):
            if score >= model.threshold:
                found[i].append((a, b, "model"))
    return [ordered(spans) for spans in found]


def fit(docs: DataFrame, most: int = 20_000) -> SecretModel | None:
    """Train on the distinct findings in all documents; of more than ``most``, each task takes a part."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [(t, *c) for t in batch.column("text").to_pylist() for c in candidates(t, rule_spans(t))]
            rows = [(w, known) for t, a, b, known in found for w in ([window(t, a, b)] if known else windows(t, a, b))]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.bool_())], names=["window", "secret"])

    texts = docs.select("text").filter("text IS NOT NULL")
    found = written(texts.mapInArrow(collect, "window binary, secret boolean").distinct(), "secret-findings")
    counts = {r["secret"]: r["count"] for r in found.groupBy("secret").count().collect()}
    total = sum(counts.values())
    if total > most and len(counts) == 2:
        return train_apart(found, counts[True] / total, -(-total // most))
    rows = found.orderBy(F.xxhash64("window"), "window", "secret").collect() if len(counts) == 2 else []
    return train([bytes(r.window) for r in rows], [r.secret for r in rows])


def written_spans(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan(docs: DataFrame, model: SecretModel | None) -> DataFrame:
    """``doc_id``, findings per rule, a digest of the rules' spans and all spans, for every row."""
    docs = docs.select("doc_id", "text")
    handle = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for spans in find_secrets([t or "" for t in batch.column("text").to_pylist()], handle.value):
                kinds = [s[2] for s in spans]
                ruled = written_spans([s for s in spans if s[2] != "model"])
                rows.append((*(kinds.count(k) for k in KINDS), hashlib.sha256(ruled.encode()).hexdigest(), written_spans(spans)))
            columns = [*zip(*rows, strict=True)] or [[]] * 6
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:4]), *(pa.array(c, pa.string()) for c in columns[4:])], names=["doc_id", "n_assign", "n_access", "n_hex", "n_model", "base_sha256", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {id_type}, n_assign long, n_access long, n_hex long, n_model long, base_sha256 string, spans string")


def masked(text: str, spans: list[Span], mask: str = "[secret]") -> str:
    """The text with every finding, or run of overlapping ones, replaced by ``mask``."""
    parts, end = [], 0
    for start, stop, _ in spans:
        if start >= end:
            parts += [text[end:start], mask]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def mask_secrets(docs: DataFrame, model: SecretModel | None) -> DataFrame:
    """All rows and columns of ``docs``, with the findings in ``text`` masked."""
    handle = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = batch.column("text").to_pylist()
            found = find_secrets([t or "" for t in texts], handle.value)
            clean = [masked(t, spans) if spans else t for t, spans in zip(texts, found, strict=True)]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(clean, pa.string()))

    return docs.mapInArrow(run, docs.schema)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every stored document."""
    docs = documents(spark, tables_dir)
    return scan(docs, fit(docs))
