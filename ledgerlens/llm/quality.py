"""Document quality from random-indexing word vectors and a two-layer network.

Random indexing gives every word a fixed sparse random index vector and represents
it by the sum of the index vectors of the words around it, over all documents. A document
is pooled from the vectors of all its words: their mean, and the mean product of neighbours,
which is large where words repeat. A network with one hidden layer, trained in numpy on a
bounded sample of labelled documents, turns the pooled vector into a score; a
temperature fitted on a part of the sample makes it a probability.

Every word of the corpus has a vector. The most frequent ones are broadcast and
pooled where a document is read. The rest are joined by a shuffle to the blocks of documents that
have them, and what they add with the words beside them is summed afterwards. Words are equal if
their 64-bit hashes are.

Most words are rare and their sums are small numbers, mostly zero. So shuffles carry them
as compressed matrices, one for each range of hashes, and not as a row for each word.

Edge cases: null and empty texts pool to the zero vector and get its score. Repeated
rows are scored alike. Without labels every score is 0.5. Other columns are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.storage import bounded_sample, documents, held_out, refuse_empty, text_blocks, written_small

TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")
DIMENSIONS = 48
#: Words whose vectors are broadcast, and those a task collects before it passes them on.
FREQUENT = 500_000
HELD = 200_000
#: Words and their rows of integers, packed together for each range of hashes.
PACKED = "range long, words binary, matrix binary"


@dataclass
class QualityModel:
    center: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float


def numbered(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct words, all words in reading order as places in them, and each text's start.

    Place 0 stands for no word; two of them follow every text.
    """
    places: defaultdict[str, int] = defaultdict()
    places.default_factory = places.__len__
    places[""]
    parts = [np.fromiter(map(places.__getitem__, chain(TOKEN.findall(t), ("", ""))), np.int64) for t in texts]
    ids = np.concatenate(parts)
    names = hash_array(np.array(list(places), dtype=object), categorize=False).view(np.int64)
    names[0] = 0
    return names, ids, np.cumsum([0, *map(len, parts)])[:-1]


def index_entries(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fixed index vectors of words: four components each, told by the hash, and 1 or -1 for each."""
    parts = (names[:, None] >> np.array([0, 16, 32, 48])) & 0xFFFF
    return (parts >> 1) % DIMENSIONS, np.where(names[:, None] == 0, 0, np.where(parts & 1, 1, -1)).astype(np.int8)


def summed(names: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """The distinct names in order, and the sums of their rows in each of ``values``."""
    order = np.argsort(names, kind="stable")
    found, starts, times = np.unique(names[order], return_index=True, return_counts=True)
    sums = [v[order[starts]] for v in values]
    for i in range(1, times.max(initial=0)):  # the next row of each name that has one
        more = np.flatnonzero(times > i)
        for total, v in zip(sums, values, strict=True):
            total[more] += v[order[starts[more] + i]]
    return [found, *sums]


def contexts(texts: list[str]) -> list[np.ndarray]:
    """The distinct words, and for each how often it occurs and the sum of the index vectors up to two words away."""
    names, ids, _ = numbered(texts)
    components, signs = (x[ids] for x in index_entries(names))
    sums = np.zeros(len(names) * DIMENSIONS, np.int32)
    rows = ids[:, None] * DIMENSIONS
    for gap in (1, 2):
        for to, of in ((slice(gap, None), slice(None, -gap)), (slice(None, -gap), slice(gap, None))):
            sums += np.bincount((rows[to] + components[of]).ravel(), signs[of].ravel(), len(sums)).astype(np.int32)
    return [names[1:], np.column_stack([np.bincount(ids).astype(np.int32), sums.reshape(-1, DIMENSIONS)])[1:]]


def _vectors(rows: np.ndarray) -> pa.Array:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * (rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(rows))])


def _matrix(column: pa.Array, kind: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def packed(rows: np.ndarray) -> bytes:
    """A matrix of integers as base-256 digits, the lowest of all first, compressed."""
    shape, digits = rows.shape, []
    while not digits or rows.any():
        digits.append(rows.astype(np.int8))
        rows = (rows - digits[-1]) >> 8
    return np.array([len(digits), *shape], np.int64).tobytes() + pa.compress(np.stack(digits).tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    """The matrix that was ``packed``."""
    shape = np.frombuffer(data, np.int64, 3)
    digits = np.frombuffer(pa.decompress(data[24:], int(shape.prod()), "zstd"), np.int8).reshape(shape)
    total = digits[0].astype(np.int64)
    for i, digit in enumerate(digits[1:], 1):
        total += digit.astype(np.int64) << (8 * i)
    return total


def range_bits(docs: DataFrame) -> int:
    """How many leading bits of a hash tell its range, so that a range has some ten thousand words of any corpus."""
    return max(8, (docs.count() // 10_000).bit_length())


def ranges(words: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The ranges of sorted hashes, and where each has its words."""
    found, starts = np.unique(words >> (64 - bits), return_index=True)
    return zip(found.tolist(), (slice(a, b) for a, b in pairwise([*starts.tolist(), len(words)])), strict=True)


def packed_ranges(words: np.ndarray, rows: np.ndarray, bits: int) -> pa.RecordBatch:
    """Sorted hashes and their rows of integers, packed for each range."""
    found = [{"range": part, "words": words[at].tobytes(), "matrix": packed(rows[at])} for part, at in ranges(words, bits)]
    return pa.RecordBatch.from_pylist(found, pa.schema({"range": pa.int64(), "words": pa.binary(), "matrix": pa.binary()}))


def unpacked_ranges(table: pa.Table) -> Iterator[list[np.ndarray]]:
    for words, matrix in zip(table.column("words").to_pylist(), table.column("matrix").to_pylist(), strict=True):
        yield [np.frombuffer(words, np.int64), unpacked(matrix)]


def word_vectors(docs: DataFrame) -> DataFrame:
    """``word`` (its hash), ``n`` and ``vector`` of every word in the texts; vectors have length 127, in bytes."""
    bits = range_bits(docs)

    def total(held: list[list[np.ndarray]]) -> list[np.ndarray]:
        return summed(*map(np.concatenate, zip(*held, strict=True)))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for a, b in text_blocks(texts, 3_000_000):
                held.append(contexts(texts[a:b]))
                if sum(len(h[0]) for h in held) > 2 * HELD:
                    held = [total(held)]
                    # Sums of so many words are sure to fit 32 bits.
                    if len(held[0][0]) > HELD or held[0][1][:, 0].sum(dtype=np.int64) > 50_000_000:
                        yield packed_ranges(*held.pop(), bits)
        if held:
            yield packed_ranges(*total(held), bits)

    def merge(table: pa.Table) -> pa.Table:
        held: list[list[np.ndarray]] = []
        for part in unpacked_ranges(table):
            held.append(part)
            if sum(len(h[0]) for h in held) > 2 * max(HELD, len(held[0][0])):
                held = [total(held)]
        words, sums = total(held)
        vectors = sums[:, 1:].astype(np.float64)
        components, signs = index_entries(words)
        np.add.at(vectors, (np.arange(len(words))[:, None], components), 0.5 * signs)
        vectors *= 127 / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)
        return pa.table([pa.array(words), pa.array(sums[:, 0]), _vectors(np.rint(vectors).astype(np.int8))], names=["word", "n", "vector"])

    partial = docs.select("text").mapInArrow(collect, PACKED)
    return written_small(partial.groupBy("range").applyInArrow(merge, "word long, n long, vector binary"), "quality-words")


def frequent_words(words: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes and vectors of the most frequent words, ``most`` at most."""
    total, least = 0, None
    for n, times in sorted(map(tuple, words.groupBy("n").count().collect()), reverse=True):
        total += times
        if total > most:
            break
        least = n
    table = words.filter(F.col("n") >= least if least is not None else F.lit(False)).select("word", "vector").toArrow()
    order = np.argsort(names := table.column("word").to_numpy())
    return names[order], _matrix(table.column("vector"), np.int8, DIMENSIONS)[order]


def looked_up(names: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Places of the names in the table, and which are in it."""
    known = table[0]
    if not len(known):
        return np.zeros(len(names), np.int64), np.zeros(len(names), bool)
    at = np.minimum(np.searchsorted(known, names), len(known) - 1)
    return at, known[at] == names


def vectors_at(places: np.ndarray, found: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The table's vectors at the places, zero for those not found."""
    out = np.zeros((len(places), DIMENSIONS), np.int8)
    out[found] = table[1][places[found]]
    return out


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 127 at length 1."""
    return vectors * (np.float32(1) / np.float32(127))


def pool(ids: np.ndarray, vectors: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per text: the sum of its word vectors and the sum of the products of neighbouring ones."""
    out = np.zeros((len(starts), 2 * DIMENSIONS), np.float32)
    for i, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
        rows = vectors[ids[start:end]]
        out[i, :DIMENSIONS] = rows.sum(axis=0)
        out[i, DIMENSIONS:] = np.einsum("ij,ij->j", rows[:-1], rows[1:])
    return out


def near_sums(numbers: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Means whose sums are these whole numbers, for vectors of length 127."""
    return (numbers / (np.maximum(sizes, 1)[:, None] * np.repeat([127.0, 127.0**2], DIMENSIONS))).astype(np.float32)


def packed_means(means: np.ndarray, sizes: np.ndarray) -> tuple[bytes, bytes]:
    """Means of word vectors, exactly: the whole numbers they come from, and what rounding has changed in their last bits."""
    numbers = np.rint(means * (np.maximum(sizes, 1)[:, None] * np.repeat([127.0, 127.0**2], DIMENSIONS))).astype(np.int64)
    bits = means.view(np.int32).astype(np.int64) - near_sums(numbers, sizes).view(np.int32)
    return packed(numbers), packed(bits)


def unpacked_means(numbers: bytes, bits: bytes, sizes: np.ndarray) -> np.ndarray:
    return (near_sums(unpacked(numbers), sizes).view(np.int32) + unpacked(bits)).astype(np.int32).view(np.float32)


def document_vectors(docs: DataFrame, words: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """``doc_id`` and ``pooled`` of every row of ``docs``, from the vectors of all its words."""
    docs = docs.select("doc_id", "text")
    bits = range_bits(docs)
    handle = docs.sparkSession.sparkContext.broadcast(frequent_words(words, frequent))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    asked_type = pa.list_(pa.struct({"range": pa.int64(), "words": pa.binary()}))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for a, b in text_blocks(texts, 3_000_000):
                names, ids, starts = numbered(texts[a:b])
                places, found = looked_up(names, handle.value)
                found[0] = False
                sizes = np.diff([*starts, len(ids)]) - 2
                sums = pool(ids, unit(vectors_at(places, found, handle.value)), starts) / np.maximum(sizes, 1)[:, None]
                found[0] = True
                rest = np.sort(names[~found])
                # A frequent word is told by its place from 1, a rare one by its place in the block's list from -1 down.
                codes = np.where(found, places + 1, -1 - np.searchsorted(rest, names))
                codes[0] = 0
                rare = ~found[ids]
                near = rare.copy()
                near[1:] |= rare[:-1]
                near[:-1] |= rare[1:]
                # Rare words with a neighbour on each side; 0 parts the pieces.
                kept = near | np.concatenate([[False], near[:-1]])
                pieces = np.where(near, codes[ids], 0)[kept]
                texts_at = np.column_stack([sizes, np.concatenate([[0], np.cumsum(kept)])[starts]])
                numbers, last_bits = packed_means(sums.astype(np.float32), sizes)
                columns = {
                    "block": pa.array([block]),
                    "doc_ids": pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), batch.column("doc_id").slice(a, b - a)),
                    "texts": pa.array([packed(texts_at)]),
                    "sums": pa.array([numbers]),
                    "last_bits": pa.array([last_bits]),
                    "pieces": pa.array([packed(pieces[:, None])]),
                    "asked": pa.array([[{"range": part, "words": rest[at].tobytes()} for part, at in ranges(rest, bits)]], asked_type),
                }
                yield pa.RecordBatch.from_pydict(columns)
                block += 1

    def rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("word").to_numpy()
            rare = np.flatnonzero(~looked_up(names, handle.value)[1])
            rare = rare[np.argsort(names[rare])]
            yield packed_ranges(names[rare], _matrix(batch.column("vector"), np.int8, DIMENSIONS)[rare], bits)

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        parts = [[np.zeros(0, np.int64), np.zeros((0, DIMENSIONS), np.int8)], *unpacked_ranges(known)]
        names, vectors = map(np.concatenate, zip(*parts, strict=True))
        order = np.argsort(names)
        table = names[order], vectors[order].astype(np.int8)
        found = (vectors_at(*looked_up(np.frombuffer(w, np.int64), table), table) for w in asked.column("words").to_pylist())
        return pa.table([asked.column("block"), asked.column("range"), pa.array([packed(v) for v in found], pa.binary())], names=["block", "range", "vectors"])

    def add(blocks: pa.Table, given: pa.Table) -> pa.Table:
        found = [unpacked(v) for v in given.sort_by("range").column("vectors").to_pylist()]
        texts, pieces = (unpacked(blocks.column(c)[0].as_py()) for c in ("texts", "pieces"))
        sums = unpacked_means(blocks.column("sums")[0].as_py(), blocks.column("last_bits")[0].as_py(), texts[:, 0])
        codes, ids = np.unique(pieces[:, 0], return_inverse=True)
        known = vectors_at(codes - 1, codes > 0, handle.value)
        every = known.copy()
        if found:
            every[codes < 0] = np.concatenate(found)[-1 - codes[codes < 0]]
        # What the frequent words add on their own is in the sums already.
        more = pool(ids, unit(every), texts[:, 1]) - pool(ids, unit(known), texts[:, 1])
        sums += more / np.maximum(texts[:, :1], 1)
        return pa.table([blocks.column("doc_ids").chunk(0).flatten(), _vectors(sums)], names=["doc_id", "pooled"])

    blocks = written_small(docs.mapInArrow(read, f"block long, doc_ids array<{id_type}>, texts binary, sums binary, last_bits binary, pieces binary, asked array<struct<range:long,words:binary>>"), "quality-blocks")
    asked = blocks.select("block", F.inline("asked")).groupBy("range")
    rare = words.select("word", "vector").mapInArrow(rare_words, PACKED).groupBy("range")
    given = asked.cogroup(rare).applyInArrow(answer, "block long, range long, vectors binary")
    whole = blocks.drop("asked").groupBy("block").cogroup(given.groupBy("block")).applyInArrow(add, f"doc_id {id_type}, pooled binary")
    return written_small(whole, "quality-documents")


def _forward(layers: tuple, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = layers
    hidden = np.maximum(x @ w1 + b1, 0)
    return hidden, hidden @ w2 + b2


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def train(x: np.ndarray, labels: list[int], hidden: int = 24, epochs: int = 60) -> QualityModel | None:
    """Fit the network on pooled documents; every fourth serves calibration only."""
    if len(set(labels)) < 2:
        return None
    y = np.array(labels, np.float32)
    center, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = (x - center) / scale
    random = np.random.default_rng(13)
    calibration = np.arange(len(y)) % 4 == 3 if len(y) >= 40 else np.ones(len(y), bool)
    training = np.flatnonzero(~calibration if len(y) >= 40 else calibration)
    layers = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)).astype(np.float32), np.zeros(hidden, np.float32), random.normal(0, hidden**-0.5, hidden).astype(np.float32), np.float32(0)]
    speed = [np.zeros_like(p) for p in layers]
    for _ in range(epochs):
        for batch in np.array_split(random.permutation(training), max(1, len(training) // 32)):
            h, logit = _forward(tuple(layers), x[batch])
            error = (_sigmoid(logit) - y[batch]) / len(batch)
            back = np.outer(error, layers[2]) * (h > 0)
            for i, g in enumerate((x[batch].T @ back, back.sum(axis=0), h.T @ error, error.sum())):
                speed[i] = 0.9 * speed[i] - 0.05 * (g + 1e-4 * layers[i])
                layers[i] = layers[i] + speed[i]
    logits = _forward(tuple(layers), x[calibration])[1]
    truth = y[calibration]
    loss = lambda t: -np.log(np.where(truth > 0, _sigmoid(logits / t), _sigmoid(-logits / t)) + 1e-12).mean()
    return QualityModel(center, scale, tuple(layers), float(min(np.geomspace(0.2, 10, 40), key=loss)))


def fit(pooled: DataFrame, labels: DataFrame, per_label: int = 1000) -> QualityModel | None:
    """Train on about ``per_label`` labelled documents of each class that are not held out."""
    known = labels.select("doc_id", "quality").filter(F.col("quality").isin(0, 1) & ~held_out())
    sample = bounded_sample(known, "quality", per_label)
    chosen = sample.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    rows = pooled.join(F.broadcast(chosen), "doc_id").select(F.xxhash64("doc_id").alias("k"), "pooled", "quality").collect()
    if not rows:
        refuse_empty(sample, known)
    rows.sort(key=lambda r: (r.k, bytes(r.pooled)))
    return train(np.array([np.frombuffer(r.pooled, np.float32) for r in rows]), [r.quality for r in rows])


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``, which has ``pooled`` vectors if there is a model."""
    if model is None:
        return docs.select("doc_id", F.lit(0.5).alias("score"))
    handle = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = handle.value
        for batch in batches:
            x = (_matrix(batch.column("pooled"), np.float32, 2 * DIMENSIONS) - fitted.center) / fitted.scale
            found = _sigmoid(_forward(fitted.layers, x)[1] / fitted.temperature).astype(np.float64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], names=["doc_id", "score"])

    return docs.select("doc_id", "pooled").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """The quality score of every stored document, and whether it reaches the threshold."""
    docs, labels = documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet")
    pooled = document_vectors(docs, word_vectors(docs))
    scored = score_quality(pooled, fit(pooled, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
