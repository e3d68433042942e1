"""Approximate nearest neighbours by inner product, with adaptive scans of the dimensions.

Vectors get one more component that makes all of them equally long, so that the largest inner
product is the smallest distance, and are rotated at random. Then any first columns tell about a
distance what a sample would. Every vector belongs to the list of its nearest
centre, and a query looks at the lists nearest to it. Within a list, distances grow by blocks of columns, and
after each block a hypothesis test drops the candidates that are, almost surely, farther away than the best
ones known. Every list starts from how far a query's best ones in the sample are, as its result can't be farther. What is
left is scored exactly, on the original vectors in double precision.

Centres are fitted on a bounded sample of vectors; every vector is indexed. Lists are cut into parts, and
their queries too, so that no task holds a long list or many queries whatever the data.

Edge cases: vectors that are null, zero, or hold null or non-finite components take no part.
Vectors are compared with others of as many components. A query finds all other vectors if there are fewer than asked for; ties go
to the smaller id. Rows that repeat an id are candidates for other ids only, and the best of them counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import written

SAMPLE = 20_000
PART, QUERY_PART = 4096, 8192
#: Queries compared with a part of a list at once.
TOGETHER = 512
BLOCK = 16
#: How many standard errors a partial distance must lie above the best ones known to be dropped.
DOUBT = 2.1


@dataclass
class Lists:
    longest: float  # squared length of the longest vector
    rotation: np.ndarray
    centres: np.ndarray
    names: np.ndarray  # ids of the sample, each once, its vectors, and these rotated
    originals: np.ndarray
    sample: np.ndarray


def _rotated(vectors: np.ndarray, lists: Lists, query: bool = False) -> np.ndarray:
    rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(lists.longest - np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64), 0))
    return (np.column_stack([vectors, rest]) @ lists.rotation).astype(np.float32)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(axis=1)[:, None] - 2 * a @ b.T + (b * b).sum(axis=1)


def fit_lists(names: np.ndarray, sample: np.ndarray, total: int, longest: float) -> Lists:
    """Centres by k-means; a sample of few vectors, or copies of few, gives few lists."""
    random = np.random.default_rng(5)
    size = sample.shape[1] + 1
    rotation = np.linalg.qr(random.normal(size=(size, size)))[0]
    lists = Lists(longest, rotation, np.zeros((1, size), np.float32), names, sample, np.zeros((0, size), np.float32))
    lists.sample = _rotated(sample, lists)
    points = np.unique(lists.sample, axis=0)
    wanted = int(min(len(points) // 30, max(1, total**0.5 / 2), 2048))
    if wanted > 1:
        centres = points[random.choice(len(points), wanted, replace=False)]
        for _ in range(8):
            nearest = _distances(points, centres).argmin(axis=1)
            sums = np.zeros_like(centres)
            np.add.at(sums, nearest, points)
            counts = np.bincount(nearest, minlength=wanted)
            centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
        lists.centres = centres
    return lists


def best_of_sample(names: np.ndarray, queries: np.ndarray, lists: Lists, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, places of its ``k`` best in the sample, all if there are fewer, and their distances."""
    for start in range(0, len(queries), TOGETHER):
        distance = _distances(queries[start : start + TOGETHER], lists.sample)
        distance[names[start : start + TOGETHER, None] == lists.names] = np.inf
        at = np.argpartition(distance, k - 1, axis=1)[:, :k] if distance.shape[1] > k else np.tile(np.arange(distance.shape[1]), (len(distance), 1))
        yield from zip(at, np.take_along_axis(distance, at, axis=1), strict=True)


def scan(queries: np.ndarray, points: np.ndarray, limits: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a point that may be among the query's ``k`` nearest, by query; ``own`` marks pairs that don't count."""
    size = points.shape[1]
    doubt = 1e-5 * float((points[:1] ** 2).sum() + (queries**2).sum(axis=1).max(initial=0)) + 1e-6  # of single precision
    left, distance = np.arange(len(points)), np.where(own, np.float32(np.inf), np.float32(0))
    for start in range(0, size, BLOCK):
        columns = slice(start, start + BLOCK)
        distance += _distances(queries[:, columns], points[left, columns])
        seen = min(start + BLOCK, size)
        allowed = limits * (seen / size * (1 + DOUBT / seen**0.5) ** 2 if seen < size else 1) + doubt
        distance[distance > allowed[:, None]] = np.inf
        near = np.isfinite(distance).any(axis=0)
        if near.mean() < 0.7:
            left, distance = left[near], distance[:, near]
    if distance.shape[1] > k:
        distance[distance > np.partition(distance, k - 1, axis=1)[:, k - 1 : k] + doubt] = np.inf
    query, at = np.nonzero(np.isfinite(distance))
    return query, left[at]


def _search(k: int, lists_of: object):
    def run(key: tuple, points: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(points) and len(queries):
            ids, names = points["vec_id"].to_numpy(), queries["query_id"].to_numpy()
            vectors = np.frombuffer(b"".join(points["vector"]), np.float32).reshape(len(points), -1)
            asked = np.frombuffer(b"".join(queries["vector"]), np.float32).reshape(len(queries), -1)
            rotated, turned = _rotated(vectors, lists_of.value), _rotated(asked, lists_of.value, query=True)
            limits = queries["far"].to_numpy(np.float32)
            for start in range(0, len(asked), TOGETHER):
                some = slice(start, start + TOGETHER)
                query, at = scan(turned[some], rotated, limits[some], names[some, None] == ids, k)
                query = query + start
                parts = [(vectors[at[i : i + 50_000]].astype(np.float64) * asked[query[i : i + 50_000]]).sum(axis=1) for i in range(0, len(at), 50_000)]
                score = np.concatenate([np.zeros(0), *parts])
                order = np.lexsort((ids[at], -score, query))
                query, at, score = query[order], at[order], score[order]
                best = np.arange(len(query)) - np.searchsorted(query, query) < k
                out.append(pd.DataFrame({"query_id": names[query[best]], "vec_id": ids[at[best]], "score": score[best]}))
        return pd.concat(out[1:] or out)

    return run


def nearest(vectors: DataFrame, is_query: F.Column, k: int = 20, probes: float = 0.75) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the largest inner product for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``probes`` is the share of lists a query looks at.
    Vectors without clusters need a large share: 0.75 finds over 0.9 of the true neighbours of such
    vectors with 64 components, and a quarter is enough for well separated groups.
    """
    spark = vectors.sparkSession
    usable = vectors.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding")).filter("vec_id IS NOT NULL AND embedding IS NOT NULL")
    usable = usable.filter(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0))
    length = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    found = spark.createDataFrame([], f"query_id {_type(usable)}, rank int, vec_id {_type(usable)}, score double")
    for size, n, longest in sorted(map(tuple, usable.groupBy(F.size("embedding")).agg(F.count("*"), F.max(length)).collect())):
        found = found.unionByName(_nearest_of_size(usable.filter(F.size("embedding") == size).withColumn("asks", is_query), size, n, longest, k, probes))
    return found


def _type(vectors: DataFrame) -> str:
    return vectors.schema["vec_id"].dataType.simpleString()


def _nearest_of_size(usable: DataFrame, size: int, n: int, longest: float, k: int, probes: float) -> DataFrame:
    """The search among vectors of ``size`` components."""
    spark = usable.sparkSession
    share = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, SAMPLE / n)) + 1
    sample = usable.filter(share).orderBy("vec_id").limit(2 * SAMPLE).select("vec_id", "embedding").toPandas().drop_duplicates("vec_id")
    lists = fit_lists(sample["vec_id"].to_numpy(), np.array([*sample["embedding"]], np.float32).reshape(-1, size), n, longest)
    handle = spark.sparkContext.broadcast(lists)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.array(batch.column("embedding").flatten(), np.float32).reshape(batch.num_rows, -1)
            own = _distances(_rotated(table, handle.value), handle.value.centres).argmin(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array([v.tobytes() for v in table], pa.binary()), pa.array(own.astype(np.int32)), batch.column("asks")], names=["vec_id", "vector", "list", "asks"])

    id_type = _type(usable)
    indexed = written(usable.mapInArrow(assign, f"vec_id {id_type}, vector binary, list int, asks boolean"), "vector-lists")
    held = np.zeros(len(lists.centres), np.int64)
    for row in indexed.groupBy("list").count().collect():
        held[row["list"]] = row["count"]
    parts = np.maximum(1, -(-held // PART))
    asked = indexed.filter("asks").count()
    query_parts = max(1, -(-int(asked * max(probes, 1 / len(held))) // QUERY_PART))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each query, list it looks at and part of that list."""
        for batch in batches:
            table = np.frombuffer(b"".join(batch.column("vector").to_pylist()), np.float32).reshape(batch.num_rows, -1)
            turned = _rotated(table, handle.value, query=True)
            # All vectors hold ``k`` that are no farther than the sample's.
            best = best_of_sample(batch.column("vec_id").to_numpy(), turned, handle.value, k)
            far = np.array([d.max() if len(d) == k else np.inf for _, d in best], np.float32)
            order = _distances(turned, handle.value.centres).argsort(axis=1, kind="stable")
            before = np.cumsum(held[order], axis=1) - held[order]
            used = (np.arange(order.shape[1]) < max(1, round(probes * len(held)))) | (before < 10 * k)
            owner, place = np.nonzero(used & (held[order] > 0))
            found = order[owner, place]
            times = parts[found]
            owner, found = np.repeat(owner, times), np.repeat(found, times)
            part = np.arange(len(found)) - np.repeat(np.cumsum(times) - times, times)
            for i in range(0, len(owner), 20_000):
                at = pa.array(owner[i : i + 20_000])
                yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(at), batch.column("vector").take(at), pa.array(found[i : i + 20_000].astype(np.int32)), pa.array(part[i : i + 20_000].astype(np.int32)), pa.array(far[owner[i : i + 20_000]])], names=["query_id", "vector", "list", "part", "far"])

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best of the sample, which may lie in lists that a query doesn't look at."""
        for batch in batches:
            table = np.frombuffer(b"".join(batch.column("vector").to_pylist()), np.float32).reshape(batch.num_rows, -1)
            best = best_of_sample(batch.column("vec_id").to_numpy(), _rotated(table, handle.value, query=True), handle.value, k)
            for query, (at, distance) in enumerate(best):
                at = at[np.isfinite(distance)]
                score = (handle.value.originals[at].astype(np.float64) * table[query].astype(np.float64)).sum(axis=1)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(np.full(len(at), query))), pa.array(handle.value.names[at]), pa.array(score)], names=["query_id", "vec_id", "score"])

    asking = indexed.filter("asks").select("vec_id", "vector")
    queries = asking.mapInArrow(probe, f"query_id {id_type}, vector binary, list int, part int, far float")
    queries = queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(query_parts)).cast("int"))
    part_of = F.element_at(F.lit([int(p) for p in parts]), F.col("list") + 1)
    points = indexed.select("vec_id", "vector", "list", F.pmod(F.xxhash64("vec_id", F.lit("part")), part_of).cast("int").alias("part"))
    points = points.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1))))
    keys = ["list", "part", "block"]
    found = points.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(_search(k, handle), f"query_id {id_type}, vec_id {id_type}, score double")
    found = found.unionByName(asking.mapInArrow(sampled, found.schema)).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth stored embedding."""
    return nearest(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
