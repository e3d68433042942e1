"""Exact top-k search by inner product over sparse vectors of whole numbers.

Every candidate is scored, term at a time. A task reads candidates in blocks and turns each block into posting lists: for
a term, the rows that hold it and their weights. A query's terms scatter their weighted postings into a dense array with a
score for each row of the block, and a partition selection keeps the ``k`` best. A task merges the lists of its blocks,
and Spark those of the tasks.

Candidates are never shuffled. Queries are sent to them in groups of bounded size, one pass over the candidates for each group.

Edge cases: vectors that are null or hold null components take no part; zero vectors do. Vectors may have different
lengths: what one lacks is zero. Ties go to the smaller id. Rows with the query's id are no candidates for it; of queries that share an
id, the smallest vector asks. A query with fewer than ``k`` candidates finds them all. Scores beyond 64 bits raise an error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import written

#: Queries sent to all tasks at once.
GROUP = 16_384
#: Candidates scored together: their weights and scores stay in a processor's cache.
BLOCK = 8192


def postings(weights: pa.ListArray) -> list[tuple[int, np.ndarray | slice, np.ndarray]]:
    """For each term that occurs: its number, the rows that hold it and their weights."""
    lengths = np.diff(weights.offsets.to_numpy())
    values = weights.flatten().to_numpy()
    rows = np.repeat(np.arange(len(lengths)), lengths)
    terms = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    held = np.flatnonzero(values)
    held = held[np.argsort(terms[held], kind="stable")]
    rows, terms, values = rows[held], terms[held], values[held]
    starts = np.flatnonzero(np.diff(terms, prepend=-1)).tolist()
    return [
        (int(terms[a]), slice(None) if b - a == len(lengths) else rows[a:b], values[a:b])
        for a, b in zip(starts, [*starts[1:], len(terms)], strict=True)
    ]


def _exact_type(queries: list[np.ndarray], lists: list) -> type:
    """Doubles where they hold every possible score exactly, else Python's whole numbers."""
    largest = max((float(np.abs(w.astype(float)).max()) for _, _, w in lists), default=0)
    total = max((float(np.abs(q.astype(float)).sum()) for q in queries), default=0)
    return np.float64 if largest * total < 2**53 else object


def best_of(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores above minus infinity; ``ids`` ascend, and so ties go to the first."""
    if len(scores) > k:
        limit = np.partition(scores, len(scores) - k)[len(scores) - k]
        above = np.flatnonzero(scores > limit)
        found = np.concatenate([above, np.flatnonzero(scores == limit)[: k - len(above)]])
    else:
        found = np.arange(len(scores))
    found = found[scores[found] > -np.inf]
    return found[np.lexsort((ids[found], -scores[found]))]


def score_block(ids: np.ndarray, weights: pa.ListArray, names: np.ndarray, queries: list[np.ndarray], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ids and scores of each query's best candidates in a block whose ``ids`` ascend."""
    lists = postings(weights)
    kind = _exact_type(queries, lists)
    lists = [(term, rows, w.astype(kind)) for term, rows, w in lists]
    own = zip(np.searchsorted(ids, names), np.searchsorted(ids, names, "right"), strict=True)
    part = np.empty(len(ids), kind)
    for query, (a, b) in zip(queries, own, strict=True):
        scores = np.zeros(len(ids), kind)
        terms = query.tolist()
        for term, rows, w in lists:
            if term < len(terms) and (factor := terms[term]):
                if isinstance(rows, slice):
                    scores += np.multiply(w, factor, out=part)
                else:
                    scores[rows] += w * factor
        scores[a:b] = -np.inf
        at = best_of(ids, scores, k)
        yield ids[at], scores[at]


def _search(group: object, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, vectors = group.value
        best = [(np.empty(0, np.int64), np.empty(0))] * len(names)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                block = batch.slice(start, BLOCK)
                block = block.take(pa.array(np.argsort(block.column("vec_id").to_numpy(), kind="stable")))
                ids = block.column("vec_id").to_numpy()
                for i, (found, scores) in enumerate(score_block(ids, block.column("weights"), names, vectors, k)):
                    found, scores = np.concatenate([best[i][0], found]), np.concatenate([best[i][1], scores])
                    at = np.lexsort((found, -scores))[:k]
                    best[i] = found[at], scores[at]
        for start in range(0, len(names), 1000):
            part = best[start : start + 1000]
            owner = np.repeat(names[start : start + 1000], [len(ids) for ids, _ in part])
            scores = [int(s) for _, found in part for s in found.tolist()]
            yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(np.concatenate([ids for ids, _ in part])), pa.array(scores, pa.int64())], names=["query_id", "vec_id", "score"])

    return run


def top_k(vectors: DataFrame, is_query: F.Column, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the largest inner product for each query, best first.

    ``vectors`` has ``vec_id`` (a whole number) and ``weights``, an array of whole numbers, a term each.
    """
    spark = vectors.sparkSession
    usable = vectors.withColumn("asks", is_query).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("weights").cast("array<long>").alias("weights"), "asks")
    usable = usable.filter("vec_id IS NOT NULL AND weights IS NOT NULL AND forall(weights, x -> x IS NOT NULL)")
    queries = written(usable.filter("asks").groupBy("vec_id").agg(F.min("weights").alias("weights")), "topk-queries")
    groups = -(-queries.count() // GROUP)
    found = spark.createDataFrame([], "query_id long, vec_id long, score long")
    for group in range(groups):
        asked = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group).toArrow().combine_chunks()
        sent = spark.sparkContext.broadcast((asked["vec_id"].to_numpy(), [np.array(w, np.int64) for w in asked["weights"].to_pylist()]))
        found = found.unionByName(written(usable.select("vec_id", "weights").mapInArrow(_search(sent, k), found.schema), "topk-found"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 best matches of every hundredth stored embedding, components as whole 1024ths."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").filter("forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    weights = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * 1024))
    return top_k(vectors.withColumn("weights", weights), F.col("vec_id") % 100 == 0)
