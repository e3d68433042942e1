"""Exact search against scores of all pairs, over small made-up vectors."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import topk_search


def expected(vectors, queries, k):
    out = []
    for query in sorted(queries):
        score = lambda v: sum(a * b for a, b in zip(v, vectors[query], strict=False))
        best = sorted((-score(v), i) for i, v in vectors.items() if i != query)[:k]
        out += [(query, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return out


def found(table, is_query, k):
    return [tuple(r) for r in topk_search.top_k(table, is_query, k).orderBy("query_id", "rank").collect()]


@pytest.mark.parametrize("group", [16_384, 7])
def test_best_matches_of_sparse_vectors(spark, monkeypatch, group):
    monkeypatch.setattr(topk_search, "GROUP", group)
    random.seed(6)
    vectors = {i: [random.choice([0, 0, random.randint(-50, 50)]) for _ in range(random.choice([0, 3, 12, 12]))] for i in range(-300, 900)}
    vectors |= {i: [5, 1] for i in range(900, 990)}  # copies tie
    rows = [(v, i, "x") for i, v in vectors.items()]
    random.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 2000, "x"), ([1, None], 2010, "x"), ([1], None, "x")], "weights array<int>, vec_id int, score string")
    assert found(table, F.col("vec_id") % 50 == 0, 6) == expected(vectors, [i for i in vectors if i % 50 == 0], 6)


def test_scores_beyond_the_whole_numbers_of_a_double(spark):
    vectors = {1: [2**40, 1], 2: [2**20 + 1, 1], 3: [2**20 + 1, 2], 4: [1, 2**60]}
    table = spark.createDataFrame([*vectors.items()], "vec_id long, weights array<long>")
    assert found(table, F.lit(True), 3) == expected(vectors, vectors, 3)


def test_few_and_repeated_rows(spark):
    table = spark.createDataFrame([(1, [1]), (1, [1]), (2, [3]), (2, [3])], "vec_id long, weights array<long>")
    assert found(table, F.col("vec_id") == 1, 5) == [(1, 1, 2, 3), (1, 2, 2, 3)]
    assert found(table.limit(0), F.lit(True), 5) == []
    assert found(table.filter("vec_id = 1"), F.lit(True), 5) == []


def test_stored_embeddings(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    vectors = {r["vec_id"]: [int(x * 1024 // 1) for x in r["embedding"]] for r in rows}
    got = sorted(map(tuple, topk_search.embedding_top_k(spark, sf001).collect()))
    assert got == expected(vectors, [i for i in vectors if i % 100 == 0], 10)
