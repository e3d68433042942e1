"""Exact near-duplicate groups: a Jaccard join on neighbouring word n-grams.

Two texts link when ``100 * shared >= percent * united``, counted over their sets of distinct
n-grams; groups are the connected components of the links.

1. Texts with equal sets are one node, however many copies there are.
2. All n-grams have one global order, those in many texts last (told by a count over
   all texts in a fixed number of buckets), otherwise by hash. If two texts link, so few n-grams are in
   only one of them that two of their common ones follow each other in both sets, and early in them. Only texts
   that share such a pair are joined. Single n-grams are common phrases and meet by chance, the more often
   the more texts there are; pairs of them hardly do. Pairs that are in the same texts count once.
3. Nodes that share a pair are compared with a few hubs, first of all with the node that shares most pairs with others. Where a
   pair still joins nodes of different groups, these are compared with new hubs,
   again and again while that adds a link for every twenty nodes. Only what then is still apart is compared in all
   pairs, so a large group of near copies costs a few comparisons a text. Sizes, and parity
   bitmaps, which give a lower bound of the difference, exclude most comparisons unseen.

No link is lost. Texts are equal or share an n-gram if their 64-bit hashes are equal.

Edge cases: texts without words link with nothing and are groups of their own. Rows with a null
id get a null group and link with nothing. Repeated ids link by each of their texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.shingles import hashed_runs, shingle_sets
from ledgerlens.llm.storage import documents, small_batches, small_side, written

BUCKETS = 1 << 22
#: A bucket is frequent once a task counts this many n-grams in it, and the expected number four times.
FREQUENT = 12
#: Hubs that each key gets at a time.
HUBS = 4
#: Columns of a set's parity bitmap, and of the same bitmap folded to a quarter.
_BITS = [f"b{i}" for i in range(16)]
_FOLDED = [f"f{i}" for i in range(4)]


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch.column("text").cast(pa.binary()).to_pylist()


def _node(values: np.ndarray) -> int:
    """A 64-bit name of a set."""
    with np.errstate(over="ignore"):
        mixed = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        total = (mixed ^ (mixed >> np.uint64(32))).sum(dtype=np.uint64) + np.uint64(len(values))
    return int(total.astype(np.int64))


def _parity(values: np.ndarray) -> np.ndarray:
    """1024 bits, each telling whether an odd number of members falls on it."""
    odd = np.bincount(((values >> np.uint64(8)) & np.uint64(1023)).astype(np.int64), minlength=1024).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64)


def describe_sets(docs: DataFrame, width: int) -> DataFrame:
    """A row for each document: its set's name ``node``, size and bitmap; and rows of frequent buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.uint32)
        names = ["doc_id", "node", "n", *_BITS, "bucket", "hits"]
        id_type = None
        for batch in small_batches(batches):
            rows = []
            for values in shingle_sets(_texts(batch), width):
                np.add.at(counts, (values & np.uint64(BUCKETS - 1)).astype(np.int64), 1)
                rows.append((_node(values), len(values), *_parity(values)))
            columns = np.array(rows, np.int64).reshape(-1, 2 + len(_BITS)).T
            nulls = pa.nulls(len(rows), pa.int64())
            id_type = batch.column("doc_id").type
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns), nulls, nulls], names=names)
        at = np.flatnonzero(counts >= max(FREQUENT, 4 * counts.mean()))
        if len(at):
            nulls = pa.nulls(len(at), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.nulls(len(at), id_type), *[nulls] * (2 + len(_BITS)), pa.array(at), pa.array(counts[at].astype(np.int64))], names=names)

    docs = docs.select("doc_id", "text")
    columns = ", ".join(f"{c} long" for c in ("node", "n", *_BITS, "bucket", "hits"))
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {columns}")


def first_keys(docs: DataFrame, width: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """``key`` and ``node``: hashes of neighbouring n-grams at the start of every set in the global order.

    Let a set of ``n`` have ``x`` n-grams that a linked one lacks, which has ``y`` others. If no two common n-grams are neighbours
    in both, at most ``x + y + 1`` common ones stand among the first ``2 * x + y + 1``, and ``2 * x + y`` is
    at most ``2 * n * (100 - percent) / 100``. One n-gram more gives a common pair. Small sets
    have that many only above 75 percent; below, single n-grams are the keys.
    """
    handle = docs.sparkSession.sparkContext.broadcast(frequent)
    run_width = 2 if percent > 75 else 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level = handle.value
        seen = set()
        for batch in small_batches(batches):
            found, nodes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for values in shingle_sets(_texts(batch), width):
                node = _node(values)
                if not len(values) or node in seen:
                    continue
                seen.add(node)
                kept = run_width * len(values) * (100 - percent) // 100 + run_width
                rank = level[(values & np.uint64(BUCKETS - 1)).astype(np.int64)]
                first = values[np.argsort(rank, kind="stable")[:kept]] if rank.any() else values[:kept]
                found.append(hashed_runs(first, run_width))
                nodes.append(np.full(len(found[-1]), node))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(nodes))], names=["key", "node"])

    return docs.select("text").mapInArrow(run, "key long, node long")


def shared_keys(keys: DataFrame) -> DataFrame:
    """The distinct rows of ``keys`` whose key several nodes have; of keys with the same nodes only one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come in order; the last one of a batch waits for the next batch.
        last, follows = np.zeros((2, 0), np.int64), np.zeros(1, bool)
        for batch in batches:
            rows = np.concatenate([last, [c.to_numpy() for c in batch.columns]], axis=1)
            rows = rows[:, np.concatenate([[True], (rows[:, 1:] != rows[:, :-1]).any(axis=0)])[: rows.shape[1]]]
            if rows.shape[1]:
                same = np.concatenate([follows, rows[0, 1:] == rows[0, :-1]])
                last, follows = rows[:, -1:], same[-1:]
                yield pa.RecordBatch.from_arrays([*map(pa.array, rows[:, :-1][:, same[:-1] | same[1:]])], names=["key", "node"])
        if follows[0]:
            yield pa.RecordBatch.from_arrays([*map(pa.array, last)], names=["key", "node"])

    several = written(keys.repartition("key").sortWithinPartitions("key", "node").mapInArrow(run, "key long, node long"), "ngram-keys")
    members = several.groupBy("key").agg(F.bit_xor(F.xxhash64("node")).alias("members"), F.count("*").alias("k"))
    return several.join(members.groupBy("members", "k").agg(F.min("key").alias("key")).select("key"), "key")


def whole_sets(docs: DataFrame, width: int) -> DataFrame:
    """``node`` and ``members``, all n-grams, of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 500):
            sets = list(shingle_sets(_texts(batch), width))
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array([_node(v) for v in sets], pa.int64()), lists], names=["node", "members"])

    return docs.select("text").mapInArrow(run, "node long, members array<long>")


def possible(a: str, b: str, percent: int, bits: list[str]) -> str:
    """SQL: whether sets ``a`` and ``b`` may link, by their sizes and the least difference their bitmaps allow."""
    least = " + ".join(f"bit_count({a}.{c} ^ {b}.{c})" for c in bits)
    sizes = f"100 * least({a}.n, {b}.n) >= {percent} * greatest({a}.n, {b}.n)"
    return f"{sizes} AND {100 + percent} * ({least}) <= {100 - percent} * ({a}.n + {b}.n)"


def plausible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` that sizes and whole bitmaps do not exclude, with the sets' sizes."""
    described = pairs.join(sets.alias("x"), F.col("a") == F.col("x.node")).join(sets.alias("y"), F.col("b") == F.col("y.node"))
    return described.filter(possible("x", "y", percent, _BITS)).select("a", "b", F.col("x.n").alias("n_a"), F.col("y.n").alias("n_b"))


def linked(pairs: DataFrame, docs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of nodes whose sets link."""
    pairs = written(plausible(pairs, sets, percent), "ngram-pairs")
    if pairs.isEmpty():
        return pairs.select("a", "b")
    needed = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    ids = written(needed.join(sets.select("node", "doc_id"), "node").select("doc_id").distinct(), "ngram-compared")
    whole = written(whole_sets(docs.join(small_side(ids), "doc_id", "left_semi"), width), "ngram-members")
    both = pairs.join(whole.select(F.col("node").alias("a"), F.col("members").alias("left")), "a").join(whole.select(F.col("node").alias("b"), F.col("members").alias("right")), "b")
    common = F.size(F.array_intersect("left", "right"))
    return both.select("a", "b", "n_a", "n_b", common.alias("common")).filter(f"100 * common >= {percent} * (n_a + n_b - common)").select("a", "b")


def still_apart(shared: DataFrame, groups: DataFrame, folded: DataFrame) -> DataFrame:
    """The rows of ``shared`` whose key is in nodes of different groups, with the group as ``component`` and the folded bitmap."""
    grouped = shared.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high").select("key")
    return written(grouped.join(apart, "key").join(folded, "node"), "ngram-apart")


def joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups of ``node`` and ``component`` after further links between their nodes."""
    return connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))


def worth_hubs(left: DataFrame) -> bool:
    """Whether all pairs of nodes that share a key are more than those with new hubs."""
    sizes = left.groupBy("key").agg(F.count("*").cast("double").alias("k"))
    return bool(sizes.agg(F.sum(F.expr(f"k * (k - 1) / 2 - {HUBS} * k")) > 0).first()[0])


def to_new_hubs(left: DataFrame, step: int, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of each node and the hubs of its keys that are in other groups.

    The very first hub is the node that shares most keys, which is the likeliest to link with the others. Other hubs come
    first in random orders of all nodes, so keys of the same texts mostly have the same ones.
    """
    orders = [F.xxhash64("node", F.lit(step * HUBS + i)).alias("place") for i in range(HUBS)]
    if step == 0:
        orders[0] = (-F.col("n_shared")).alias("place")
    hubs = left.groupBy("key").agg(F.array(*(F.min(F.struct(o, "node", "component", "n", *_FOLDED)) for o in orders)).alias("hubs"))
    met = left.alias("x").join(hubs, "key").select("x.*", F.explode("hubs").alias("y"))
    x = F.struct("node", "component", "n", *_FOLDED).alias("x")
    pairs = met.select(x, "y").filter(f"x.component != y.component AND {possible('x', 'y', percent, _FOLDED)}")
    return pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def across_groups(left: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs ``a``, ``b`` of nodes of different groups that share a key and may link by their whole bitmaps.

    Copies that are too far apart to link still share keys. Folded bitmaps can't tell most of them from those that link, and
    their pairs grow with the square of such copies, so the join compares the whole ones.
    """
    described = left.select("key", "node", "component").join(sets.select("node", "n", *_BITS), "node")
    other = F.expr(f"x.key = y.key AND x.node < y.node AND x.component != y.component AND {possible('x', 'y', percent, _BITS)}")
    return described.alias("x").join(described.alias("y"), other).select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs`` (columns ``doc_id``, ``text``)."""
    docs = docs.select("doc_id", "text")
    described = written(describe_sets(docs, width), "ngram-sets")
    hits = described.filter("hits IS NOT NULL").groupBy("bucket").agg(F.sum("hits").alias("hits")).toPandas()
    frequent = np.zeros(BUCKETS, np.uint8)
    frequent[hits["bucket"].astype(int)] = np.log2(hits["hits"].astype(float)).astype(np.uint8) + 1
    rows = described.filter("hits IS NULL").drop("bucket", "hits")
    usable = rows.filter("n > 0 AND doc_id IS NOT NULL")
    sets = written(usable.groupBy("node").agg(F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ("n", *_BITS))), "ngram-nodes")

    shared = written(shared_keys(first_keys(docs.filter("doc_id IS NOT NULL"), width, percent, frequent)), "ngram-shared")
    folds = [F.expr(" ^ ".join(_BITS[i::4])).alias(c) for i, c in enumerate(_FOLDED)]
    folded = written(sets.select("node", "n", *folds).join(shared.groupBy("node").agg(F.count("*").alias("n_shared")), "node"), "ngram-folded")

    groups = folded.select("node", F.col("node").alias("component"))
    left = still_apart(shared, groups, folded)
    step, more = 0, True
    while more and worth_hubs(left):
        found = written(linked(to_new_hubs(left, step, percent), docs, sets, width, percent), "ngram-links")
        more = 20 * found.count() > left.select("node").distinct().count()
        groups = joined(groups, found)
        left = still_apart(shared, groups, folded)
        step += 1
    groups = joined(groups, linked(across_groups(left, sets, percent), docs, sets, width, percent))

    members = sets.select("node", "doc_id").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = members.join(smallest, "component").select("node", "component_id")
    found = rows.join(named, "node", "left")
    own = F.when(F.col("n") == 0, F.col("doc_id")).when(F.col("doc_id").isNotNull(), F.col("component_id"))
    return found.select("doc_id", F.col("n").alias("n_shingles"), own.alias("component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of stored documents whose sets of four-word runs overlap by 85 percent or more."""
    return near_duplicate_groups(documents(spark, tables_dir), width=4, percent=85)
