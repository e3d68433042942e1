"""Packing tokenized documents into fixed-length sequences by bulk-synchronous best fit.

Documents are encoded whole and end with a separator id. Those
longer than a sequence are cut, the shorter part first. Full parts fill a sequence each.
The others are packed by best fit, longest first, in rounds: the longest documents left
sweep over the gaps for the smallest one that holds them (their successor), those that want
the same gaps are told apart by rank, the gaps shrink, and the next round begins.

All documents of a length, and all gaps of a width, are alike, and there are no more lengths
than ``capacity``. So a round moves whole classes of documents by their counts; what
it decides is a short list of rank ranges, however many documents there are. Each document
gets its rank within its length by a distributed count and finds its sequence from that list.

Edge cases: null and empty texts are a lone separator. Repeated rows are packed apart.
Other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm import byte_tokenizer, pretokens
from ledgerlens.llm.storage import documents, small_batches, written


def encode_parts(docs: DataFrame, tokenizer: str, capacity: int, separator: int) -> DataFrame:
    """The parts of every document: ``doc_id, piece, start, length, ids_crc32``."""
    docs = docs.select("doc_id", "text")
    end = np.array([separator], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_tokenizer.load(tokenizer)
        for batch in small_batches(batches):
            owner, rows = [], []
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for i, text in enumerate(texts):
                ids = encoder.encode(text).astype("<u4").tobytes() + end
                total = len(ids) // 4
                first = total % capacity or capacity
                for k, start in enumerate([0, *range(first, total, capacity)]):
                    stop = first + k * capacity
                    owner.append(i)
                    rows.append((k, start, stop - start, zlib.crc32(memoryview(ids)[4 * start : 4 * stop])))
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(owner, pa.int64())), pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long")


def best_fit_rounds(counts: dict[int, int], capacity: int, first_sequence: int = 0) -> list[tuple[int, int, int, int, int]]:
    """Match document lengths with gaps in rounds.

    Returns ``(length, first_rank, next_rank, sequence, offset)``: documents of that
    length with ranks from ``first_rank`` up to ``next_rank`` go one each to the sequences
    from ``sequence`` on, all at the same offset.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # width -> runs of sequences: first, count
    found, following = [], first_sequence
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            width = next((g for g in range(length, capacity + 1) if gaps.get(g)), None)
            if width is None:
                opened = -(-left // (capacity // length))
                gaps[capacity].append((following, opened))
                following += opened
                continue
            start, size = gaps[width].pop()
            taken = min(size, left)
            found.append((length, rank, rank + taken, start, capacity - width))
            if taken < size:
                gaps[width].append((start + taken, size - taken))
            if width > length:
                gaps[width - length].append((start, taken))
            rank, left = rank + taken, left - taken
    return found


def pack(parts: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to written parts with a ``length`` of 1 up to ``capacity``."""
    spark = parts.sparkSession
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Ranks are counted within (length, share), so that a length that very many documents have is split over tasks.
    share = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shares))
    parts = parts.withColumn("share", share.cast("int"))
    sizes = parts.groupBy("length", "share").count()
    before = F.coalesce(F.sum("count").over(Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = written(sizes.select("length", "share", "count", before.alias("before")), "packing-ranks")
    counts = {r[0]: r[1] for r in starts.groupBy("length").agg(F.sum("count")).collect()}
    ranges = best_fit_rounds(counts, capacity)
    rules = spark.createDataFrame(ranges, "length long, first_rank long, next_rank long, sequence long, offset long")
    rank = F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "piece")) - 1
    ranked = parts.withColumn("local_rank", rank).join(starts.select("length", "share", "before"), ["length", "share"]).withColumn("rank", F.col("local_rank") + F.col("before"))
    placed = ranked.join(F.broadcast(rules), (ranked["length"] == rules["length"]) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("next_rank"))).drop(rules["length"])
    return placed.withColumn("sequence_id", F.col("sequence") + F.col("rank") - F.col("first_rank")).drop("share", "local_rank", "before", "rank", "first_rank", "next_rank", "sequence")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, separator: int = 2) -> DataFrame:
    """Where every part of every document goes: its sequence and its offset there."""
    parts = written(encode_parts(docs, tokenizer, capacity, separator), "packing-parts")
    return pack(parts, capacity).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored documents packed into sequences of 1024 tokens."""
    return pack_documents(documents(spark, tables_dir), pretokens.default_tokenizer())
