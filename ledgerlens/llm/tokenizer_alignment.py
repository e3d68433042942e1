"""How two tokenizers cut the same texts, and which of their tokens go together.

A text is encoded by a byte-level BPE tokenizer (A) and by a tokenizer of pieces (B), both with a space before it. Where a token of A and one of B
end at the same byte, the two are linked, and these places cut both sequences into groups.

Links are counted over the corpus by inverted bitmaps. Documents are numbered within blocks. For every pair
of ids, a block has a compressed bitmap of the documents that link them, in planes: plane ``p`` holds the documents
whose number of links has bit ``p`` set. Tasks merge the bitmaps of their texts by OR; population counts give documents, and,
weighted by plane, links. Once summed, a pair's count goes to its bitmaps, and the documents found there get their scores.

A bitmap holds its non-zero bytes only: each is one number of 32 bits with the byte's place, its plane and its bits.
No task holds more than one block's bitmaps.

Edge cases: a text that is null or empty, or that either tokenizer doesn't give back byte for byte, has no tokens and
zero counts. The names of special tokens are plain text. Every row is a document of its own, whatever its id. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.byte_tokenizer import load as byte_tokenizer_of
from ledgerlens.llm.pretokens import default_tokenizer
from ledgerlens.llm.storage import documents, text_blocks, written

#: A block ends with the text that takes it over this many bytes of bitmaps or documents.
BLOCK_BYTES, BLOCK_DOCUMENTS = 3_000_000, 400_000

SEPARATORS = ",|;"


@cache
def load(byte_tokenizer: str, piece_tokenizer: str) -> tuple:
    """Both tokenizers, the bytes of their ids, and their ids as text before each separator."""
    a, b = byte_tokenizer_of(byte_tokenizer, plain=True), sentencepiece.SentencePieceProcessor(model_file=piece_tokenizer)
    pieces = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(map(b.id_to_piece, range(b.vocab_size())))]
    names = [f"{i}{end}" for i in range(max(len(a.bytes), len(pieces))) for end in SEPARATORS]
    return a, b, a.bytes, pieces, np.array([*map(len, a.bytes)]), np.array([*map(len, pieces)]), names


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in two ascending sequences of byte offsets, with the same end, that hold a common offset."""
    seen = np.zeros(a[-1] + 1, np.uint8)
    seen[a] = 1
    seen[b] += 1
    return np.flatnonzero(seen[a] == 2), np.flatnonzero(seen[b] == 2)


def groups_text(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, names: list[str]) -> str:
    """Ids of all groups, as in ``a1,a2|b1;a3|b2,b3``; ``last_a`` and ``last_b`` are the places of each group's last tokens."""
    ends_a, ends_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    ends_a[last_a], ends_b[last_b] = 1, 1
    group_a, group_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + np.concatenate([[0], last_b + 1])[group_a]] = a * 3 + ends_a
    order[np.arange(len(b)) + last_a[group_b] + 1] = b * 3 + 2 * ends_b
    return "".join(map(names.__getitem__, order.tolist()))[:-1]


def bitmap_bytes(pairs: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the bitmaps of linked pairs, a link each: keys of pair, place and plane, and bits."""
    links, times = np.unique(pairs << 19 | docs, return_counts=True)
    keys, bits = [], []
    for plane in range(int(times.max(initial=0)).bit_length()):
        held = links[times >> plane & 1 == 1]
        keys.append(held >> 3 << 6 | plane)
        bits.append((1 << (held & 7)).astype(np.uint8))
    return merge_bitmaps(keys, bits)


def merge_bitmaps(keys: list[np.ndarray], bits: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Join bitmaps by OR."""
    key, bit = np.concatenate([np.empty(0, np.int64), *keys]), np.concatenate([np.empty(0, np.uint8), *bits])
    order = np.argsort(key, kind="stable")
    key, bit = key[order], bit[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    return key[first], np.bitwise_or.reduceat(bit, first) if len(first) else bit


def bitmap_rows(block: int, key: np.ndarray, bit: np.ndarray) -> pa.RecordBatch:
    """A row for each pair: how many documents and links it has in a block, and its bitmap."""
    pair, place, plane = key >> 22, key >> 6 & 0xFFFF, key & 63
    first = np.flatnonzero(np.diff(pair, prepend=-1))
    links = np.add.reduceat(np.bitwise_count(bit).astype(np.int64) << plane, first)
    any_plane = np.flatnonzero(np.diff(key >> 6, prepend=-1))
    held = np.bitwise_count(np.bitwise_or.reduceat(bit, any_plane)).astype(np.int64)
    docs = np.add.reduceat(held, np.searchsorted(any_plane, first))
    data = (place << 16 | plane << 8 | bit).astype("<u4")
    offsets = np.append(first, len(key)).astype(np.int32) * 4
    bitmaps = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(first), block)), pa.array(pair[first]), pa.array(docs), pa.array(links), bitmaps], names=["block", "pair", "n_docs", "n_links", "bitmap"])


def _align(byte_tokenizer: str, piece_tokenizer: str, hashed: bool, schema: pa.Schema):
    def filled(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column(f.name).cast(f.type) if f.name in batch.schema.names else pa.nulls(batch.num_rows, f.type) for f in schema], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_a, encode_b, bytes_a, bytes_b, size_a, size_b, names = load(byte_tokenizer, piece_tokenizer)
        block, doc, keys, bits = TaskContext.get().partitionId() << 32, 0, [], []
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for start, stop in text_blocks(texts):
                rows, pairs, owners = [], [], []
                part = texts[start:stop]
                for text, ids_b in zip(part, encode_b.encode(part, num_threads=1), strict=True):
                    whole = f" {text}"
                    a, b, raw = encode_a.encode(whole).astype(np.int64), np.array(ids_b, np.int64), whole.encode()
                    if text and b"".join(map(bytes_b.__getitem__, ids_b)) == raw == b"".join(map(bytes_a.__getitem__, a.tolist())):
                        last_a, last_b = common_ends(np.cumsum(size_a[a]), np.cumsum(size_b[b]))
                        groups = groups_text(a, b, last_a, last_b, names)
                        pairs.append(a[last_a] * len(bytes_b) + b[last_b])
                        owners.append((doc, len(last_a)))
                        rows.append((doc, len(a), len(b), len(last_a), hashlib.sha256(groups.encode()).hexdigest() if hashed else groups))
                    else:
                        rows.append((doc, 0, 0, 0, ""))
                    doc += 1
                if pairs:
                    owner = np.repeat(*np.array(owners).T)
                    for kept, new in zip((keys, bits), bitmap_bytes(np.concatenate(pairs), owner), strict=True):
                        kept.append(new)
                columns = [pa.array(c) for c in zip(*rows, strict=True)]
                found = pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, stop - start), pa.array([block] * len(rows)), *columns, columns[3]], names=["doc_id", "block", "doc", "n_a", "n_b", "n_groups", "groups", "n_links"])
                yield filled(found)
                if sum(map(len, keys)) > BLOCK_BYTES or doc > BLOCK_DOCUMENTS:
                    yield from flush(block, keys, bits)
                    block, doc, keys, bits = block + 1, 0, [], []
        yield from flush(block, keys, bits)

    def flush(block: int, keys: list[np.ndarray], bits: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if keys:
            rows = bitmap_rows(block, *merge_bitmaps(keys, bits))
            for i in range(0, rows.num_rows, 50_000):
                yield filled(rows.slice(i, 50_000))

    return run


def _scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give the documents of every bitmap their pair's counts; rows come block by block."""
    block, sums = None, np.zeros((2, 0), np.int64)

    def out() -> pa.RecordBatch:
        held = np.flatnonzero(sums[0])
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(held), block, np.int64)), pa.array(held), *(pa.array(s[held]) for s in sums)], names=["block", "doc", "count_sum", "n_best"])

    for batch in batches:
        blocks = batch.column("block").to_numpy()
        starts = np.flatnonzero(np.diff(blocks, prepend=-1)).tolist()
        for start, stop in zip(starts, [*starts[1:], len(blocks)], strict=True):
            if blocks[start] != block:
                if block is not None:
                    yield out()
                block, sums = blocks[start], np.zeros((2, 1 << 19), np.int64)
            part = batch.slice(start, stop - start)
            raw = part.column("bitmap").to_pylist()
            words = np.frombuffer(b"".join(raw), "<u4").astype(np.int64)
            lengths = np.fromiter(map(len, raw), np.int64, len(raw)) // 4
            counts, best = (np.repeat(part.column(c).to_numpy().astype(np.int64), lengths) << (words >> 8 & 63) for c in ("count", "best"))
            for bit in range(8):
                at = np.flatnonzero(words >> bit & 1)
                docs = (words[at] >> 16 << 3) + bit
                np.add.at(sums[0], docs, counts[at])
                np.add.at(sums[1], docs, best[at])
    if block is not None:
        yield out()


def align(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, hashed: bool = False) -> tuple[DataFrame, DataFrame]:
    """Aligned documents and linked pairs, for documents with ``doc_id`` and ``text``.

    Documents: ``doc_id``, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``, ``n_best`` (links whose pair is the most
    frequent of its B id), ``count_sum`` (over links, how many links the corpus has of their pair) and ``groups``, the ids as
    in ``a1,a2|b1;a3|b2,b3``, or with ``hashed`` their SHA-256.
    Pairs: ``a_id``, ``b_id``, ``n_docs`` and ``n_links`` over all documents.
    """
    n_pieces = sentencepiece.SentencePieceProcessor(model_file=piece_tokenizer).vocab_size()
    counts = ("n_a", "n_b", "n_groups", "n_links")
    schema = "doc_id long, block long, doc long, n_a long, n_b long, n_groups long, n_links long, groups string, pair long, n_docs long, bitmap binary"
    schema = schema.replace("doc_id long", f"doc_id {docs.schema['doc_id'].dataType.simpleString()}")
    docs = docs.select("doc_id", "text")
    arrow = pa.schema([(f.name, {"string": pa.string(), "binary": pa.binary(), "int": pa.int32()}.get(f.dataType.simpleString(), pa.int64())) for f in docs.sparkSession.createDataFrame([], schema).schema])
    found = written(docs.mapInArrow(_align(byte_tokenizer, piece_tokenizer, hashed, arrow), schema), "alignment")
    bitmaps = found.filter("pair IS NOT NULL").select("block", "pair", "n_docs", "n_links", "bitmap")
    b_id = (F.col("pair") % n_pieces).alias("b_id")
    pairs = written(bitmaps.groupBy("pair").agg(F.sum("n_docs").alias("n_docs"), F.sum("n_links").alias("count")).select("*", b_id), "alignment-pairs")
    highest = pairs.groupBy("b_id").agg(F.max("count").alias("highest"))  # no more rows than B has ids
    scored = pairs.join(F.broadcast(highest), "b_id").select("pair", "count", (F.col("count") == F.col("highest")).cast("int").alias("best"))
    postings = bitmaps.select("block", "pair", "bitmap").join(scored, "pair").select("block", "count", "best", "bitmap")
    scores = postings.repartition("block").sortWithinPartitions("block").mapInArrow(_scores, "block long, doc long, count_sum long, n_best long")
    result = found.filter("pair IS NULL").join(scores, ["block", "doc"], "left").fillna(0, ["count_sum", "n_best"])
    table = pairs.select(F.expr(f"pair div {n_pieces}").alias("a_id"), "b_id", "n_docs", F.col("count").alias("n_links"))
    return result.select("doc_id", *counts, "n_best", "count_sum", "groups"), table


def piece_tokenizer() -> str:
    """The vocabulary of pieces in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How both default tokenizers cut every stored document, with a hash of the groups."""
    return align(documents(spark, tables_dir), default_tokenizer(), piece_tokenizer(), hashed=True)[0].withColumnRenamed("groups", "groups_sha256")
