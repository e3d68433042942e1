"""Token counts of documents, encoding every distinct pre-token once.

Documents are cut into pre-tokens (see ``pretokens``). Their frequencies over all
documents give the distinct ones, each of which is encoded once, and only the number of its
tokens is kept. Counts then meet the pre-token frequencies of each document and are summed;
no document's token ids ever exist.

Word frequencies fall steeply, so the join has two parts. The most frequent
pre-tokens, a fixed number, are broadcast with their counts and summed where a document is
read. The rest, few in any document, are joined by a shuffle.

Edge cases: null and empty texts have no bytes and no tokens. Repeated rows are counted
apart. Other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import pretokens
from ledgerlens.llm.storage import documents, written

#: Pre-tokens whose counts are broadcast, and those a task collects before it passes them on.
FREQUENT = 300_000
HELD = 1_000_000


def distinct_pretokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``piece``, its frequency over all documents and its number of tokens."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, special = pretokens.load(tokenizer)
        seen: Counter[str] = Counter()

        def rows() -> Iterator[pa.RecordBatch]:
            names = list(seen)
            for i in range(0, len(names), 50_000):
                part = names[i : i + 50_000]
                yield pa.RecordBatch.from_arrays([pa.array(part), pa.array([seen[p] for p in part], pa.int64())], names=["piece", "n"])
            seen.clear()

        for batch in batches:
            for text in batch.column("text"):
                seen.update(pretokens.keys(text.as_py() or "", special))
                if len(seen) > HELD:
                    yield from rows()
        yield from rows()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, _ = pretokens.load(tokenizer)
        for batch in batches:
            for i in range(0, batch.num_rows, 5000):
                part = batch.slice(i, 5000)
                encoded = encoder.encode_batch([pretokens.piece(k) for k in part.column("piece").to_pylist()], add_special_tokens=False)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array([len(e.ids) for e in encoded], pa.int64())], names=["piece", "n", "tokens"])

    counted = docs.select("text").mapInArrow(collect, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return counted.mapInArrow(encode, "piece string, n long, tokens long")


def least_frequency(pieces: DataFrame, most: int) -> float:
    """The frequency from which on there are at most ``most`` pieces, to a 64th part of a doubling."""
    steps = sorted(pieces.groupBy(F.ceil(64 * F.log2("n")).alias("step")).agg(F.count("*").alias("pieces"), F.max("n").alias("n")).collect(), reverse=True)
    least, total = float("inf"), 0
    for i, row in enumerate(steps):
        total += row["pieces"]
        if total > most:
            break
        least = steps[i + 1]["n"] + 1 if i + 1 < len(steps) else 0
    return least


def count_tokens(docs: DataFrame, tokenizer: str, frequent: int = FREQUENT) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row of ``docs`` (columns ``doc_id``, ``text``)."""
    docs = docs.select("doc_id", "text")
    pieces = written(distinct_pretokens(docs, tokenizer), "pretokens")
    common = pieces.filter(F.col("n") >= least_frequency(pieces, frequent)).select("piece", "tokens").toPandas()
    handle = docs.sparkSession.sparkContext.broadcast(dict(zip(common["piece"], common["tokens"].astype(int), strict=True)))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of the pre-tokens that are not frequent; a document's first row has what is known already."""
        _, special = pretokens.load(tokenizer)
        known = handle.value
        for batch in batches:
            owner, found, times, sizes, sums = [], [], [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                text = text or ""
                total, rest = 0, Counter()
                names = pretokens.keys(text, special)
                for name, tokens in zip(names, map(known.get, names), strict=True):
                    if tokens is None:
                        rest[name] += 1
                    else:
                        total += tokens
                rows = list(rest.items()) or [(names[0] if names else None, 0)]
                owner += [i] * len(rows)
                found += [r[0] for r in rows]
                times += [r[1] for r in rows]
                sizes += [len(text.encode("utf-8", "replace"))] + [0] * (len(rows) - 1)
                sums += [total] + [0] * (len(rows) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array(owner, pa.int64())), batch.column("doc_id").take(pa.array(owner, pa.int64())), pa.array(found, pa.string()), pa.array(times, pa.int64()), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())],
                names=["row", "doc_id", "piece", "n", "n_bytes", "known"],
            )

    # Row numbers follow the files' partitions, which a retried task reads alike.
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    rare = numbered.mapInArrow(count, f"row long, doc_id {id_type}, piece string, n long, n_bytes long, known long")
    joined = rare.join(pieces.select("piece", "tokens"), "piece", "left")
    found = F.sum(F.col("known") + F.col("n") * F.coalesce("tokens", F.lit(0)))
    return joined.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.sum("n_bytes").alias("n_bytes"), found.alias("n_tokens")).drop("row")


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every stored document, and whether it is longer than a sequence."""
    counted = count_tokens(documents(spark, tables_dir), pretokens.default_tokenizer())
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
