"""Writing intermediate tables to the shared folder, and joins that broadcast only what is small."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import fresh_folder

#: A joined side of at most this many narrow rows is broadcast; a larger one is shuffled.
BROADCAST_ROWS = 1_000_000
#: The setting under which Spark removes the shuffle files of a query once it has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: The column with a row's own number.
ROW = "__row"


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows, read back from Parquet below the session's shared checkpoint folder.

    This cuts lineage with files that outlive any executor.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def written_small(df: DataFrame, name: str) -> DataFrame:
    """Like ``written``, for large tables: with stronger compression, and the shuffles behind them are removed at once."""
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark an already written table for broadcast if it has at most ``rows`` rows."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def with_row_key(rows: DataFrame) -> DataFrame:
    """Add ``ROW``, a number of each row's own, which stays the same however often the rows are read.

    It is made of the number of a row's file and its place there. Rows that don't come straight from Parquet files are written first.
    """
    try:
        rows.select("_metadata.row_index")
    except AnalysisException:
        rows = written(rows, "keyed-rows")
    plain = F.regexp_replace("path", "^([^:/]+):/+", "$1:/")
    files = rows.sparkSession.createDataFrame([*enumerate(sorted(rows.inputFiles()))], "file long, path string").select("file", plain.alias("path"))
    placed = rows.select("*", F.struct(F.regexp_replace("_metadata.file_path", "^([^:/]+):/+", "$1:/").alias("path"), F.col("_metadata.row_index").alias("place")).alias(ROW))
    keyed = placed.join(F.broadcast(files), F.col(f"{ROW}.path") == F.col("path"))  # a row for each file
    return keyed.select(*(F.col(f"`{c}`") for c in rows.columns), F.shiftleft("file", 36).bitwiseOR(F.col(f"{ROW}.place")).alias("key")).withColumnRenamed("key", ROW)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def held_out() -> F.Column:
    """True for the quarter of documents kept away from training; false for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def sampled(share: float, *key: F.Column | str) -> F.Column:
    """True for about ``share`` of all keys, by their hash; fine enough for shares of any table."""
    return F.pmod(F.xxhash64(*key), F.lit(1 << 62)) < int((1 << 62) * min(1.0, share))


def refuse_empty(sample: DataFrame, table: DataFrame) -> None:
    """Raise an error if nothing was sampled from a table that has rows."""
    if sample.isEmpty() and not table.isEmpty():
        raise ValueError("the training sample is empty although the table has rows; are its ids distinct?")


def bounded_sample(rows: DataFrame, label: str, per_label: int, key: str = "doc_id") -> DataFrame:
    """About ``per_label`` rows of every label, chosen by a hash of ``key`` so that reruns agree.

    ``label`` must have few distinct values: one fraction for each is computed.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect() if r[0] is not None}
    chosen = F.lit(False)
    for value, n in sorted(counts.items()):
        chosen = chosen | ((F.col(label) == value) & sampled(per_label / n, F.col(key), F.lit("sample")))
    return rows.filter(chosen)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``.

    Spark passes 10,000 rows at a time. Long texts, and all that is computed from them, take several
    times their size in Python, for every task that an executor runs at once.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    pa.default_memory_pool().release_unused()  # a Python worker waits for further tasks


def text_blocks(texts: Sequence[str], limit: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of rows holding about ``limit`` characters, so that work arrays stay small.

    A text longer than the limit has a range of its own.
    """
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)
