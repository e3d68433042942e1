"""A training corpus from stored documents: language, near duplicates, benchmark items, secrets, packing.

Each stage takes all documents that the one before it kept and returns the documents to go on with; the last
returns where each document's tokens lie in the training sequences. Results are written to the
session's shared checkpoint folder between stages, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import decontamination, language_id, ngram_join, packing, pretokens, secret_scan
from ledgerlens.llm.storage import ROW, documents, small_side, with_row_key, written


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in which no language is recognized."""
    # The whole row travels as one column, whose fields can't clash with what the classifier adds.
    rows = docs.select(F.struct(*docs.columns).alias("document"), "text")
    return language_id.identify(rows, language_id.fit(docs)).filter("NOT rejected").select("document.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, the first row, of every group that shares 80 percent of its five-word runs."""
    rows = with_row_key(docs)
    groups = ngram_join.near_duplicate_groups(rows.select(F.col(ROW).alias("doc_id"), "text"), width=5, percent=80)
    others = written(groups.filter("doc_id != component_id").select(F.col("doc_id").alias(ROW)), "duplicates")
    return rows.join(small_side(others), ROW, "left_anti").select(docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontamination.without_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    masked = secret_scan.mask_secrets(docs, secret_scan.fit(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 1024."""
    return packing.pack_documents(docs, pretokens.default_tokenizer())


STAGES = [
    ("language ID", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; the result is the last one's."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
