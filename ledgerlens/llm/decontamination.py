"""Finding benchmark items inside documents, by size-partitioned MinHash containment.

Texts are compared by their distinct runs of five words (letters and digits, lower case); in scripts that are written
without spaces every character is a word. An item of two to four words has one run, all of it.
A document holds an item if it has at least 80 percent of the item's runs, whatever
else it says, so a short item in a very long document counts.

Items are partitioned by size. Each keeps as many of its smallest run hashes as the
largest item of its partition may miss, and one more: a document that holds the item has at
least one of them. Documents are looked up by these sketches, and the exact share is
counted for the pairs found. Only built-in functions run.

Edge cases: items of a single word tell nothing about a document and match nothing, nor do null texts and items. Rows with a null id
take no part. Repeated documents or items are reported once per pair of ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.storage import ROW, documents, small_side, with_row_key, written


#: Scripts written without spaces between words.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"


def words_of(text: str) -> Column:
    """The words of a column in order."""
    spaced = F.when(F.col(text).rlike(UNSPACED), F.regexp_replace(text, UNSPACED, " $1 ")).otherwise(F.col(text))
    return F.split(F.trim(F.regexp_replace(F.lower(spaced), r"[^\p{L}\p{N}]+", " ")), " ")


def word_runs(text: str, widths: list[int]) -> Column:
    """Hashes of all runs of each of ``widths`` words of a column."""

    def runs(w: Column, width: int) -> Column:
        starts = F.when(F.size(w) >= width, F.sequence(F.lit(1), F.size(w) - width + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, width)))

    # The outer array of one holds the words, so that they are cut once and not for every run.
    return F.transform(F.array(words_of(text)), lambda w: F.concat(*(runs(w, width) for width in widths)))[0]


def item_runs(width: int) -> Column:
    """Distinct run hashes of an item, from its ``words``; null for fewer than two words."""
    size = F.least(F.size("words"), F.lit(width))
    starts = F.sequence(F.lit(1), F.size("words") - size + 1)
    return F.when(size >= 2, F.array_sort(F.array_distinct(F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, size))))))


def contained_items(docs: DataFrame, items: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, item_id, n_runs, n_shared``: the items that documents hold."""
    docs = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    items = items.select("item_id", words_of("text").alias("words")).select("item_id", F.least(F.size("words"), F.lit(width)).alias("width"), item_runs(width).alias("item_runs"))
    items = items.filter("item_id IS NOT NULL AND item_runs IS NOT NULL")
    items = written(items.distinct().withColumn("n_runs", F.size("item_runs")), "benchmark-items")
    widths = sorted(r[0] for r in items.select("width").distinct().collect()) or [width]  # up to ``width`` numbers
    # The largest size of a partition is twice the smallest; so many runs it may miss.
    largest = F.pow(F.lit(2), F.floor(F.log2("n_runs")) + 1) - 1
    kept = F.least(F.floor(largest * (100 - percent) / 100) + 1, F.col("n_runs")).cast("int")
    sketches = written(items.select("item_id", F.explode(F.slice("item_runs", F.lit(1), kept)).alias("run")), "benchmark-sketches")
    highest = sketches.agg(F.max("run")).first()[0]
    if highest is None:
        highest = -(1 << 63)

    runs = docs.select("doc_id", F.explode(word_runs("text", widths)).alias("run")).filter(F.col("run") <= highest)
    pairs = runs.join(small_side(sketches), "run").select("doc_id", "item_id").distinct()
    # A document is cut into runs once for all items that it may hold.
    wanted = written(pairs.groupBy("doc_id").agg(F.collect_list("item_id").alias("item_ids")), "benchmark-candidates")
    found = docs.join(small_side(wanted), "doc_id").select("doc_id", word_runs("text", widths).alias("doc_runs"), "item_ids")
    found = found.select("doc_id", "doc_runs", F.explode("item_ids").alias("item_id"))
    shared = found.join(small_side(items, 100_000), "item_id").withColumn("n_shared", F.size(F.array_intersect("item_runs", "doc_runs")))
    held = shared.filter(100 * F.col("n_shared") >= percent * F.col("n_runs"))
    return held.groupBy("doc_id", "item_id").agg(F.max("n_runs").alias("n_runs"), F.max("n_shared").alias("n_shared"))


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no item, each judged by its own text."""
    rows = with_row_key(docs)
    found = written(contained_items(rows.select(F.col(ROW).alias("doc_id"), "text"), items).select(F.col("doc_id").alias(ROW)).distinct(), "contaminated")
    return rows.join(small_side(found), ROW, "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored documents that hold a benchmark item, with the item and the share of it found."""
    found = contained_items(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.withColumn("containment", F.col("n_shared") / F.col("n_runs"))
