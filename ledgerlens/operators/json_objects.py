"""Parsing of whole JSON responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def variant_field(v: Column, path: str, dtype: str) -> Column:
    """A field of a parsed document as ``dtype``; null where it is missing or has another type."""
    return F.try_variant_get(v, path, dtype)


def with_document(rows: DataFrame, text: str) -> DataFrame:
    """Add ``doc``, the parsed JSON object in column ``text``, or null if the text is not one object and nothing else.

    Of a key that an object repeats, the last value counts.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parsed document comes out of a one-row generator: later filters on
    # fields derived from it stay above the generator, so every text is
    # parsed once, however many fields are read from it.
    #
    # The parser ignores what follows a complete value. Inside an array that ends
    # with a known string, any text after the object spoils the array.
    closed = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(',"end"]')))
    parts = F.array(F.struct(variant_field(closed, "$", "array<variant>").alias("parts")))
    whole = (F.size("parts") == 2) & (variant_field(F.try_element_at("parts", F.lit(2)), "$", "string") == "end")
    whole = whole & F.col(text).rlike(r"^\s*\{")
    return rows.select("*", F.inline(parts)).withColumn("doc", F.when(whole, F.try_element_at("parts", F.lit(1)))).drop("parts")
