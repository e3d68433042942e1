"""Landed JSON list pages of the bookkeeping service.

A list response holds its records in an array named after the endpoint
(``invoices``, ``bills``, ``creditnotes``, ...). Every page is read whole and parsed
once, on the executors, and comes out either with its records or with the reason why it has none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators.json_objects import variant_field, with_document
from ledgerlens.sources.landed_files import folder_value, read_whole_files

# Array key of each landed endpoint's pages, and the table its records fill.
ENDPOINT_TABLES = {
    "invoices": "invoices",
    "bills": "bills",
    "vendorpayments": "vendor_payments",
    "vendorcredits": "vendor_credits",
    "customerpayments": "customer_payments",
    "creditnotes": "credit_notes",
    "expenses": "expenses",
    "chartofaccounts": "chart_of_accounts",
}


def landed_pages(spark: SparkSession, paths: str | list[str], endpoint: str, one_page_per_file: bool = True) -> DataFrame:
    """A row per page: its ``file``, ``org_id``, ``records`` and, for a page without usable records, the ``reason``.

    The array is looked up under the endpoint's name, else that name plus 's'. ``org_id`` comes
    from folders named ``org_id=<id>``. Pages are whole files (as landed responses are), or one per
    line with ``one_page_per_file=False``.
    """
    if one_page_per_file:
        pages = read_whole_files(spark, paths)
    else:
        pages = spark.read.text(paths).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("body"))
    doc = F.col("doc")
    pages = with_document(pages.select("file", folder_value("org_id").try_cast("long").alias("org_id"), "body"), "body")
    code = F.coalesce(variant_field(doc, "$.code", "string"), F.lit("0"))
    records = F.coalesce(*(variant_field(doc, f"$.{name}", "array<variant>") for name in (endpoint, endpoint + "s")))
    reason = (
        F.when(F.trim("body") == "", "file is empty")
        .when(doc.isNull(), "page is not valid JSON")
        .when(F.coalesce(code.try_cast("decimal(38,10)") != 0, F.lit(True)), "response code is not 0")
        .when(records.isNull(), f"no {endpoint} array")
    )
    return pages.select("file", "org_id", records.alias("records"), reason.alias("reason"))


def page_records(pages: DataFrame, endpoint: str) -> DataFrame:
    """Records of all usable ``pages``, typed as the endpoint's table; one without ``org_id`` gets that of its folder."""
    fields = schemas.TABLES[ENDPOINT_TABLES[endpoint]].fields
    rows = pages.filter("reason IS NULL").select(F.col("org_id").alias("folder_org"), F.explode("records").alias("r"))
    rows = rows.select("folder_org", *(variant_field(F.col("r"), f"$.{f.name}", f.dataType.simpleString()).alias(f.name) for f in fields))
    return rows.withColumn("org_id", F.coalesce("org_id", "folder_org")).select(*(f.name for f in fields))


def refused_pages(pages: DataFrame) -> DataFrame:
    """``file``, ``org_id`` and ``reason`` of the ``pages`` without usable records."""
    return pages.filter("reason IS NOT NULL").select("file", "org_id", "reason")


def read_entity_pages(spark: SparkSession, paths: str | list[str], endpoint: str, one_page_per_file: bool = True) -> DataFrame:
    """Records of every readable page under ``paths`` for ``endpoint``, as one typed table."""
    return page_records(landed_pages(spark, paths, endpoint, one_page_per_file), endpoint)


def unreadable_pages(spark: SparkSession, paths: str | list[str], endpoint: str, one_page_per_file: bool = True) -> DataFrame:
    """``file``, ``org_id`` and ``reason`` of every page under ``paths`` without usable records."""
    return refused_pages(landed_pages(spark, paths, endpoint, one_page_per_file))
