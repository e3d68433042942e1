"""Ingestion jobs: landed feeds to clean tables.

Change feeds (invoices, bills) become current-state tables, one row per
document with its latest version; the other feeds become repeat-free tables.
Rows that cannot be placed are written to a quarantine table with a reason.
Every output is partitioned by ``org_id``. All tables of a run become visible together, by one commit
record in the job's folder (:mod:`ledgerlens.sources.commits`): a rerun into the same folder, or a restart after
a stop between two writes, gives the same tables again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators import report_tree as rt
from ledgerlens.operators.current_state import current_documents, latest_versions, with_normalized_status
from ledgerlens.plans.common import CURRENT_BILLS_SQL, CURRENT_INVOICES_SQL
from ledgerlens.session import fresh_folder
from ledgerlens.sources.commits import Result
from ledgerlens.sources.landed_files import read_report_files
from ledgerlens.sources.pages import ENDPOINT_TABLES, landed_pages, page_records, refused_pages
from ledgerlens.sources.tables import read_table

FEED_KEYS = {"invoices": "invoice_id", "bills": "bill_id"}
DEDUP_TABLES = (
    "vendor_payments", "customer_payments", "credit_applications", "credit_notes", "expenses", "ledger_postings",
)
CUTOFF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def ingest_change_feed(feed: DataFrame, key: str, out_dir: str, refused_pages: DataFrame | None = None) -> Result:
    """Write the current state of ``feed`` as table ``current`` in ``out_dir`` and its rejects as ``quarantine``."""
    current, quarantine = current_documents(feed, key)
    result = Result.latest(feed.sparkSession, out_dir)
    result.write("current", current, ["org_id"], [key])
    result.write("quarantine", quarantine)
    if refused_pages is not None:
        result.write("pages_quarantine", refused_pages)
    result.commit()
    return result


def _ingest_feed_job(spark: SparkSession, tables_dir: str, table: str, out_dir: str | None) -> DataFrame:
    out_dir = out_dir or fresh_folder(spark, f"ingest_{table}")
    return ingest_change_feed(read_table(spark, tables_dir, table), FEED_KEYS[table], out_dir).read("current", schemas.TABLES[table])


def ingest_invoice_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current-state invoice table (latest version per invoice) with quarantine, written and read back."""
    return _ingest_feed_job(spark, tables_dir, "invoices", out_dir)


def ingest_bill_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current-state bill table (latest version per bill) with quarantine, written and read back."""
    return _ingest_feed_job(spark, tables_dir, "bills", out_dir)


def ingest_distinct(spark: SparkSession, tables_dir: str, table: str, out_dir: str | None = None) -> DataFrame:
    """Write ``table`` without page-overlap repeats, partitioned by org_id, and read it back."""
    out_dir = out_dir or fresh_folder(spark, f"ingest_{table}")
    key = schemas.TABLES[table].fieldNames()[0]
    result = Result.latest(spark, out_dir)
    result.write("table", read_table(spark, tables_dir, table).distinct(), ["org_id"], [key])
    result.commit()
    return result.read("table", schemas.TABLES[table])


def ingest_vendor_payments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Vendor payments (one row per payment and bill) without repeats."""
    return ingest_distinct(spark, tables_dir, "vendor_payments", out_dir)


def ingest_customer_payments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customer payments without repeats."""
    return ingest_distinct(spark, tables_dir, "customer_payments", out_dir)


def ingest_credit_applications(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Vendor credit applications without repeats."""
    return ingest_distinct(spark, tables_dir, "credit_applications", out_dir)


def ingest_credit_notes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customer credit notes without repeats."""
    return ingest_distinct(spark, tables_dir, "credit_notes", out_dir)


def ingest_expenses(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Expense records without repeats."""
    return ingest_distinct(spark, tables_dir, "expenses", out_dir)


def ingest_ledger_postings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """General-ledger postings without export repeats."""
    return ingest_distinct(spark, tables_dir, "ledger_postings", out_dir)


def ingest_list_pages(spark: SparkSession, pages_dir: str, endpoint: str = "invoices", out_dir: str | None = None) -> DataFrame:
    """Load landed list pages, in folders named ``org_id=<id>``, into the endpoint's table and read it back.

    Invoices and bills keep their latest version, other endpoints lose repeats. Pages that cannot be
    read go to table ``pages_quarantine`` with their path and a reason. Every page is parsed once.
    """
    table = ENDPOINT_TABLES[endpoint]
    out_dir = out_dir or fresh_folder(spark, f"pages_{table}")
    pages = landed_pages(spark, pages_dir, endpoint).checkpoint(eager=True)
    records = page_records(pages, endpoint)
    if table in FEED_KEYS:
        result = ingest_change_feed(records, FEED_KEYS[table], out_dir, refused_pages(pages))
    else:
        result = Result.latest(spark, out_dir)
        result.write("current", records.distinct(), ["org_id"], [schemas.TABLES[table].fieldNames()[0]])
        result.write("pages_quarantine", refused_pages(pages))
        result.commit()
    return result.read("current", schemas.TABLES[table])


def merge_current_state(existing: DataFrame, changes: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(merged table, quarantined changes): apply a batch of newer versions to a current-state table.

    A row is replaced only by a version with a greater modification time;
    bills or invoices not yet in the table are inserted. Because the result is
    the latest version per key over both inputs, applying a batch twice, or in
    pieces in any order, gives the same table.
    """
    usable, quarantine = current_documents(changes, key)
    merged = latest_versions(existing.unionByName(usable), key, "last_modified_time")
    return with_normalized_status(merged), quarantine


def upsert_changes(spark: SparkSession, out_dir: str, changes: DataFrame, table: str) -> Result:
    """Merge ``changes`` into table ``current`` of ``out_dir``; ``quarantine`` then holds the rejects of this batch.

    Readers see the old table until the merged one is complete, so an interrupted merge is simply run again.
    """
    result = Result.latest(spark, out_dir)
    merged, quarantine = merge_current_state(result.read("current", schemas.TABLES[table]), changes, FEED_KEYS[table])
    result.write("current", merged, ["org_id"], [FEED_KEYS[table]])
    result.write("quarantine", quarantine)
    result.commit()
    return result


def _upsert_job(spark: SparkSession, tables_dir: str, table: str, cutoff: dt.datetime) -> DataFrame:
    feed = read_table(spark, tables_dir, table)
    ts = F.col("last_modified_time")
    out_dir = fresh_folder(spark, f"upsert_{table}")
    ingest_change_feed(feed.filter(ts < F.lit(cutoff)), FEED_KEYS[table], out_dir)
    # Rows without a modification time cannot be ordered; they travel with the batch to its quarantine.
    batch = feed.filter((ts >= F.lit(cutoff)) | ts.isNull())
    return upsert_changes(spark, out_dir, batch, table).read("current", schemas.TABLES[table])


def upsert_invoice_changes(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Invoices up to ``cutoff`` ingested, then the later versions merged in as one batch."""
    return _upsert_job(spark, tables_dir, "invoices", cutoff)


def upsert_bill_changes(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Bills up to ``cutoff`` ingested, then the later versions merged in as one batch."""
    return _upsert_job(spark, tables_dir, "bills", cutoff)


def ingest_responses(docs: DataFrame, out_dir: str, *more: str) -> DataFrame:
    """Write table ``nodes``, the trees of the current reports, and ``quarantine``, the failed responses with reasons.

    Responses are parsed once. ``more`` names further columns that the quarantine keeps.
    """
    parsed = rt.parsed_once(docs, *more)
    result = Result.latest(docs.sparkSession, out_dir)
    result.write("nodes", rt.report_nodes(parsed).select(*rt.NODE_COLUMNS), ["org_id", "report_type"], ["report_id", "line_no"])
    result.write("quarantine", rt.refused(parsed))
    result.commit()
    return result.read("nodes", schemas.REPORT_NODES)


def ingest_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Node table of the current reports, partitioned by org and report type, plus quarantined responses."""
    docs = rt.spread_by_report(read_table(spark, tables_dir, "report_documents"))
    return ingest_responses(docs, out_dir or fresh_folder(spark, "ingest_reports"))


def ingest_report_files(spark: SparkSession, files_dir: str, out_dir: str | None = None) -> DataFrame:
    """Node table of the current reports among landed files, each one raw response.

    Folder and file names decide a report's key and fetch time (see :func:`read_report_files`). Failed, cut-off and empty
    files go to the quarantine with their path and reason, as do files whose path doesn't name a report.
    """
    return ingest_responses(read_report_files(spark, files_dir), out_dir or fresh_folder(spark, "report_files"), "file")


CURRENT_INVOICE_TABLE_SQL = f"SELECT * FROM {CURRENT_INVOICES_SQL}"
CURRENT_BILL_TABLE_SQL = f"SELECT * FROM {CURRENT_BILLS_SQL}"


def distinct_table_sql(table: str) -> str:
    """Every distinct row of ``table`` once, in the declared column order."""
    return f"SELECT DISTINCT {', '.join(schemas.TABLES[table].fieldNames())} FROM {table}"
