"""Inputs shared by many jobs: current documents and de-duplicated feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.current_state import current_documents, first_per_key
from ledgerlens.sources.tables import read_table


def current_invoices(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Latest version of every invoice, status normalized (only ``columns`` if given)."""
    return current_documents(read_table(spark, tables_dir, "invoices"), "invoice_id", columns)[0]


def current_bills(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Latest version of every bill, status normalized (only ``columns`` if given)."""
    return current_documents(read_table(spark, tables_dir, "bills"), "bill_id", columns)[0]


def distinct_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str]) -> DataFrame:
    """``columns`` of a landed table with page-overlap repeats removed.

    Repeats agree in all columns, so the row's id and the columns that a job reads tell them apart;
    long texts such as descriptions are neither read nor shuffled.
    """
    return read_table(spark, tables_dir, name).select(*columns).distinct()


def vendor_payments_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor payments with each payment counted once, however many bills list it."""
    pays = read_table(spark, tables_dir, "vendor_payments").select("payment_id", "org_id", "payment_date", "amount")
    return first_per_key(pays.filter(F.col("payment_id").isNotNull()), ["payment_id"])


# Current-state view of a change feed in DuckDB SQL, used by the reference SQL
# of the jobs below: latest version per id, status normalized.
def current_feed_sql(table: str, key: str, columns: list[str]) -> str:
    cols = ", ".join(
        "regexp_replace(regexp_replace(lower(status), '^\\s+|\\s+$', '', 'g'), '\\s+', '_', 'g') AS status"
        if c == "status"
        else c
        for c in columns
    )
    return (
        f"(SELECT {cols} FROM {table} "
        f"WHERE {key} IS NOT NULL AND org_id IS NOT NULL AND last_modified_time IS NOT NULL "
        f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY last_modified_time DESC) = 1)"
    )


INVOICE_COLUMNS = [
    "invoice_id", "org_id", "invoice_number", "customer_id", "customer_name", "status", "date", "due_date",
    "currency_code", "exchange_rate", "total", "balance", "notes", "last_modified_time",
]
BILL_COLUMNS = [
    "bill_id", "org_id", "bill_number", "vendor_id", "vendor_name", "status", "date", "due_date",
    "currency_code", "exchange_rate", "total", "balance", "reference_number", "last_modified_time",
]
CURRENT_INVOICES_SQL = current_feed_sql("invoices", "invoice_id", INVOICE_COLUMNS)
CURRENT_BILLS_SQL = current_feed_sql("bills", "bill_id", BILL_COLUMNS)
