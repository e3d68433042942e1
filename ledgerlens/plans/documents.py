"""Listings of documents, accounts and transactions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import is_open, normalize_status
from ledgerlens.plans.common import (
    CURRENT_BILLS_SQL,
    CURRENT_INVOICES_SQL,
    current_bills,
    current_invoices,
    distinct_table,
    vendor_payments_once,
)
from ledgerlens.sources.tables import read_table

DOC_COLUMNS = ["date", "due_date", "total", "balance", "exchange_rate", "org_id", "status"]


def _uniform_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    inv = current_invoices(spark, tables_dir, DOC_COLUMNS + ["invoice_id", "customer_id", "customer_name"]).select(
        F.lit("invoice").alias("doc_type"),
        F.col("invoice_id").alias("doc_id"),
        "org_id",
        F.col("customer_id").alias("party_id"),
        F.col("customer_name").alias("party_name"),
        "status", "date", "due_date", "total", "balance", "exchange_rate",
    )
    bil = current_bills(spark, tables_dir, DOC_COLUMNS + ["bill_id", "vendor_id", "vendor_name"]).select(
        F.lit("bill").alias("doc_type"),
        F.col("bill_id").alias("doc_id"),
        "org_id",
        F.col("vendor_id").alias("party_id"),
        F.col("vendor_name").alias("party_name"),
        "status", "date", "due_date", "total", "balance", "exchange_rate",
    )
    return inv.unionByName(bil)


def open_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outstanding invoices and bills: not draft, void or paid, with a positive balance."""
    return _uniform_documents(spark, tables_dir).filter(is_open("status", "balance"))


def documents_by_status(
    spark: SparkSession, tables_dir: str, doc_type: str = "invoice", status: str = "paid"
) -> DataFrame:
    """Current invoices or bills with one normalized status; 'all' keeps every document."""
    if doc_type == "invoice":
        docs = current_invoices(spark, tables_dir, DOC_COLUMNS + ["invoice_id", "customer_id"])
        docs = docs.withColumnRenamed("invoice_id", "doc_id").withColumnRenamed("customer_id", "party_id")
    elif doc_type == "bill":
        docs = current_bills(spark, tables_dir, DOC_COLUMNS + ["bill_id", "vendor_id"])
        docs = docs.withColumnRenamed("bill_id", "doc_id").withColumnRenamed("vendor_id", "party_id")
    else:
        raise ValueError(f"doc_type must be 'invoice' or 'bill', not {doc_type!r}")
    if normalize_status_text(status) != "all":
        docs = docs.filter(F.col("status") == normalize_status(F.lit(status)))
    return docs.select("doc_id", "org_id", "party_id", "status", "date", "due_date", "total", "balance")


def normalize_status_text(status: str) -> str:
    return "_".join(status.lower().split())


def bill_facets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct bill vendors and statuses per organization, as filter choices."""
    bills = current_bills(spark, tables_dir, ["bill_id", "org_id", "vendor_name", "status"])
    facets = bills.select(
        "org_id",
        F.explode(
            F.array(
                F.struct(F.lit("vendor_name").alias("facet"), F.coalesce("vendor_name", F.lit("")).alias("value")),
                F.struct(F.lit("status").alias("facet"), F.coalesce("status", F.lit("")).alias("value")),
            )
        ).alias("f"),
    )
    return facets.select("org_id", "f.facet", "f.value").distinct()


def bank_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose group is exactly 'Bank', with their current balances."""
    coa = read_table(spark, tables_dir, "chart_of_accounts")
    return coa.filter(F.col("account_group") == "Bank").select(
        "account_id", "org_id", "account_name", "is_active", "current_balance"
    )


def transactions_in_period(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = dt.date(2025, 12, 1),
    end: dt.date | None = dt.date(2025, 12, 31),
    org_ids: list[int] | None = None,
) -> DataFrame:
    """Documents and payments dated within [start, end], one uniform row each."""
    end = end or start

    def pick(df: DataFrame, doc_type: str, id_col: str, date_col: str, amount_col: str) -> DataFrame:
        out = df.select(
            F.lit(doc_type).alias("doc_type"),
            F.col(id_col).alias("doc_id"),
            "org_id",
            F.col(date_col).alias("date"),
            F.col(amount_col).alias("amount"),
        ).filter(F.col("date").between(F.lit(start), F.lit(end)))
        if org_ids is not None:
            out = out.filter(F.col("org_id").isin(*org_ids))
        return out

    parts = [
        pick(current_invoices(spark, tables_dir, ["invoice_id", "org_id", "date", "total"]), "invoice", "invoice_id", "date", "total"),
        pick(current_bills(spark, tables_dir, ["bill_id", "org_id", "date", "total"]), "bill", "bill_id", "date", "total"),
        pick(distinct_table(spark, tables_dir, "credit_notes", ["creditnote_id", "org_id", "date", "total"]), "credit_note", "creditnote_id", "date", "total"),
        pick(distinct_table(spark, tables_dir, "customer_payments", ["payment_id", "org_id", "date", "amount"]), "customer_payment", "payment_id", "date", "amount"),
        pick(vendor_payments_once(spark, tables_dir), "vendor_payment", "payment_id", "payment_date", "amount"),
        pick(distinct_table(spark, tables_dir, "expenses", ["expense_id", "org_id", "date", "total"]), "expense", "expense_id", "date", "total"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def expense_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expenses per organization, expense account and month (amount, else total)."""
    exp = distinct_table(spark, tables_dir, "expenses", ["expense_id", "org_id", "account_id", "account_name", "date", "amount", "total"])
    per_name = exp.groupBy("org_id", "account_id", F.trunc("date", "month").alias("month"), "account_name").agg(
        F.sum(F.coalesce("amount", "total")).alias("amount"), F.count(F.lit(1)).alias("expense_count")
    )
    return per_name.groupBy("org_id", "account_id", "month").agg(
        F.min("account_name").alias("account_name"),
        F.sum("amount").cast("decimal(28,2)").alias("amount"),
        F.sum("expense_count").cast("bigint").alias("expense_count"),
    )


def customer_credit_note_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit notes per organization, customer and month, split into applied and unapplied.

    A note is applied when it names an invoice. Repeats count once; one hash
    aggregation with conditional sums, combined map-side for busy customers.
    """
    notes = distinct_table(spark, tables_dir, "credit_notes", ["creditnote_id", "org_id", "customer_id", "invoice_id", "date", "total"])
    applied = F.col("invoice_id").isNotNull()
    money = "decimal(28,2)"
    return notes.groupBy("org_id", "customer_id", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("note_count"),
        F.coalesce(F.sum(F.when(applied, F.col("total"))), F.lit(0)).cast(money).alias("applied_total"),
        F.coalesce(F.sum(F.when(~applied, F.col("total"))), F.lit(0)).cast(money).alias("unapplied_total"),
        F.sum(F.when(applied, 1).otherwise(0)).cast("bigint").alias("applied_count"),
    )


OPEN_DOCUMENTS_SQL = f"""
SELECT 'invoice' AS doc_type, invoice_id AS doc_id, org_id, customer_id AS party_id, customer_name AS party_name,
  status, date, due_date, total, balance, exchange_rate
FROM {CURRENT_INVOICES_SQL} WHERE coalesce(status, '') NOT IN ('draft', 'void', 'paid') AND balance > 0
UNION ALL
SELECT 'bill', bill_id, org_id, vendor_id, vendor_name, status, date, due_date, total, balance, exchange_rate
FROM {CURRENT_BILLS_SQL} WHERE coalesce(status, '') NOT IN ('draft', 'void', 'paid') AND balance > 0
"""

DOCUMENTS_BY_STATUS_SQL = f"""
SELECT invoice_id AS doc_id, org_id, customer_id AS party_id, status, date, due_date, total, balance
FROM {CURRENT_INVOICES_SQL} WHERE status = 'paid'
"""

BILL_FACETS_SQL = f"""
SELECT DISTINCT org_id, 'vendor_name' AS facet, coalesce(vendor_name, '') AS value FROM {CURRENT_BILLS_SQL}
UNION
SELECT DISTINCT org_id, 'status', coalesce(status, '') FROM {CURRENT_BILLS_SQL}
"""

BANK_ACCOUNTS_SQL = """
SELECT account_id, org_id, account_name, is_active, current_balance FROM chart_of_accounts WHERE account_group = 'Bank'
"""

TRANSACTIONS_IN_PERIOD_SQL = f"""
WITH vp AS (
  SELECT payment_id, org_id, payment_date, amount FROM vendor_payments WHERE payment_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY org_id DESC, payment_date DESC, amount DESC) = 1
), u AS (
  SELECT 'invoice' AS doc_type, invoice_id AS doc_id, org_id, date, total AS amount FROM {CURRENT_INVOICES_SQL}
  UNION ALL SELECT 'bill', bill_id, org_id, date, total FROM {CURRENT_BILLS_SQL}
  UNION ALL SELECT DISTINCT 'credit_note', creditnote_id, org_id, date, total FROM (SELECT DISTINCT * FROM credit_notes)
  UNION ALL SELECT 'customer_payment', payment_id, org_id, date, amount FROM (SELECT DISTINCT * FROM customer_payments)
  UNION ALL SELECT 'vendor_payment', payment_id, org_id, payment_date, amount FROM vp
  UNION ALL SELECT 'expense', expense_id, org_id, date, total FROM (SELECT DISTINCT * FROM expenses)
)
SELECT * FROM u WHERE date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'
"""

EXPENSE_BY_ACCOUNT_SQL = """
SELECT org_id, account_id, CAST(date_trunc('month', date) AS DATE) AS month, min(account_name) AS account_name,
  CAST(sum(coalesce(amount, total)) AS DECIMAL(28,2)) AS amount, count(*) AS expense_count
FROM (SELECT DISTINCT * FROM expenses) GROUP BY 1, 2, 3
"""

CUSTOMER_CREDIT_NOTE_SUMMARY_SQL = """
SELECT org_id, customer_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS note_count,
  CAST(coalesce(sum(total) FILTER (WHERE invoice_id IS NOT NULL), 0) AS DECIMAL(28,2)) AS applied_total,
  CAST(coalesce(sum(total) FILTER (WHERE invoice_id IS NULL), 0) AS DECIMAL(28,2)) AS unapplied_total,
  count(*) FILTER (WHERE invoice_id IS NOT NULL) AS applied_count
FROM (SELECT DISTINCT * FROM credit_notes) GROUP BY 1, 2, 3
"""
