"""Customer statements and the cash outlook."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import is_open, normalize_status
from ledgerlens.operators.statements import MONEY_SUM, with_running_balance
from ledgerlens.plans.common import CURRENT_BILLS_SQL, CURRENT_INVOICES_SQL, current_bills, current_invoices, distinct_table
from ledgerlens.session import fresh_folder
from ledgerlens.sources.commits import Result
from ledgerlens.sources.tables import read_table

STATEMENT = "org_id long, customer_id long, line_no int, date date, entry_type string, doc_id long, amount decimal(28,2), balance decimal(28,2)"
#: Entry types in the order in which a day's entries are listed.
ENTRY_TYPES = ("opening_balance", "invoice", "credit_note", "payment")


def customer_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changes a customer's account: invoices, credit notes and payments, drafts and void documents left out."""
    account = ["org_id", "customer_id", "date"]
    invoices = current_invoices(spark, tables_dir, [*account, "invoice_id", "status", "total"])
    notes = distinct_table(spark, tables_dir, "credit_notes", [*account, "creditnote_id", "status", "total"]).withColumn("status", normalize_status("status"))
    payments = distinct_table(spark, tables_dir, "customer_payments", [*account, "payment_id", "amount"])
    booked = "status IS NULL OR status NOT IN ('draft', 'void')"
    parts = [
        invoices.filter(booked).select(*account, F.lit(1).alias("kind"), F.col("invoice_id").alias("doc_id"), F.col("total").alias("amount")),
        notes.filter(booked).select(*account, F.lit(2).alias("kind"), F.col("creditnote_id").alias("doc_id"), (-F.col("total")).alias("amount")),
        payments.select(*account, F.lit(3).alias("kind"), F.col("payment_id").alias("doc_id"), (-F.col("amount")).alias("amount")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).withColumn("amount", F.col("amount").cast(MONEY_SUM))


def customer_statements(
    spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2025, 1, 1), end: dt.date = dt.date(2025, 12, 31), out_dir: str | None = None
) -> DataFrame:
    """Every customer's statement from ``start`` to ``end``: opening balance, then each entry with the balance after it.

    Customers with an entry up to ``end`` get one. Statements are written by organization and read back. Currencies add up unconverted.
    """
    entries = customer_entries(spark, tables_dir).filter(F.col("date") <= F.lit(end))
    before = F.when(F.col("date") < F.lit(start), F.col("amount")).otherwise(0)
    opening = entries.groupBy("org_id", "customer_id").agg(F.sum(before).cast(MONEY_SUM).alias("amount"))
    opening = opening.select("org_id", "customer_id", F.lit(start).alias("date"), F.lit(0).alias("kind"), F.lit(None).cast("long").alias("doc_id"), "amount")
    lines = with_running_balance(opening.unionByName(entries.filter(F.col("date") >= F.lit(start))), ["org_id", "customer_id"], ["date", "kind", "doc_id"])
    names = F.element_at(F.array(*map(F.lit, ENTRY_TYPES)), F.col("kind") + 1)
    result = Result.latest(spark, out_dir or fresh_folder(spark, "customer_statements"))
    table = lines.select("org_id", "customer_id", "line_no", "date", names.alias("entry_type"), "doc_id", "amount", "balance")
    result.write("statements", table, ["org_id"], ["customer_id", "line_no"])
    result.commit()
    return result.read("statements", STATEMENT)


def cash_flow_outlook(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Bank balance of every organization week by week, as its open invoices and bills fall due.

    Weeks begin on Monday; what is overdue or has no due date falls in the week of ``as_of``, which
    is listed for every organization with an open document or a bank account. Later weeks are listed if something falls due.
    """
    week = F.lit(as_of - dt.timedelta(days=as_of.weekday()))
    due = F.coalesce(F.greatest(F.trunc("due_date", "week"), week), week)
    none = F.lit(0).cast(MONEY_SUM)

    def flow(docs: DataFrame, receipts: str | None, payments: str | None) -> DataFrame:
        sides = [(F.col(c) if c else none).cast(MONEY_SUM).alias(name) for name, c in (("receipts", receipts), ("payments", payments))]
        return docs.filter(is_open("status", "balance")).select("org_id", due.alias("week_start"), *sides, none.alias("bank"))

    columns = ["org_id", "status", "balance", "due_date"]
    bank = read_table(spark, tables_dir, "chart_of_accounts").filter("account_group = 'Bank'")
    bank = bank.select("org_id", week.alias("week_start"), none.alias("receipts"), none.alias("payments"), F.coalesce("current_balance", none).cast(MONEY_SUM).alias("bank"))
    flows = flow(current_invoices(spark, tables_dir, columns), "balance", None).unionByName(flow(current_bills(spark, tables_dir, columns), None, "balance")).unionByName(bank)
    weeks = flows.groupBy("org_id", "week_start").agg(*(F.sum(c).alias(c) for c in ("receipts", "payments", "bank")))
    first = weeks.select("org_id", week.alias("week_start")).distinct()
    weeks = weeks.join(first, ["org_id", "week_start"], "full_outer").fillna(0)
    so_far = Window.partitionBy("org_id").orderBy("week_start")
    closing = F.sum(F.col("bank") + F.col("receipts") - F.col("payments")).over(so_far)
    return weeks.select("org_id", "week_start", *(F.col(c).cast(MONEY_SUM).alias(c) for c in ("receipts", "payments")), closing.cast(MONEY_SUM).alias("closing_balance"))


_STATUS = "regexp_replace(regexp_replace(lower(status), '^\\s+|\\s+$', '', 'g'), '\\s+', '_', 'g')"
CUSTOMER_STATEMENTS_SQL = f"""
WITH entries AS (
  SELECT org_id, customer_id, date, 1 AS kind, invoice_id AS doc_id, total AS amount FROM {CURRENT_INVOICES_SQL} WHERE coalesce(status, '') NOT IN ('draft', 'void')
  UNION ALL SELECT org_id, customer_id, date, 2, creditnote_id, -total FROM (SELECT DISTINCT * FROM credit_notes) WHERE coalesce({_STATUS}, '') NOT IN ('draft', 'void')
  UNION ALL SELECT org_id, customer_id, date, 3, payment_id, -amount FROM (SELECT DISTINCT * FROM customer_payments)),
lines AS (
  SELECT org_id, customer_id, DATE '2025-01-01' AS date, 0 AS kind, CAST(NULL AS BIGINT) AS doc_id, coalesce(sum(amount) FILTER (date < DATE '2025-01-01'), 0) AS amount
  FROM entries WHERE date <= DATE '2025-12-31' GROUP BY org_id, customer_id
  UNION ALL SELECT * FROM entries WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31')
SELECT org_id, customer_id, CAST(row_number() OVER w - 1 AS INTEGER) AS line_no, date,
  CASE kind WHEN 0 THEN 'opening_balance' WHEN 1 THEN 'invoice' WHEN 2 THEN 'credit_note' ELSE 'payment' END AS entry_type, doc_id,
  CAST(amount AS DECIMAL(28,2)) AS amount, CAST(sum(amount) OVER w AS DECIMAL(28,2)) AS balance
FROM lines WINDOW w AS (PARTITION BY org_id, customer_id ORDER BY date, kind, doc_id ROWS UNBOUNDED PRECEDING)
"""

CASH_FLOW_OUTLOOK_SQL = f"""
WITH flows AS (
  SELECT org_id, due_date, balance AS receipts, 0 AS payments, 0 AS bank FROM {CURRENT_INVOICES_SQL} WHERE coalesce(status, '') NOT IN ('draft', 'void', 'paid') AND balance > 0
  UNION ALL SELECT org_id, due_date, 0, balance, 0 FROM {CURRENT_BILLS_SQL} WHERE coalesce(status, '') NOT IN ('draft', 'void', 'paid') AND balance > 0
  UNION ALL SELECT org_id, NULL, 0, 0, current_balance FROM chart_of_accounts WHERE account_group = 'Bank'),
weeks AS (
  SELECT org_id, greatest(coalesce(CAST(date_trunc('week', due_date) AS DATE), DATE '2025-12-29'), DATE '2025-12-29') AS week_start, receipts, payments, bank FROM flows
  UNION ALL SELECT DISTINCT org_id, DATE '2025-12-29', 0, 0, 0 FROM flows)
SELECT org_id, week_start, CAST(sum(receipts) AS DECIMAL(28,2)) AS receipts, CAST(sum(payments) AS DECIMAL(28,2)) AS payments,
  CAST(sum(sum(bank + receipts - payments)) OVER (PARTITION BY org_id ORDER BY week_start) AS DECIMAL(28,2)) AS closing_balance
FROM weeks GROUP BY org_id, week_start
"""
