"""Using up customers' open credits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import is_open, normalize_status
from ledgerlens.operators.allocation import allocate
from ledgerlens.plans.common import CURRENT_INVOICES_SQL, current_invoices, distinct_table


def apply_open_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each customer's unapplied payments and open credit notes settle of its open invoices, oldest first.

    Credits are used by date, payments before credit notes of the same day; invoices are settled by due date. What has
    no date comes last. Rows without an organization or a customer belong to no account and are left out.
    """
    account = ["org_id", "customer_id"]
    payments = distinct_table(spark, tables_dir, "customer_payments", [*account, "payment_id", "invoice_id", "date", "amount"]).filter("invoice_id IS NULL AND amount > 0")
    notes = distinct_table(spark, tables_dir, "credit_notes", [*account, "creditnote_id", "status", "date", "total", "balance"]).withColumn("status", normalize_status("status"))
    notes = notes.filter("balance > 0 AND (status IS NULL OR status NOT IN ('draft', 'void'))")
    dated = [F.col("date").isNull().alias("undated"), "date"]
    credits = payments.select(*account, *dated, F.lit(0).alias("kind"), F.col("payment_id").alias("credit_id"), "amount").unionByName(
        notes.select(*account, *dated, F.lit(1).alias("kind"), F.col("creditnote_id").alias("credit_id"), F.col("balance").alias("amount"))
    )
    invoices = current_invoices(spark, tables_dir, [*account, "invoice_id", "status", "due_date", "balance"]).filter(is_open("status", "balance"))
    debts = invoices.select(*account, F.col("due_date").isNull().alias("never_due"), "due_date", "invoice_id", F.col("balance").alias("amount"))
    known = "org_id IS NOT NULL AND customer_id IS NOT NULL"
    applied = allocate(credits.filter(known), debts.filter(known), account, ["undated", "date", "kind", "credit_id"], ["never_due", "due_date", "invoice_id"])
    kind = F.when(F.col("kind") == 0, "payment").otherwise("credit_note")
    return applied.select(*account, kind.alias("credit_type"), "credit_id", "invoice_id", "applied", "credit_left", F.col("debt_left").alias("invoice_left"))


_STATUS = "regexp_replace(regexp_replace(lower(status), '^\\s+|\\s+$', '', 'g'), '\\s+', '_', 'g')"
#: Every credit's and invoice's stretch of its customer's line, and where they overlap.
APPLY_OPEN_CREDITS_SQL = f"""
WITH credits AS (
  SELECT org_id, customer_id, date, 0 AS kind, payment_id AS id, amount FROM (SELECT DISTINCT * FROM customer_payments) WHERE invoice_id IS NULL AND amount > 0
  UNION ALL SELECT org_id, customer_id, date, 1, creditnote_id, balance FROM (SELECT DISTINCT * FROM credit_notes)
  WHERE balance > 0 AND coalesce({_STATUS}, '') NOT IN ('draft', 'void')),
c AS (SELECT *, sum(amount) OVER (PARTITION BY org_id, customer_id ORDER BY date NULLS LAST, kind, id ROWS UNBOUNDED PRECEDING) AS upto FROM credits),
i AS (SELECT org_id, customer_id, invoice_id, balance, sum(balance) OVER (PARTITION BY org_id, customer_id ORDER BY due_date NULLS LAST, invoice_id ROWS UNBOUNDED PRECEDING) AS upto
  FROM {CURRENT_INVOICES_SQL} WHERE coalesce(status, '') NOT IN ('draft', 'void', 'paid') AND balance > 0)
SELECT c.org_id, c.customer_id, CASE kind WHEN 0 THEN 'payment' ELSE 'credit_note' END AS credit_type, id AS credit_id, invoice_id,
  CAST(least(c.upto, i.upto) - greatest(c.upto - amount, i.upto - balance) AS DECIMAL(28,2)) AS applied,
  CAST(c.upto - least(c.upto, i.upto) AS DECIMAL(28,2)) AS credit_left, CAST(i.upto - least(c.upto, i.upto) AS DECIMAL(28,2)) AS invoice_left
FROM c JOIN i ON c.org_id = i.org_id AND c.customer_id = i.customer_id AND least(c.upto, i.upto) > greatest(c.upto - amount, i.upto - balance)
"""
