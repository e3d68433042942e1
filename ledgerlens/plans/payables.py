"""Payables jobs: bill settlement, due-date buckets and bill listings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import DUE_COLUMNS, DUE_LABELS, normalize_status
from ledgerlens.operators import settlement
from ledgerlens.operators.aging import age_to_due
from ledgerlens.plans.common import CURRENT_BILLS_SQL, current_bills
from ledgerlens.sources.tables import read_table

SEPTEMBER_END_2025 = dt.date(2025, 9, 30)
SETTLEMENT_COLUMNS = [
    "bill_id", "org_id", "vendor_id", "vendor_name", "status", "due_date", "total",
    "total_paid", "total_credit", "amount_due", "days_to_due", "aging_bucket",
]
BILL_INPUT = ["bill_id", "org_id", "vendor_id", "vendor_name", "status", "due_date", "total", "balance"]


def bill_settlement_report(spark: SparkSession, tables_dir: str, as_of: dt.date = SEPTEMBER_END_2025) -> DataFrame:
    """Every current bill settled against its payments and applied vendor credits."""
    bills = current_bills(spark, tables_dir, BILL_INPUT)
    paid, credited = settlement.settlement_totals(
        read_table(spark, tables_dir, "vendor_payments"),
        read_table(spark, tables_dir, "credit_applications"),
        read_table(spark, tables_dir, "vendor_credits"),
    )
    settled = settlement.settle_bills(bills, paid, credited, as_of)
    return settled.withColumn("vendor_name", F.coalesce(F.col("vendor_name"), F.lit(""))).select(
        *SETTLEMENT_COLUMNS
    )


def bill_payment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments of each landed bill: one row per payment and bill."""
    bills = current_bills(spark, tables_dir, ["bill_id", "org_id"])
    return settlement.payment_lines(read_table(spark, tables_dir, "vendor_payments"), bills)


def bill_credit_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor credits expanded into the landed bills they were applied to."""
    bills = current_bills(spark, tables_dir, ["bill_id", "org_id"])
    lines = settlement.credit_lines(
        read_table(spark, tables_dir, "credit_applications"), read_table(spark, tables_dir, "vendor_credits"), bills
    )
    return lines.select("org_id", "vendor_credit_id", "bill_id", "credit_amount", "date")


def due_bucket_summary(spark: SparkSession, tables_dir: str, as_of: dt.date = SEPTEMBER_END_2025) -> DataFrame:
    """Amount due and bill count per organization and due-date bucket, every bill included."""
    rows = bill_settlement_report(spark, tables_dir, as_of)
    return rows.groupBy("org_id", "aging_bucket").agg(
        F.sum("amount_due").cast("decimal(28,2)").alias("total_due"),
        F.count(F.lit(1)).alias("bill_count"),
    )


def vendor_due_crosstab(spark: SparkSession, tables_dir: str, as_of: dt.date = SEPTEMBER_END_2025) -> DataFrame:
    """Per vendor: settled amount due in each due-date bucket (and without a due date)."""
    rows = bill_settlement_report(spark, tables_dir, as_of)
    money = "decimal(28,2)"
    per_name = rows.groupBy("org_id", "vendor_id", "vendor_name").agg(
        *[
            F.sum(F.when(F.col("aging_bucket") == label, F.col("amount_due"))).alias(name)
            for label, name in zip(DUE_LABELS, DUE_COLUMNS)
        ],
        F.sum(F.when(F.col("aging_bucket").isNull(), F.col("amount_due"))).alias("no_due_date"),
        F.sum("amount_due").alias("total_due"),
        F.count(F.lit(1)).alias("bill_count"),
    )
    cols = list(DUE_COLUMNS) + ["no_due_date", "total_due"]
    return per_name.groupBy("org_id", "vendor_id").agg(
        F.min("vendor_name").alias("vendor_name"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast(money).alias(c) for c in cols],
        F.sum("bill_count").cast("bigint").alias("bill_count"),
    )


def payables_balance_gap(spark: SparkSession, tables_dir: str, as_of: dt.date = SEPTEMBER_END_2025) -> DataFrame:
    """Bills whose reported balance differs from the amount due settled from payments and credits."""
    bills = current_bills(spark, tables_dir, BILL_INPUT)
    paid, credited = settlement.settlement_totals(
        read_table(spark, tables_dir, "vendor_payments"),
        read_table(spark, tables_dir, "credit_applications"),
        read_table(spark, tables_dir, "vendor_credits"),
    )
    settled = settlement.settle_bills(bills, paid, credited, as_of)
    return settled.filter(~F.col("balance").eqNullSafe(F.col("amount_due"))).select(
        "bill_id",
        "org_id",
        "status",
        "balance",
        "amount_due",
        (F.col("balance") - F.col("amount_due")).cast("decimal(28,2)").alias("gap"),
    )


def payables_from_balance(spark: SparkSession, tables_dir: str, as_of: dt.date = SEPTEMBER_END_2025) -> DataFrame:
    """Every current bill aged by days to due, with its reported balance as the amount due."""
    bills = current_bills(spark, tables_dir, BILL_INPUT).withColumn("amount_due", F.col("balance"))
    return age_to_due(bills, as_of).select(
        "bill_id", "org_id", "vendor_id", "vendor_name", "status", "due_date", "total",
        "amount_due", "days_to_due", "aging_bucket",
    )


def vendor_credit_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor credit: amount applied to landed bills, what remains, and the reported balance's gap.

    Applications are de-duplicated and kept only for landed bills of the same
    organization (as in the bill credit lines), summed per credit before the
    join, so the join is one row per credit on each side.
    """
    bills = current_bills(spark, tables_dir, ["bill_id", "org_id"])
    lines = settlement.credit_lines(
        read_table(spark, tables_dir, "credit_applications"), read_table(spark, tables_dir, "vendor_credits"), bills
    )
    applied = lines.groupBy("org_id", "vendor_credit_id").agg(
        F.sum("credit_amount").alias("applied"), F.countDistinct("bill_id").alias("bill_count")
    )
    credits = read_table(spark, tables_dir, "vendor_credits").select(
        "vendor_credit_id", "org_id", "vendor_id", "status", "total", "balance"
    )
    money = "decimal(28,2)"
    out = credits.join(applied, ["org_id", "vendor_credit_id"], "left")
    applied_amt = F.coalesce(F.col("applied"), F.lit(0)).cast(money)
    return out.select(
        "vendor_credit_id", "org_id", "vendor_id", "status", "total", "balance",
        applied_amt.alias("applied"),
        (F.col("total") - applied_amt).cast(money).alias("unapplied"),
        (F.col("balance") - (F.col("total") - applied_amt)).cast(money).alias("balance_gap"),
        F.coalesce(F.col("bill_count"), F.lit(0)).cast("bigint").alias("bill_count"),
    )


DEFAULT_VENDORS = ("Orvanel Millworks Supply LLC",)
DEFAULT_STATUSES = ("open", "overdue", "partially_paid")


def bills_by_vendor_and_status(
    spark: SparkSession,
    tables_dir: str,
    vendors=DEFAULT_VENDORS,
    statuses=DEFAULT_STATUSES,
    as_of: dt.date = SEPTEMBER_END_2025,
) -> DataFrame:
    """Settled bill rows for the given vendors and statuses; an empty list means no restriction."""
    rows = bill_settlement_report(spark, tables_dir, as_of)
    if vendors:
        rows = rows.filter(F.col("vendor_name").isin(*vendors))
    if statuses:
        wanted = [normalize_status(F.lit(s)) for s in statuses]
        rows = rows.filter(F.col("status").isin(*wanted))
    return rows


_PAID = "SELECT org_id, bill_id, sum(amount) AS s FROM (SELECT DISTINCT org_id, bill_id, payment_id, amount, payment_date FROM vendor_payments) WHERE bill_id IS NOT NULL GROUP BY 1, 2"
_CREDITED = """SELECT a.org_id, a.bill_id, sum(a.credit_amount) AS s
  FROM (SELECT DISTINCT org_id, vendor_credit_id, bill_id, credit_amount, date FROM credit_applications) a
  WHERE EXISTS (SELECT 1 FROM vendor_credits v WHERE v.org_id = a.org_id AND v.vendor_credit_id = a.vendor_credit_id)
  GROUP BY 1, 2"""
_DUE_BUCKET = """CASE WHEN due_date IS NULL THEN NULL
   WHEN due_date - DATE '2025-09-30' < 0 THEN 'Overdue'
   WHEN due_date - DATE '2025-09-30' <= 30 THEN '0–30 days'
   WHEN due_date - DATE '2025-09-30' <= 60 THEN '31–60 days'
   WHEN due_date - DATE '2025-09-30' <= 90 THEN '61–90 days'
   ELSE '>90 days' END"""

BILL_SETTLEMENT_REPORT_SQL = f"""
SELECT b.bill_id, b.org_id, b.vendor_id, coalesce(b.vendor_name, '') AS vendor_name, b.status, b.due_date, b.total,
  CAST(coalesce(p.s, 0) AS DECIMAL(28,2)) AS total_paid,
  CAST(coalesce(c.s, 0) AS DECIMAL(28,2)) AS total_credit,
  CAST(b.total - coalesce(p.s, 0) - coalesce(c.s, 0) AS DECIMAL(28,2)) AS amount_due,
  CAST(b.due_date - DATE '2025-09-30' AS INTEGER) AS days_to_due,
  {_DUE_BUCKET} AS aging_bucket
FROM {CURRENT_BILLS_SQL} b
LEFT JOIN ({_PAID}) p ON p.org_id = b.org_id AND p.bill_id = b.bill_id
LEFT JOIN ({_CREDITED}) c ON c.org_id = b.org_id AND c.bill_id = b.bill_id
"""

BILL_PAYMENT_LINES_SQL = f"""
SELECT DISTINCT p.org_id, p.bill_id, p.payment_id, p.amount AS paid_amount, p.payment_date AS paid_date
FROM vendor_payments p
WHERE EXISTS (SELECT 1 FROM {CURRENT_BILLS_SQL} b WHERE b.org_id = p.org_id AND b.bill_id = p.bill_id)
"""

BILL_CREDIT_LINES_SQL = f"""
SELECT DISTINCT a.org_id, a.vendor_credit_id, a.bill_id, a.credit_amount, a.date
FROM credit_applications a
WHERE EXISTS (SELECT 1 FROM vendor_credits v WHERE v.org_id = a.org_id AND v.vendor_credit_id = a.vendor_credit_id)
  AND EXISTS (SELECT 1 FROM {CURRENT_BILLS_SQL} b WHERE b.org_id = a.org_id AND b.bill_id = a.bill_id)
"""

DUE_BUCKET_SUMMARY_SQL = f"""
SELECT org_id, aging_bucket, CAST(sum(amount_due) AS DECIMAL(28,2)) AS total_due, count(*) AS bill_count
FROM ({BILL_SETTLEMENT_REPORT_SQL}) GROUP BY org_id, aging_bucket
"""

VENDOR_DUE_CROSSTAB_SQL = f"""
SELECT org_id, vendor_id, min(vendor_name) AS vendor_name,
  CAST(coalesce(sum(amount_due) FILTER (WHERE aging_bucket = 'Overdue'), 0) AS DECIMAL(28,2)) AS overdue,
  CAST(coalesce(sum(amount_due) FILTER (WHERE aging_bucket = '0–30 days'), 0) AS DECIMAL(28,2)) AS days_0_30,
  CAST(coalesce(sum(amount_due) FILTER (WHERE aging_bucket = '31–60 days'), 0) AS DECIMAL(28,2)) AS days_31_60,
  CAST(coalesce(sum(amount_due) FILTER (WHERE aging_bucket = '61–90 days'), 0) AS DECIMAL(28,2)) AS days_61_90,
  CAST(coalesce(sum(amount_due) FILTER (WHERE aging_bucket = '>90 days'), 0) AS DECIMAL(28,2)) AS days_over_90,
  CAST(coalesce(sum(amount_due) FILTER (WHERE aging_bucket IS NULL), 0) AS DECIMAL(28,2)) AS no_due_date,
  CAST(sum(amount_due) AS DECIMAL(28,2)) AS total_due,
  count(*) AS bill_count
FROM ({BILL_SETTLEMENT_REPORT_SQL}) GROUP BY org_id, vendor_id
"""

PAYABLES_BALANCE_GAP_SQL = f"""
SELECT s.bill_id, s.org_id, s.status, b.balance, s.amount_due, CAST(b.balance - s.amount_due AS DECIMAL(28,2)) AS gap
FROM ({BILL_SETTLEMENT_REPORT_SQL}) s JOIN {CURRENT_BILLS_SQL} b ON b.bill_id = s.bill_id
WHERE b.balance IS DISTINCT FROM s.amount_due
"""

PAYABLES_FROM_BALANCE_SQL = f"""
SELECT bill_id, org_id, vendor_id, vendor_name, status, due_date, total, balance AS amount_due,
  CAST(due_date - DATE '2025-09-30' AS INTEGER) AS days_to_due, {_DUE_BUCKET} AS aging_bucket
FROM {CURRENT_BILLS_SQL}
"""

BILLS_BY_VENDOR_AND_STATUS_SQL = f"""
SELECT * FROM ({BILL_SETTLEMENT_REPORT_SQL})
WHERE vendor_name IN ('Orvanel Millworks Supply LLC') AND status IN ('open', 'overdue', 'partially_paid')
"""

VENDOR_CREDIT_UTILIZATION_SQL = f"""
WITH lines AS ({BILL_CREDIT_LINES_SQL}),
applied AS (SELECT org_id, vendor_credit_id, sum(credit_amount) AS applied, count(DISTINCT bill_id) AS bill_count
            FROM lines GROUP BY 1, 2)
SELECT v.vendor_credit_id, v.org_id, v.vendor_id, v.status, v.total, v.balance,
  CAST(coalesce(a.applied, 0) AS DECIMAL(28,2)) AS applied,
  CAST(v.total - coalesce(a.applied, 0) AS DECIMAL(28,2)) AS unapplied,
  CAST(v.balance - (v.total - coalesce(a.applied, 0)) AS DECIMAL(28,2)) AS balance_gap,
  coalesce(a.bill_count, 0) AS bill_count
FROM vendor_credits v LEFT JOIN applied a ON a.org_id = v.org_id AND a.vendor_credit_id = v.vendor_credit_id
"""
