"""What the next synchronization has to fetch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import report_tree as rt
from ledgerlens.sources.tables import read_table

#: Per kind of item: the table that holds it, its id there, and the columns of other tables that name one.
NAMED = {
    "invoice": ("invoices", "invoice_id", [("customer_payments", "invoice_id"), ("credit_notes", "invoice_id")]),
    "bill": ("bills", "bill_id", [("vendor_payments", "bill_id"), ("credit_applications", "bill_id")]),
    "vendor_credit": ("vendor_credits", "vendor_credit_id", [("credit_applications", "vendor_credit_id")]),
    "account": ("chart_of_accounts", "account_id", [("expenses", "account_id"), ("ledger_postings", "account_id"), ("chart_of_accounts", "parent_account_id")]),
}
ITEM = ["org_id", "item_type", "item_id"]


def missing_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items that landed rows of an organization name but that are not among its own, and how many rows name each.

    Exact repeats of a row count once; a 64-bit hash of the whole row stands for it, so wide rows are not shuffled.
    """

    def items(table: str, column: str, kind: str, *more: F.Column) -> DataFrame:
        rows = read_table(spark, tables_dir, table)
        named = rows.select("org_id", F.lit(kind).alias("item_type"), F.col(column).alias("item_id"), *more, *([F.xxhash64(F.lit(table), *rows.columns).alias("row")] if more else []))
        return named.filter("org_id IS NOT NULL AND item_id IS NOT NULL").distinct()

    naming = own = None
    for kind, (table, key, sources) in NAMED.items():
        landed = items(table, key, kind)
        own = landed if own is None else own.unionByName(landed)
        for source, column in sources:
            found = items(source, column, kind, F.lit(source).alias("source"))
            naming = found if naming is None else naming.unionByName(found)
    return naming.groupBy(*ITEM).agg(F.count(F.lit(1)).alias("named_by")).join(own, ITEM, "left_anti")


def missing_reports(spark: SparkSession, tables_dir: str, last_month: dt.date) -> DataFrame:
    """Monthly reports without a usable response, from the first month of each organization, report type and basis on."""
    series = ["org_id", "report_type", "basis"]
    docs = read_table(spark, tables_dir, "report_documents").filter(F.col("report_type").isin("profit_and_loss", "balance_sheet"))
    first = docs.groupBy(*series).agg(F.trunc(F.min("to_date"), "month").alias("first")).filter(F.col("first") <= F.lit(last_month))
    months = first.select(*series, F.explode(F.sequence("first", F.lit(last_month), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    end = F.last_day("month")
    begin = F.when(F.col("report_type") == "profit_and_loss", F.col("month")).otherwise(end)
    wanted = months.select(*series, begin.alias("from_date"), end.alias("to_date"))
    # Only responses for a whole month's period are parsed.
    month_start = F.when(F.col("report_type") == "profit_and_loss", F.trunc("to_date", "month")).otherwise(F.col("to_date"))
    monthly = docs.filter((F.col("to_date") == F.last_day("to_date")) & (F.col("from_date") == month_start))
    usable = rt.parse_envelopes(rt.spread_by_report(monthly)).filter("usable").select(*series, "from_date", "to_date").distinct()
    same = [F.col(f"w.{c}").eqNullSafe(F.col(f"u.{c}")) for c in (*series, "from_date", "to_date")]
    return wanted.alias("w").join(usable.alias("u"), same, "left_anti")


def fetch_backlog(spark: SparkSession, tables_dir: str, last_month: dt.date = dt.date(2025, 12, 1)) -> DataFrame:
    """Documents and accounts that landed rows name but that never landed, and monthly reports missing or failed up to ``last_month``."""
    none = lambda kind: F.lit(None).cast(kind)
    last_month = last_month.replace(day=1)
    records = missing_records(spark, tables_dir).select(*ITEM, "named_by", none("string").alias("basis"), none("date").alias("from_date"), none("date").alias("to_date"))
    reports = missing_reports(spark, tables_dir, last_month)
    return records.unionByName(
        reports.select("org_id", F.col("report_type").alias("item_type"), none("long").alias("item_id"), none("long").alias("named_by"), "basis", "from_date", "to_date")
    )


_NAMING = " UNION ALL ".join(
    f"SELECT org_id, '{kind}' AS item_type, {column} AS item_id FROM (SELECT DISTINCT * FROM {source})" for kind, (_, _, sources) in NAMED.items() for source, column in sources
)
_OWN = " UNION ALL ".join(f"SELECT org_id, '{kind}' AS item_type, {key} AS item_id FROM {table}" for kind, (table, key, _) in NAMED.items())
FETCH_BACKLOG_SQL = f"""
WITH r AS (SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM report_documents WHERE report_type IN ('profit_and_loss', 'balance_sheet')),
usable AS (SELECT * FROM r WHERE json_type(j) = 'OBJECT' AND TRY_CAST(json_extract_string(j, '$.code') AS DOUBLE) = 0 AND json_type(json_extract(j, '$.' || report_type)) = 'ARRAY'),
series AS (SELECT org_id, report_type, basis, date_trunc('month', min(to_date)) AS first FROM r GROUP BY ALL),
wanted AS (
  SELECT org_id, report_type, basis, CAST(if(report_type = 'profit_and_loss', m, last_day(m)) AS DATE) AS from_date, CAST(last_day(m) AS DATE) AS to_date
  FROM series, range(DATE '2000-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(m) WHERE m >= first)
SELECT org_id, item_type, item_id, count(*) AS named_by, CAST(NULL AS VARCHAR) AS basis, CAST(NULL AS DATE) AS from_date, CAST(NULL AS DATE) AS to_date
FROM ({_NAMING}) n WHERE item_id IS NOT NULL AND org_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ({_OWN}) o WHERE o.org_id = n.org_id AND o.item_type = n.item_type AND o.item_id = n.item_id) GROUP BY ALL
UNION ALL SELECT org_id, report_type, NULL, NULL, basis, from_date, to_date FROM wanted w
WHERE NOT EXISTS (SELECT 1 FROM usable u WHERE u.org_id = w.org_id AND u.report_type = w.report_type AND u.basis IS NOT DISTINCT FROM w.basis AND u.from_date = w.from_date AND u.to_date = w.to_date)
"""
