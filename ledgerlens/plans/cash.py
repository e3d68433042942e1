"""The cash flow statement."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.rollup import pnl_rollup_trend
from ledgerlens.operators.statements import MONEY_SUM
from ledgerlens.plans.ledger import PNL_ROLLUP_TREND_SQL
from ledgerlens.sources.tables import read_table
from ledgerlens.sources.writers import write_csv

#: Account types that hold cash, and the section that other types' changes belong to.
CASH_TYPES = ("cash", "bank")
SECTIONS = {"investing": ("fixed_asset",), "financing": ("long_term_liability", "equity")}


def cash_flow_statement(
    spark: SparkSession, tables_dir: str, basis: str = "Accrual", first_month: dt.date = dt.date(2023, 1, 1), last_month: dt.date = dt.date(2025, 12, 1)
) -> DataFrame:
    """Each organization's monthly way from opening to closing cash, derived from its general ledger.

    Profit and the changes of all other balance-sheet accounts explain the change of cash; what they don't is
    ``unexplained``, since postings need not balance. Postings are summed by account and month before they meet the accounts.
    """
    postings = read_table(spark, tables_dir, "ledger_postings")
    chosen = postings.filter(F.col("basis") == basis)
    columns = ["posting_id", "org_id", "account_id", "date", "amount", "name_path"]
    sheet = chosen.filter("report_type = 'balance_sheet' AND date IS NOT NULL").select(*columns).distinct()
    before = F.lit(first_month) - F.expr("INTERVAL 1 MONTH")  # all earlier postings count as this month's
    month = F.greatest(F.trunc("date", "month"), before.cast("date")).alias("month")
    asset = F.coalesce(F.get("name_path", F.lit(0)) == "Assets", F.lit(False)).alias("asset")
    sums = sheet.groupBy("org_id", "account_id", month, asset).agg(F.sum("amount").alias("amount")).filter(F.col("month") <= F.lit(last_month))
    types = read_table(spark, tables_dir, "chart_of_accounts").groupBy("org_id", "account_id").agg(F.max("account_type").alias("account_type"))

    kind = F.when(F.col("account_type").isin(*CASH_TYPES), "cash")
    for name, members in SECTIONS.items():
        kind = kind.when(F.col("account_type").isin(*members), name)
    typed = sums.join(types, ["org_id", "account_id"], "left").withColumn("section", kind.otherwise("working_capital"))
    change = F.when((F.col("section") != "cash") & F.col("asset"), -F.col("amount")).otherwise(F.col("amount"))
    sections = ["cash", "working_capital", *SECTIONS]
    flows = typed.groupBy("org_id", "month").agg(*(F.sum(F.when(F.col("section") == s, change)).alias(s) for s in sections))

    months = F.explode(F.sequence(before.cast("date"), F.lit(last_month), F.expr("INTERVAL 1 MONTH"))).alias("month")
    profit = pnl_rollup_trend(postings, first_month, last_month, basis).select("org_id", "month", "net_profit")
    every = chosen.select("org_id").distinct().select("org_id", months)
    rows = every.join(flows, ["org_id", "month"], "left").join(profit, ["org_id", "month"], "left").fillna(0)
    closing = F.sum("cash").over(Window.partitionBy("org_id").orderBy("month"))
    explained = F.col("net_profit") + F.col("working_capital") + F.col("investing") + F.col("financing")
    rows = rows.withColumn("closing_cash", closing).withColumn("opening_cash", F.col("closing_cash") - F.col("cash")).withColumn("unexplained", F.col("cash") - explained)
    money = ["opening_cash", "net_profit", "working_capital", "investing", "financing", "closing_cash", "unexplained"]
    return rows.filter(F.col("month") >= F.lit(first_month)).select("org_id", "month", *(F.col(c).cast(MONEY_SUM).alias(c) for c in money))


def export_cash_flow_csv(spark: SparkSession, tables_dir: str, out_dir: str, basis: str = "Accrual") -> str:
    """The cash flow statement as CSV per organization."""
    headers = {
        "month": "Month", "opening_cash": "Opening Cash", "net_profit": "Net Profit", "working_capital": "Working Capital",
        "investing": "Investing", "financing": "Financing", "closing_cash": "Closing Cash", "unexplained": "Unexplained",
    }
    return write_csv(cash_flow_statement(spark, tables_dir, basis), out_dir, headers, ["org_id"], ["month"])


CASH_FLOW_STATEMENT_SQL = f"""
WITH p AS (
  SELECT l.org_id, l.date, l.amount, coalesce(l.name_path[1] = 'Assets', false) AS asset, coalesce(a.account_type, '') AS t
  FROM (SELECT DISTINCT * FROM ledger_postings WHERE basis = 'Accrual' AND report_type = 'balance_sheet') l
  LEFT JOIN (SELECT DISTINCT org_id, account_id, account_type FROM chart_of_accounts) a ON a.org_id = l.org_id AND a.account_id = l.account_id),
m AS (SELECT org_id, CAST(m AS DATE) AS month FROM (SELECT DISTINCT org_id FROM ledger_postings WHERE basis = 'Accrual'), range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) r(m)),
s AS (
  SELECT m.org_id, m.month,
    coalesce(sum(amount) FILTER (t IN ('cash', 'bank') AND date < month), 0) AS opening,
    coalesce(sum(amount) FILTER (t IN ('cash', 'bank')), 0) AS closing,
    coalesce(sum(if(asset, -amount, amount)) FILTER (t = 'fixed_asset' AND date >= month), 0) AS investing,
    coalesce(sum(if(asset, -amount, amount)) FILTER (t IN ('long_term_liability', 'equity') AND date >= month), 0) AS financing,
    coalesce(sum(if(asset, -amount, amount)) FILTER (t NOT IN ('cash', 'bank', 'fixed_asset', 'long_term_liability', 'equity') AND date >= month), 0) AS working
  FROM m LEFT JOIN p ON p.org_id = m.org_id AND p.date <= last_day(m.month) GROUP BY m.org_id, m.month),
n AS ({PNL_ROLLUP_TREND_SQL})
SELECT s.org_id, s.month, CAST(opening AS DECIMAL(28,2)), CAST(coalesce(net_profit, 0) AS DECIMAL(28,2)), CAST(working AS DECIMAL(28,2)), CAST(investing AS DECIMAL(28,2)),
  CAST(financing AS DECIMAL(28,2)), CAST(closing AS DECIMAL(28,2)), CAST(closing - opening - coalesce(net_profit, 0) - working - investing - financing AS DECIMAL(28,2))
FROM s LEFT JOIN n ON n.org_id = s.org_id AND n.month = s.month
"""
