"""Jobs over general-ledger postings: report trees rolled up from postings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import rollup
from ledgerlens.operators.balance_sheet import comparison_dates
from ledgerlens.sources.tables import read_table


def _postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ledger_postings")


def rollup_pnl(spark: SparkSession, tables_dir: str, basis: str = "Accrual") -> DataFrame:
    """Monthly P&L trees per organization from ledger postings."""
    return rollup.rollup_pnl(_postings(spark, tables_dir), basis)


def rollup_balance_sheet(
    spark: SparkSession,
    tables_dir: str,
    basis: str = "Accrual",
    first: dt.date = dt.date(2023, 1, 31),
    last: dt.date = dt.date(2025, 12, 31),
) -> DataFrame:
    """Balance-sheet trees per organization at every month end from ledger postings."""
    return rollup.rollup_balance_sheet(_postings(spark, tables_dir), first, last, basis)


def pnl_rollup_trend(
    spark: SparkSession,
    tables_dir: str,
    basis: str = "Accrual",
    first_month: dt.date = dt.date(2023, 1, 1),
    last_month: dt.date = dt.date(2025, 12, 1),
) -> DataFrame:
    """Monthly net profit and revenue per organization from ledger postings."""
    return rollup.pnl_rollup_trend(_postings(spark, tables_dir), first_month, last_month, basis)


def balance_sheet_rollup_comparison(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = dt.date(2025, 12, 31),
    frequency: str = "Monthly",
    n: int = 3,
    basis: str = "Accrual",
) -> DataFrame:
    """Rolled-up balance sheet at ``as_of`` beside up to four earlier dates."""
    return rollup.balance_sheet_rollup_comparison(_postings(spark, tables_dir), comparison_dates(as_of, frequency, n), basis)


_BS = "(SELECT DISTINCT * FROM ledger_postings WHERE report_type = 'balance_sheet' AND basis = 'Accrual' AND len(name_path) >= 1)"
_PNL = ("(SELECT DISTINCT * FROM ledger_postings WHERE report_type = 'profit_and_loss' AND basis = 'Accrual' "
        "AND name_path[1] IN ('Operating Income', 'Cost of Goods Sold', 'Operating Expense', 'Non Operating Income', "
        "'Non Operating Expense'))")

BALANCE_SHEET_ROLLUP_COMPARISON_SQL = f"""
WITH d AS (SELECT * FROM (VALUES (0, DATE '2025-12-31'), (1, DATE '2025-11-30'), (2, DATE '2025-10-31'), (3, DATE '2025-09-30')) t(k, d)),
pre AS (SELECT p.org_id, p.name_path[1:L] AS node_path, p.date, p.amount FROM {_BS} p, range(1, 64) r(L) WHERE L <= len(p.name_path)),
v AS (SELECT pre.org_id, node_path, d.k, sum(amount) AS t FROM pre JOIN d ON pre.date <= d.d GROUP BY 1, 2, 3)
SELECT org_id, array_to_string(node_path, ' > ') AS account_path, CAST(len(node_path) - 1 AS INTEGER) AS depth,
  CAST(max(t) FILTER (WHERE k = 0) AS DECIMAL(28,2)) AS current,
  CAST(max(t) FILTER (WHERE k = 1) AS DECIMAL(28,2)) AS prev_1,
  CAST(max(t) FILTER (WHERE k = 2) AS DECIMAL(28,2)) AS prev_2,
  CAST(max(t) FILTER (WHERE k = 3) AS DECIMAL(28,2)) AS prev_3,
  CAST(NULL AS DECIMAL(28,2)) AS prev_4
FROM v GROUP BY org_id, node_path
"""

PNL_ROLLUP_TREND_SQL = f"""
WITH g AS (
  SELECT org_id, CAST(date_trunc('month', date) AS DATE) AS month,
    coalesce(sum(amount) FILTER (WHERE name_path[1] = 'Operating Income'), 0) AS oi,
    coalesce(sum(amount) FILTER (WHERE name_path[1] = 'Cost of Goods Sold'), 0) AS cogs,
    coalesce(sum(amount) FILTER (WHERE name_path[1] = 'Operating Expense'), 0) AS opex,
    coalesce(sum(amount) FILTER (WHERE name_path[1] = 'Non Operating Income'), 0) AS noi,
    coalesce(sum(amount) FILTER (WHERE name_path[1] = 'Non Operating Expense'), 0) AS noe
  FROM {_PNL} GROUP BY 1, 2),
months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(m)),
orgs AS (SELECT DISTINCT org_id FROM g)
SELECT o.org_id, 'Accrual' AS basis, m.month,
  CAST(coalesce(g.oi + g.noi, 0) AS DECIMAL(28,2)) AS revenue,
  CAST(coalesce(g.oi - g.cogs - g.opex + g.noi - g.noe, 0) AS DECIMAL(28,2)) AS net_profit
FROM orgs o CROSS JOIN months m LEFT JOIN g ON g.org_id = o.org_id AND g.month = m.month
"""

ROLLUP_BALANCE_SHEET_SQL = f"""
WITH ends AS (SELECT CAST(last_day(m) AS DATE) AS as_of FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(m)),
pre AS (SELECT p.org_id, p.name_path[1:L] AS node_path, L, len(p.name_path) AS n, p.date, p.amount, p.account_id
        FROM {_BS} p, range(1, 64) r(L) WHERE L <= len(p.name_path)),
v AS (SELECT pre.org_id, e.as_of, node_path, sum(amount) AS total, min(account_id) FILTER (WHERE L = n) AS account_id,
        bool_or(L < n) AS is_group
      FROM pre JOIN ends e ON pre.date <= e.as_of GROUP BY 1, 2, 3)
SELECT org_id, 'Accrual' AS basis, as_of AS from_date, as_of AS to_date,
  CAST(row_number() OVER (PARTITION BY org_id, as_of ORDER BY node_path) AS INTEGER) AS line_no,
  CAST(len(node_path) - 1 AS INTEGER) AS depth, node_path[len(node_path)] AS name,
  CAST(total AS DECIMAL(28,2)) AS total, is_group, account_id
FROM v
"""

ROLLUP_PNL_SQL = f"""
WITH pre AS (
  SELECT org_id, CAST(date_trunc('month', date) AS DATE) AS month, name_path[1:L] AS node_path, L,
         len(name_path) AS n, amount, account_id
  FROM {_PNL} p, range(1, 64) r(L) WHERE L <= len(p.name_path)),
nodes AS (
  SELECT org_id, month, node_path, sum(amount) AS total, min(account_id) FILTER (WHERE L = n) AS account_id,
         bool_or(L < n) AS has_child
  FROM pre GROUP BY 1, 2, 3),
layout AS (SELECT * FROM (VALUES ('Operating Income', 0, 0), ('Cost of Goods Sold', 0, 1), ('Operating Expense', 1, 0),
  ('Non Operating Income', 2, 0), ('Non Operating Expense', 2, 1)) t(g, sec, grp)),
trees AS (SELECT DISTINCT org_id, month FROM nodes),
grp AS (
  SELECT t.org_id, t.month, l.g, l.sec, l.grp, coalesce(n.total, 0) AS total, n.account_id
  FROM trees t CROSS JOIN layout l
  LEFT JOIN nodes n ON n.org_id = t.org_id AND n.month = t.month AND n.node_path = [l.g]),
w AS (
  SELECT org_id, month,
    sum(total) FILTER (WHERE g = 'Operating Income') AS oi, sum(total) FILTER (WHERE g = 'Cost of Goods Sold') AS cogs,
    sum(total) FILTER (WHERE g = 'Operating Expense') AS opex, sum(total) FILTER (WHERE g = 'Non Operating Income') AS noi,
    sum(total) FILTER (WHERE g = 'Non Operating Expense') AS noe
  FROM grp GROUP BY 1, 2),
tree AS (
  SELECT org_id, month, 'Gross Profit' AS name, 0 AS sec, -1 AS grp, CAST([] AS VARCHAR[]) AS node_path, oi - cogs AS total,
         true AS is_group, CAST(NULL AS BIGINT) AS account_id, 0 AS depth FROM w
  UNION ALL SELECT org_id, month, 'Operating Profit', 1, -1, CAST([] AS VARCHAR[]), oi - cogs - opex, true, NULL, 0 FROM w
  UNION ALL SELECT org_id, month, 'Net Profit/Loss', 2, -1, CAST([] AS VARCHAR[]), oi - cogs - opex + noi - noe, true, NULL, 0 FROM w
  UNION ALL SELECT org_id, month, g, sec, grp, [g], total, true, account_id, 1 FROM grp
  UNION ALL SELECT n.org_id, n.month, n.node_path[len(n.node_path)], l.sec, l.grp, n.node_path, n.total, n.has_child,
         n.account_id, len(n.node_path) FROM nodes n JOIN layout l ON l.g = n.node_path[1] WHERE len(n.node_path) >= 2)
SELECT org_id, 'Accrual' AS basis, month AS from_date, CAST(last_day(month) AS DATE) AS to_date,
  CAST(row_number() OVER (PARTITION BY org_id, month ORDER BY sec, grp, node_path) AS INTEGER) AS line_no,
  CAST(depth AS INTEGER) AS depth, name, CAST(total AS DECIMAL(28,2)) AS total, is_group, account_id
FROM tree
"""
