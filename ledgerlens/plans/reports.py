"""Jobs over landed report responses: validation, node table, P&L and balance-sheet reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import balance_sheet as bs
from ledgerlens.operators import pnl
from ledgerlens.operators import report_tree as rt
from ledgerlens.operators.reconciliation import reconcile
from ledgerlens.session import task_count
from ledgerlens.sources.tables import read_table

YEAR_END_2025 = dt.date(2025, 12, 31)


def envelopes(spark: SparkSession, tables_dir: str, wanted: str | None = None) -> DataFrame:
    """Landed responses, parsed and validated.

    ``wanted`` is an SQL condition on the columns of the report key. It selects whole reports with
    all their fetches, so it is applied before any body is read.
    """
    docs = read_table(spark, tables_dir, "report_documents")
    return rt.parse_envelopes(docs if wanted is None else docs.filter(wanted))


PNL = "report_type = 'profit_and_loss'"


def _sheets(dates: list[dt.date]) -> str:
    days = ", ".join(f"DATE'{d}'" for d in dates)
    return f"report_type = 'balance_sheet' AND basis = 'Accrual' AND to_date IN ({days})"


def report_nodes(spark: SparkSession, tables_dir: str, wanted: str | None = None) -> DataFrame:
    """Node table of the current reports, with the internal ``path`` column."""
    return rt.report_nodes(envelopes(spark, tables_dir, wanted))


def report_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed response: parsed, success, message and number of sections."""
    return rt.report_status(envelopes(spark, tables_dir))


def report_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current reports with the metadata of their page context."""
    return rt.report_catalog(envelopes(spark, tables_dir))


def report_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sections whose totals changed between the two latest good fetches of a report."""
    return rt.report_restatements(envelopes(spark, tables_dir))


def period_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start of 'Today', 'This Week' (Monday), 'This Month' and 'This Year' for every report date."""
    dates = read_table(spark, tables_dir, "report_documents").select(F.col("to_date").alias("ref_date")).distinct()
    d = F.col("ref_date")
    items = F.array(
        F.struct(F.lit("Today").alias("period"), d.alias("start_date")),
        F.struct(F.lit("This Week").alias("period"), F.trunc(d, "week").alias("start_date")),
        F.struct(F.lit("This Month").alias("period"), F.trunc(d, "month").alias("start_date")),
        F.struct(F.lit("This Year").alias("period"), F.trunc(d, "year").alias("start_date")),
    )
    return dates.select("ref_date", F.inline(items))


def _pnl_inputs(spark, tables_dir):
    current = rt.current_sections(envelopes(spark, tables_dir, PNL))
    return current.select(*rt.REPORT_COLUMNS), rt.nodes_of_current(current)


def pnl_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit lines (last match), revenue, expenses and margins per P&L report."""
    return pnl.pnl_metrics(*_pnl_inputs(spark, tables_dir))


def margin_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross, operating and net margin of each P&L report as three rows."""
    return pnl.margin_table(pnl_metrics(spark, tables_dir))


def expense_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Income, expenses and the expense-to-income ratio per P&L report."""
    return pnl.expense_ratio(*_pnl_inputs(spark, tables_dir))


def pnl_headline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline profit lines (first match) and expense groups per P&L report."""
    return pnl.pnl_headline(*_pnl_inputs(spark, tables_dir))


def net_profit_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net profit, its sign and a symmetric display bound per P&L report."""
    return pnl.net_profit_band(pnl_headline(spark, tables_dir))


def net_profit_trend(
    spark: SparkSession,
    tables_dir: str,
    first_month: dt.date = dt.date(2023, 1, 1),
    last_month: dt.date = dt.date(2025, 12, 1),
) -> DataFrame:
    """Monthly net profit per organization and basis from monthly P&L reports."""
    return pnl.net_profit_trend(pnl_headline(spark, tables_dir), first_month, last_month)


def pnl_waterfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Waterfall steps per P&L report."""
    return pnl.pnl_waterfall(*_pnl_inputs(spark, tables_dir))


def expense_breakdown(spark: SparkSession, tables_dir: str, parent_depth: int = 1) -> DataFrame:
    """Positive children of expense nodes with their share of the report's expense total."""
    return pnl.expense_breakdown(report_nodes(spark, tables_dir, PNL), parent_depth)


def section_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sections of each P&L report with total and class."""
    return pnl.section_summary(report_nodes(spark, tables_dir, PNL))


def pnl_analysis_report(
    spark: SparkSession, tables_dir: str, first: dt.date | None = None, last: dt.date | None = None
) -> DataFrame:
    """Indented, formatted P&L statements (sections, accounts, sub-accounts).

    With ``first``/``last``, only reports whose period lies within them; by
    default every period. Failed or empty responses give no statement; they
    are listed by :func:`report_status`.
    """
    wanted = PNL
    if first is not None:
        wanted += f" AND from_date >= DATE'{first}'"
    if last is not None:
        wanted += f" AND to_date <= DATE'{last}'"
    return pnl.pnl_statement(report_nodes(spark, tables_dir, wanted))


def pnl_two_level_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each P&L section after its direct children, amounts in the first-total column."""
    return pnl.pnl_two_level(report_nodes(spark, tables_dir, PNL))


def non_zero_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current report trees without zero-total account leaves."""
    return pnl.non_zero_accounts(report_nodes(spark, tables_dir))


def flat_balance_sheet_report(spark: SparkSession, tables_dir: str, as_of: dt.date = YEAR_END_2025) -> DataFrame:
    """Each organization's Accrual balance sheet at ``as_of`` as account and balance rows."""
    return bs.flat_balance_sheet(bs.sheets_at(report_nodes(spark, tables_dir, _sheets([as_of])), [as_of]))


def tiered_balance_sheet_report(spark: SparkSession, tables_dir: str, as_of: dt.date = YEAR_END_2025) -> DataFrame:
    """Balance sheets at ``as_of`` in grand/sub/first total columns, Other Current Assets promoted."""
    sheets = bs.sheets_at(report_nodes(spark, tables_dir, _sheets([as_of])), [as_of])
    return bs.tiered_balance_sheet(bs.promote_subtree(sheets))


def balance_sheet_comparison_report(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = YEAR_END_2025,
    frequency: str = "Monthly",
    n: int = 3,
) -> DataFrame:
    """Balance sheet at ``as_of`` beside up to four earlier sheets, one column per period."""
    dates = bs.comparison_dates(as_of, frequency, n)
    return bs.balance_sheet_comparison(sheet_nodes(spark, tables_dir, dates), dates)


def sheet_nodes(spark: SparkSession, tables_dir: str, dates: list[dt.date]) -> DataFrame:
    """Nodes of the current Accrual balance sheets at ``dates``."""
    return bs.sheets_at(report_nodes(spark, tables_dir, _sheets(dates)), dates)


def pnl_comparison_report(spark: SparkSession, tables_dir: str, month: dt.date = dt.date(2025, 12, 1)) -> DataFrame:
    """Each account's monthly result beside the month before, the same month last year and both years to date."""
    month = month.replace(day=1)
    days = ", ".join(f"DATE'{d}'" for d in pnl.compared_months(month))
    current = rt.current_sections(envelopes(spark, tables_dir, f"{PNL} AND from_date IN ({days}) AND to_date = last_day(from_date)"))
    return pnl.compare_months(current.select(*rt.REPORT_COLUMNS), rt.nodes_of_current(current), month)


def report_ledger_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose totals differ between a current report and the general ledger."""
    kinds = "report_type IN ('profit_and_loss', 'balance_sheet')"
    current = rt.current_sections(envelopes(spark, tables_dir, kinds))
    landed = read_table(spark, tables_dir, "ledger_postings")
    tasks = task_count(spark, landed.count() + 100 * current.count())  # a report has some hundred accounts
    columns = ["posting_id", "org_id", "report_type", "basis", "date", "name_path", "amount"]
    postings = landed.filter(kinds).select(*columns).repartition(tasks, "posting_id").distinct()
    return reconcile(current.select(*rt.REPORT_COLUMNS), rt.nodes_of_current(current), postings, tasks)


PERIOD_STARTS_SQL = """
SELECT ref_date, period, start_date FROM (SELECT DISTINCT to_date AS ref_date FROM report_documents) d,
LATERAL (VALUES ('Today', ref_date), ('This Week', CAST(date_trunc('week', ref_date) AS DATE)),
                ('This Month', CAST(date_trunc('month', ref_date) AS DATE)),
                ('This Year', CAST(date_trunc('year', ref_date) AS DATE))) p(period, start_date)
"""


# Node table of the current reports in DuckDB SQL: a recursive walk over the JSON
# bodies, numbered in pre-order. The queries below select from "nodes".
_NODES_CTE = """
WITH RECURSIVE env AS (
  SELECT report_id, org_id, report_type, basis, from_date, to_date, fetched_time,
         CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j
  FROM report_documents
), ok AS (
  SELECT *, json_extract(j, '$.' || report_type) AS secs FROM env
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
    AND TRY_CAST(json_extract_string(j, '$.code') AS BIGINT) = 0
    AND json_type(json_extract(j, '$.' || report_type)) = 'ARRAY'
), cur AS (
  SELECT * FROM ok QUALIFY row_number() OVER (
    PARTITION BY org_id, report_type, basis, from_date, to_date ORDER BY fetched_time DESC, report_id DESC) = 1
), walk(report_id, path, depth, n) AS (
  SELECT report_id, [CAST(i AS INTEGER)], 0, json_extract(secs, '$[' || i || ']')
  FROM cur, range(0, CAST(json_array_length(secs) AS BIGINT)) r(i)
  UNION ALL
  SELECT w.report_id, list_append(w.path, CAST(i AS INTEGER)), w.depth + 1,
         json_extract(w.n, '$.account_transactions[' || i || ']')
  FROM walk w, range(0, CASE WHEN json_type(json_extract(w.n, '$.account_transactions')) = 'ARRAY'
                             THEN CAST(json_array_length(json_extract(w.n, '$.account_transactions')) AS BIGINT) ELSE 0 END) r(i)
), flat AS (
  SELECT w.report_id, w.path, w.depth,
    json_extract_string(w.n, '$.name') AS name,
    json_extract_string(w.n, '$.total_label') AS total_label,
    TRY_CAST(json_extract_string(w.n, '$.total') AS DECIMAL(18,2)) AS total,
    json_extract_string(w.n, '$.account_id') AS account_id,
    CASE WHEN json_type(json_extract(w.n, '$.account_transactions')) = 'ARRAY'
         THEN json_array_length(json_extract(w.n, '$.account_transactions')) ELSE 0 END > 0 AS is_group,
    CAST(row_number() OVER (PARTITION BY w.report_id ORDER BY w.path) AS INTEGER) AS line_no
  FROM walk w
),
nodes AS (
SELECT c.report_id, c.org_id, c.report_type, c.basis, c.from_date, c.to_date, f.line_no, p.line_no AS parent_line_no,
  f.depth, f.name, f.total_label, coalesce(nullif(f.name, ''), nullif(f.total_label, '')) AS label, f.total, f.is_group, f.account_id
FROM flat f JOIN cur c USING (report_id)
LEFT JOIN flat p ON p.report_id = f.report_id AND p.path = f.path[1:len(f.path) - 1] AND len(f.path) > 1
)"""

_PNL = "(SELECT *, coalesce(name, '') AS nm, coalesce(total, 0) AS t FROM nodes WHERE report_type = 'profit_and_loss')"
_PNL_REPORTS = "(SELECT report_id, org_id, basis, from_date, to_date FROM cur WHERE report_type = 'profit_and_loss')"


def _with_nodes(select: str) -> str:
    return _NODES_CTE + "\n" + select


REPORT_NODES_SQL = _with_nodes("SELECT * FROM nodes")

_METRICS_CTES = f""", m AS (
  SELECT r.report_id, r.org_id, r.basis, r.from_date, r.to_date,
    CAST(coalesce(max_by(n.t, n.line_no) FILTER (WHERE n.depth = 0 AND n.nm = 'Gross Profit'), 0) AS DECIMAL(18,2)) AS gross_profit,
    CAST(coalesce(max_by(n.t, n.line_no) FILTER (WHERE n.depth = 0 AND n.nm = 'Operating Profit'), 0) AS DECIMAL(18,2)) AS operating_profit,
    CAST(coalesce(max_by(n.t, n.line_no) FILTER (WHERE n.depth = 0 AND n.nm = 'Net Profit/Loss'), 0) AS DECIMAL(18,2)) AS net_profit,
    CAST(coalesce(sum(n.t) FILTER (WHERE n.depth = 1 AND n.nm LIKE '%Income%'), 0) AS DECIMAL(28,2)) AS total_revenue,
    CAST(coalesce(sum(n.t) FILTER (WHERE n.depth = 1 AND n.nm NOT LIKE '%Income%'
         AND (n.nm LIKE '%Expense%' OR n.nm LIKE '%Cost%')), 0) AS DECIMAL(28,2)) AS total_expenses
  FROM {_PNL_REPORTS} r LEFT JOIN {_PNL} n ON n.report_id = r.report_id
  GROUP BY ALL),
metrics AS (
  SELECT *,
    CASE WHEN total_revenue > 0 THEN CAST(gross_profit AS DOUBLE) * 100 / CAST(total_revenue AS DOUBLE) ELSE 0.0 END AS gross_margin,
    CASE WHEN total_revenue > 0 THEN CAST(operating_profit AS DOUBLE) * 100 / CAST(total_revenue AS DOUBLE) ELSE 0.0 END AS operating_margin,
    CASE WHEN total_revenue > 0 THEN CAST(net_profit AS DOUBLE) * 100 / CAST(total_revenue AS DOUBLE) ELSE 0.0 END AS net_margin
  FROM m)
"""

PNL_METRICS_SQL = _with_nodes(_METRICS_CTES + "SELECT * FROM metrics")

MARGIN_TABLE_SQL = _with_nodes(_METRICS_CTES + """
SELECT x.report_id, x.org_id, v.line_no, v.margin_type, v.percentage FROM metrics x,
LATERAL (VALUES (1, 'Gross Margin', x.gross_margin), (2, 'Operating Margin', x.operating_margin),
                (3, 'Net Margin', x.net_margin)) v(line_no, margin_type, percentage)
""")

_HEADLINE_CTE = f""", headline AS (
  SELECT r.report_id, r.org_id, r.basis, r.from_date, r.to_date,
    CAST(coalesce(min_by(n.t, n.line_no) FILTER (WHERE n.depth = 0 AND n.nm = 'Gross Profit'), 0) AS DECIMAL(18,2)) AS gross_profit,
    CAST(coalesce(min_by(n.t, n.line_no) FILTER (WHERE n.depth = 0 AND n.nm = 'Operating Profit'), 0) AS DECIMAL(18,2)) AS operating_profit,
    CAST(coalesce(min_by(n.t, n.line_no) FILTER (WHERE n.depth = 0 AND n.nm = 'Net Profit/Loss'), 0) AS DECIMAL(18,2)) AS net_profit,
    CAST(coalesce(sum(n.t) FILTER (WHERE n.depth = 1 AND n.nm LIKE '%Expense%'), 0) AS DECIMAL(28,2)) AS total_expenses
  FROM {_PNL_REPORTS} r LEFT JOIN {_PNL} n ON n.report_id = r.report_id
  GROUP BY ALL)
"""

PNL_HEADLINE_SQL = _with_nodes(_HEADLINE_CTE + "SELECT * FROM headline")

EXPENSE_RATIO_SQL = _with_nodes(f""", e AS (
  SELECT r.report_id, r.org_id, r.basis, r.from_date, r.to_date,
    CAST(coalesce(sum(n.t) FILTER (WHERE n.depth = 1 AND n.nm LIKE '%Income%'), 0) AS DECIMAL(28,2)) AS total_income,
    CAST(coalesce(sum(n.t) FILTER (WHERE n.depth = 1 AND (n.nm LIKE '%Expense%' OR n.nm LIKE '%Cost%')), 0) AS DECIMAL(28,2)) AS total_expenses
  FROM {_PNL_REPORTS} r LEFT JOIN {_PNL} n ON n.report_id = r.report_id
  GROUP BY ALL)
SELECT *, CASE WHEN total_income > 0 THEN CAST(total_expenses AS DOUBLE) * 100 / CAST(total_income AS DOUBLE) END AS expense_ratio,
  CASE WHEN total_income > 0
       THEN CAST(round_even(CAST(CAST(total_expenses AS DOUBLE) * 100 / CAST(total_income AS DOUBLE) AS DECIMAL(38,10)), 1) AS VARCHAR) || '%'
       ELSE 'N/A' END AS ratio_label
FROM e
""")

SECTION_SUMMARY_SQL = _with_nodes(f"""
SELECT report_id, org_id, basis, from_date, to_date, line_no, nm AS section_name, t AS total,
  CASE WHEN nm LIKE '%Profit%' OR nm LIKE '%Income%' THEN 'positive'
       WHEN nm LIKE '%Loss%' OR nm LIKE '%Expense%' THEN 'negative' ELSE 'neutral' END AS class
FROM {_PNL} WHERE depth = 0
""")

PNL_TWO_LEVEL_REPORT_SQL = _with_nodes(""", two AS (SELECT *, CASE WHEN depth = 0 THEN list_append(path_key, 2147483647) ELSE path_key END AS k FROM (
  SELECT n.*, f.path AS path_key FROM nodes n JOIN flat f ON f.report_id = n.report_id AND f.line_no = n.line_no
  WHERE n.report_type = 'profit_and_loss' AND n.depth <= 1))
SELECT report_id, org_id, from_date, to_date,
  CAST(row_number() OVER (PARTITION BY report_id ORDER BY k) AS INTEGER) AS row_no,
  name AS account, CAST(coalesce(total, 0) AS DECIMAL(18,2)) AS first_total,
  CAST(NULL AS DECIMAL(18,2)) AS sub_total, CAST(NULL AS DECIMAL(18,2)) AS grand_total
FROM two
""")

NON_ZERO_ACCOUNTS_SQL = _with_nodes("""
SELECT report_id, org_id, line_no, depth, label, total, is_group FROM nodes
WHERE NOT (NOT is_group AND account_id IS NOT NULL AND coalesce(total, 0) = 0)
""")

EXPENSE_BREAKDOWN_SQL = _with_nodes(f""", kids AS (
  SELECT c.* FROM {_PNL} c JOIN {_PNL} p ON p.report_id = c.report_id AND p.line_no = c.parent_line_no
  WHERE p.depth = 1 AND p.nm LIKE '%Expense%' AND c.depth = 2 AND c.t > 0)
SELECT report_id, org_id, basis, from_date, to_date, line_no, coalesce(name, 'Unknown') AS name, t AS total,
  CAST(t AS DOUBLE) / sum(CAST(t AS DOUBLE)) OVER (PARTITION BY report_id) AS share
FROM kids
""")

FLAT_BALANCE_SHEET_REPORT_SQL = _with_nodes("""
SELECT org_id, CAST(row_number() OVER (PARTITION BY org_id ORDER BY to_date, from_date, report_id, line_no) AS INTEGER) AS row_no,
  label AS account, depth, CAST(coalesce(total, 0) AS DECIMAL(18,2)) AS balance
FROM nodes WHERE report_type = 'balance_sheet' AND basis = 'Accrual' AND to_date = DATE '2025-12-31' AND label IS NOT NULL
""")

NET_PROFIT_TREND_SQL = _with_nodes(_HEADLINE_CTE + """,
months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(m)),
keys AS (SELECT DISTINCT org_id, basis FROM headline),
monthly AS (SELECT org_id, basis, from_date AS month, net_profit FROM headline
            WHERE date_trunc('month', from_date) = from_date AND last_day(from_date) = to_date)
SELECT k.org_id, k.basis, m.month, CAST(coalesce(x.net_profit, 0) AS DECIMAL(18,2)) AS net_profit,
  x.net_profit IS NOT NULL AS has_report
FROM keys k CROSS JOIN months m LEFT JOIN monthly x ON x.org_id = k.org_id AND x.basis = k.basis AND x.month = m.month
""")

REPORT_STATUS_SQL = """
WITH e AS (SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM report_documents),
f AS (SELECT *, coalesce(j IS NOT NULL AND json_type(j) = 'OBJECT', false) AS parsed,
        coalesce(TRY_CAST(json_extract_string(j, '$.code') AS BIGINT) = 0, false) AS code_ok FROM e)
SELECT report_id, org_id, report_type, basis, from_date, to_date, fetched_time, parsed,
  parsed AND code_ok AS success,
  CASE WHEN parsed AND NOT code_ok THEN coalesce(json_extract_string(j, '$.message'), 'Unknown error') END AS message,
  CASE WHEN parsed THEN CAST(CASE WHEN json_type(json_extract(j, '$.' || report_type)) = 'ARRAY'
       THEN json_array_length(json_extract(j, '$.' || report_type)) ELSE 0 END AS INTEGER) END AS section_count,
  coalesce(section_count > 0, false) AS has_sections
FROM f
"""

REPORT_CATALOG_SQL = _with_nodes("""
SELECT report_id, org_id, report_type, basis, from_date, to_date, fetched_time,
  json_extract_string(j, '$.page_context.report_basis') AS ctx_report_basis,
  json_extract_string(j, '$.page_context.report_type') AS ctx_report_type,
  json_extract_string(j, '$.page_context.from_date') AS ctx_from_date,
  json_extract_string(j, '$.page_context.to_date') AS ctx_to_date,
  json_extract_string(j, '$.page_context.applied_filter') AS applied_filter,
  json_extract_string(j, '$.page_context.show_rows') AS show_rows,
  json_extract_string(j, '$.page_context.sort_column') AS sort_column,
  json_extract_string(j, '$.page_context.sort_order') AS sort_order
FROM cur
""")

NET_PROFIT_BAND_SQL = _with_nodes(_HEADLINE_CTE + """
SELECT report_id, org_id, basis, from_date, to_date, net_profit, CAST(sign(net_profit) AS INTEGER) AS side,
  CAST(greatest(abs(net_profit) * 1.2, 100000) AS DECIMAL(30,3)) AS bound
FROM headline
""")

PNL_WATERFALL_SQL = _with_nodes(f""", steps AS (
  SELECT report_id, 0 AS ord, 'Revenue' AS step_name, sum(t) AS amount FROM {_PNL}
  WHERE depth = 1 AND nm LIKE '%Income%' GROUP BY report_id HAVING sum(t) > 0
  UNION ALL
  SELECT report_id, line_no, nm, -t FROM {_PNL}
  WHERE depth = 1 AND (nm LIKE '%Expense%' OR nm LIKE '%Cost%') AND t > 0),
rel AS (
  SELECT report_id, CAST(row_number() OVER (PARTITION BY report_id ORDER BY ord) AS INTEGER) AS step_no, step_name,
    CAST(amount AS DECIMAL(28,2)) AS amount, 'relative' AS kind,
    CAST(sum(amount) OVER (PARTITION BY report_id ORDER BY ord ROWS UNBOUNDED PRECEDING) AS DECIMAL(28,2)) AS running_total
  FROM steps),
closing AS (
  SELECT r.report_id, CAST(count(rel.report_id) + 1 AS INTEGER) AS step_no, 'Net Profit/Loss' AS step_name,
    CAST(coalesce(sum(rel.amount), 0) AS DECIMAL(28,2)) AS amount, 'total' AS kind,
    CAST(coalesce(sum(rel.amount), 0) AS DECIMAL(28,2)) AS running_total
  FROM {_PNL_REPORTS} r LEFT JOIN rel ON rel.report_id = r.report_id GROUP BY r.report_id)
SELECT r.report_id, r.org_id, r.basis, r.from_date, r.to_date, x.step_no, x.step_name, x.amount, x.kind, x.running_total
FROM {_PNL_REPORTS} r JOIN (SELECT * FROM rel UNION ALL SELECT * FROM closing) x ON x.report_id = r.report_id
""")

PNL_ANALYSIS_REPORT_SQL = _with_nodes(f"""
SELECT report_id, org_id, basis, from_date, to_date,
  CAST(row_number() OVER (PARTITION BY report_id ORDER BY line_no) AS INTEGER) AS row_no,
  repeat('  ', depth) || nm AS account, CAST(t AS DECIMAL(18,2)) AS amount,
  CASE WHEN t = 0 THEN '$0.00' WHEN t > 0 THEN '$' || format('{{:,.2f}}', t)
       ELSE '($' || format('{{:,.2f}}', -t) || ')' END AS formatted,
  depth AS level, CASE depth WHEN 0 THEN 'section' WHEN 1 THEN 'account' ELSE 'sub_account' END AS type
FROM {_PNL} WHERE depth <= 2
""")

BALANCE_SHEET_COMPARISON_REPORT_SQL = _with_nodes("""
, d AS (SELECT * FROM (VALUES (0, DATE '2025-12-31'), (1, DATE '2025-11-30'), (2, DATE '2025-10-31'),
                              (3, DATE '2025-09-30')) t(k, d)),
lab AS (
  SELECT n.org_id, d.k, n.label AS account,
    row_number() OVER (PARTITION BY n.report_id, n.label ORDER BY n.line_no) AS occurrence,
    coalesce(n.total, 0) AS total
  FROM nodes n JOIN d ON n.to_date = d.d
  WHERE n.report_type = 'balance_sheet' AND n.basis = 'Accrual' AND n.label IS NOT NULL)
SELECT org_id, account, CAST(occurrence AS INTEGER) AS occurrence,
  CAST(max(total) FILTER (WHERE k = 0) AS DECIMAL(18,2)) AS current,
  CAST(max(total) FILTER (WHERE k = 1) AS DECIMAL(18,2)) AS prev_1,
  CAST(max(total) FILTER (WHERE k = 2) AS DECIMAL(18,2)) AS prev_2,
  CAST(max(total) FILTER (WHERE k = 3) AS DECIMAL(18,2)) AS prev_3,
  CAST(NULL AS DECIMAL(18,2)) AS prev_4
FROM lab GROUP BY org_id, account, occurrence
""")

REPORT_RESTATEMENTS_SQL = _with_nodes(""", ranked AS (
  SELECT *, row_number() OVER (PARTITION BY org_id, report_type, basis, from_date, to_date
                               ORDER BY fetched_time DESC, report_id DESC) AS rk,
         count(*) OVER (PARTITION BY org_id, report_type, basis, from_date, to_date) AS fetches
  FROM ok),
secs AS (
  SELECT org_id, report_type, basis, from_date, to_date, report_id, rk, i AS pos,
    coalesce(nullif(json_extract_string(secs, '$[' || i || '].name'), ''),
             nullif(json_extract_string(secs, '$[' || i || '].total_label'), ''), '') AS section,
    TRY_CAST(json_extract_string(secs, '$[' || i || '].total') AS DECIMAL(18,2)) AS total
  FROM ranked, range(0, CAST(json_array_length(secs) AS BIGINT)) r(i)
  WHERE rk <= 2 AND fetches >= 2),
occ AS (SELECT *, CAST(row_number() OVER (PARTITION BY report_id, section ORDER BY pos) AS INTEGER) AS occurrence FROM secs),
c AS (SELECT * FROM occ WHERE rk = 1),
p AS (SELECT * FROM occ WHERE rk = 2)
SELECT coalesce(c.org_id, p.org_id) AS org_id, coalesce(c.report_type, p.report_type) AS report_type,
  coalesce(c.basis, p.basis) AS basis, coalesce(c.from_date, p.from_date) AS from_date,
  coalesce(c.to_date, p.to_date) AS to_date, coalesce(c.section, p.section) AS section,
  coalesce(c.occurrence, p.occurrence) AS occurrence, p.total AS previous_total, c.total AS current_total
FROM c FULL OUTER JOIN p ON c.org_id = p.org_id AND c.report_type = p.report_type AND c.basis = p.basis
  AND c.from_date = p.from_date AND c.to_date = p.to_date AND c.section = p.section AND c.occurrence = p.occurrence
WHERE p.total IS DISTINCT FROM c.total
""")

TIERED_BALANCE_SHEET_REPORT_SQL = _with_nodes(""", sheet AS (
  SELECT n.*, f.path FROM nodes n JOIN flat f ON f.report_id = n.report_id AND f.line_no = n.line_no
  WHERE n.report_type = 'balance_sheet' AND n.basis = 'Accrual' AND n.to_date = DATE '2025-12-31'),
sec AS (SELECT report_id, min(path[1]) AS a FROM sheet WHERE depth = 0 AND name = 'Assets' GROUP BY report_id),
child AS (SELECT s.report_id, min(s.path[2]) AS c FROM sheet s JOIN sec ON sec.report_id = s.report_id
          WHERE s.depth = 1 AND s.name = 'Other Current Assets' AND s.path[1] = sec.a GROUP BY s.report_id),
moved AS (
  SELECT s.*, (child.c IS NOT NULL AND s.path[1] = sec.a AND len(s.path) >= 2 AND s.path[2] = child.c) AS mv,
         sec.a AS a
  FROM sheet s LEFT JOIN sec ON sec.report_id = s.report_id LEFT JOIN child ON child.report_id = s.report_id),
keyed AS (
  SELECT *, CASE WHEN mv THEN list_concat([2 * path[1] + 1], path[3:]) ELSE list_concat([2 * path[1]], path[2:]) END AS k,
         CASE WHEN mv THEN depth - 1 ELSE depth END AS d
  FROM moved WHERE label IS NOT NULL)
SELECT org_id, CAST(row_number() OVER (PARTITION BY org_id ORDER BY to_date, from_date, report_id, k) AS INTEGER) AS row_no,
  label AS account,
  CASE WHEN d <> 0 AND NOT is_group THEN CAST(coalesce(total, 0) AS DECIMAL(18,2)) END AS first_total,
  CASE WHEN d <> 0 AND is_group THEN CAST(coalesce(total, 0) AS DECIMAL(18,2)) END AS sub_total,
  CASE WHEN d = 0 THEN CAST(coalesce(total, 0) AS DECIMAL(18,2)) END AS grand_total
FROM keyed
""")
