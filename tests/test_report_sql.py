import pytest

from ledgerlens.operators import report_tree as rt
from ledgerlens.plans import reports as R
from tests.helpers import assert_same_rows


def node_table(spark, tables):
    return R.report_nodes(spark, tables).select(*rt.NODE_COLUMNS)


CASES = [
    (node_table, R.REPORT_NODES_SQL),
    (R.pnl_metrics, R.PNL_METRICS_SQL),
    (R.margin_table, R.MARGIN_TABLE_SQL),
    (R.pnl_headline, R.PNL_HEADLINE_SQL),
    (R.expense_ratio, R.EXPENSE_RATIO_SQL),
    (R.section_summary, R.SECTION_SUMMARY_SQL),
    (R.pnl_two_level_report, R.PNL_TWO_LEVEL_REPORT_SQL),
    (R.non_zero_accounts, R.NON_ZERO_ACCOUNTS_SQL),
    (R.expense_breakdown, R.EXPENSE_BREAKDOWN_SQL),
    (R.flat_balance_sheet_report, R.FLAT_BALANCE_SHEET_REPORT_SQL),
    (R.net_profit_trend, R.NET_PROFIT_TREND_SQL),
    (R.period_starts, R.PERIOD_STARTS_SQL),
    (R.report_status, R.REPORT_STATUS_SQL),
    (R.report_catalog, R.REPORT_CATALOG_SQL),
    (R.net_profit_band, R.NET_PROFIT_BAND_SQL),
    (R.pnl_waterfall, R.PNL_WATERFALL_SQL),
    (R.pnl_analysis_report, R.PNL_ANALYSIS_REPORT_SQL),
    (R.balance_sheet_comparison_report, R.BALANCE_SHEET_COMPARISON_REPORT_SQL),
    (R.report_restatements, R.REPORT_RESTATEMENTS_SQL),
    (R.tiered_balance_sheet_report, R.TIERED_BALANCE_SHEET_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, job, sql):
    for tables in (sf001, odd):
        assert_same_rows(job(spark, tables), tables, sql)
