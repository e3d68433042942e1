import pytest

from ledgerlens.plans import ledger as L
from tests.helpers import assert_same_rows

CASES = [
    (L.rollup_pnl, L.ROLLUP_PNL_SQL),
    (L.rollup_balance_sheet, L.ROLLUP_BALANCE_SHEET_SQL),
    (L.pnl_rollup_trend, L.PNL_ROLLUP_TREND_SQL),
    (L.balance_sheet_rollup_comparison, L.BALANCE_SHEET_ROLLUP_COMPARISON_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, job, sql):
    for tables in (sf001, odd):
        assert_same_rows(job(spark, tables), tables, sql)
