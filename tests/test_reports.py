import datetime as dt

import pytest

from ledgerlens.operators import report_tree as rt
from ledgerlens.plans import reports as R
from tests import report_walk as ref
from tests.helpers import norm, key


def _rows(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=key)


def _ref(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=key)


def _assert_equal(got, want, tol=1e-9):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert abs(a - b) <= tol * max(1.0, abs(b)), (g, w)
            else:
                assert a == b, (g, w)


@pytest.fixture(scope="module", params=["sf0.001", "odd", "sf0.01"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_node_table(spark, tables):
    got = _rows(R.report_nodes(spark, tables).select(*rt.NODE_COLUMNS))
    want = _ref([tuple(n[c] for c in ref.NODE_COLUMNS) for n in ref.all_nodes(tables)])
    _assert_equal(got, want)


def test_report_status(spark, tables):
    _assert_equal(_rows(R.report_status(spark, tables)), _ref(ref.report_status(tables)))


def test_pnl_metrics(spark, tables):
    _assert_equal(_rows(R.pnl_metrics(spark, tables)), _ref(ref.pnl_metrics(tables)))


def test_pnl_headline(spark, tables):
    _assert_equal(_rows(R.pnl_headline(spark, tables)), _ref(ref.pnl_headline(tables)))


def test_pnl_waterfall(spark, tables):
    _assert_equal(_rows(R.pnl_waterfall(spark, tables)), _ref(ref.pnl_waterfall(tables)))


def test_expense_breakdown(spark, tables):
    _assert_equal(_rows(R.expense_breakdown(spark, tables)), _ref(ref.expense_breakdown(tables)))


def test_pnl_analysis_report(spark, tables):
    _assert_equal(_rows(R.pnl_analysis_report(spark, tables)), _ref(ref.pnl_analysis_report(tables)))


def test_pnl_two_level_report(spark, tables):
    _assert_equal(_rows(R.pnl_two_level_report(spark, tables)), _ref(ref.pnl_two_level_report(tables)))


@pytest.mark.parametrize("as_of", [dt.date(2025, 12, 31), dt.date(2024, 6, 30)])
def test_tiered_balance_sheet(spark, tables, as_of):
    got = _rows(R.tiered_balance_sheet_report(spark, tables, as_of))
    _assert_equal(got, _ref(ref.tiered_balance_sheet(tables, as_of)))


def test_flat_balance_sheet(spark, tables):
    as_of = dt.date(2025, 12, 31)
    _assert_equal(_rows(R.flat_balance_sheet_report(spark, tables, as_of)), _ref(ref.flat_balance_sheet(tables, as_of)))


def test_report_restatements(spark, tables):
    _assert_equal(_rows(R.report_restatements(spark, tables)), _ref(ref.report_restatements(tables)))
