"""Hand-built report responses: a sample P&L, a deep tree and broken bodies."""

import datetime as dt
import decimal
import json

from ledgerlens.operators import pnl
from ledgerlens.operators import report_tree as rt
from ledgerlens.schemas import REPORT_DOCUMENTS

D = decimal.Decimal


def node(name, total, kids=(), **extra):
    out = {"name": name, "total": total, "account_transactions": None if kids is None else list(kids)}
    out.update(extra)
    return out


# A made-up month of a consultancy: income, a loss, and expenses nested two levels deep.
MARCH_PNL = {
    "code": 0,
    "profit_and_loss": [
        node("Gross Profit", 6200, [
            node("Operating Income", 9000, [node("Consulting", 9000, account_id="31")]),
            node("Cost of Goods Sold", 2800, [node("Freight", 2800, account_id="32")]),
        ]),
        node("Operating Profit", -1300, [
            node("Operating Expense", 7500, [
                node("Premises", 5000, [node("Rent", 4500, account_id="33"), node("Cleaning", 500, account_id="34")]),
                node("Wages", 2500, account_id="35"),
            ]),
        ]),
        node("Net Profit/Loss", -1050, [node("Non Operating Income", 250), node("Non Operating Expense", 0)]),
    ],
}


def deep_chain(levels):
    n = node(f"Level {levels}", 1)
    for i in range(levels - 1, 0, -1):
        n = node(f"Level {i}", 1, [n])
    return {"code": 0, "message": "success", "balance_sheet": [n]}


def docs(spark, rows):
    t = dt.datetime(2025, 8, 1, 12, 0)
    data = [
        (rid, 7, rtype, "Accrual", d0, d1, t + dt.timedelta(minutes=rid), body)
        for rid, rtype, d0, d1, body in rows
    ]
    return spark.createDataFrame(data, REPORT_DOCUMENTS)


def test_results_of_a_month_with_a_loss(spark):
    march = (dt.date(2025, 3, 1), dt.date(2025, 3, 31))
    env = rt.parse_envelopes(docs(spark, [(1, "profit_and_loss", *march, json.dumps(MARCH_PNL))]))
    reports = rt.current_reports(env).select(*rt.REPORT_COLUMNS)
    nodes = rt.report_nodes(env)
    statement = [(r["account"], r["formatted"]) for r in pnl.pnl_statement(nodes).orderBy("row_no").collect()]
    assert len(statement) == 12  # rent and cleaning lie too deep
    assert statement[:3] == [("Gross Profit", "$6,200.00"), ("  Operating Income", "$9,000.00"), ("    Consulting", "$9,000.00")]
    assert statement[5] == ("Operating Profit", "($1,300.00)")
    two = [r["account"] for r in pnl.pnl_two_level(nodes).orderBy("row_no").collect()]
    assert two[:5] == ["Operating Income", "Cost of Goods Sold", "Gross Profit", "Operating Expense", "Operating Profit"]
    metrics = pnl.pnl_metrics(reports, nodes).collect()[0]
    assert metrics["total_revenue"] == 9250 and metrics["total_expenses"] == 10300
    assert round(metrics["gross_margin"], 3) == 67.027 and round(metrics["net_margin"], 3) == -11.351
    assert pnl.expense_ratio(reports, nodes).collect()[0]["ratio_label"] == "111.4%"
    headline = pnl.pnl_headline(reports, nodes)
    assert headline.collect()[0]["total_expenses"] == 7500
    steps = pnl.pnl_waterfall(reports, nodes).orderBy("step_no").collect()
    assert [(s["amount"], s["running_total"]) for s in steps] == [(9250, 9250), (-2800, 6450), (-7500, -1050), (-1050, -1050)]
    assert pnl.expense_breakdown(nodes, 0).count() == 0
    parts = pnl.expense_breakdown(nodes, 1).orderBy("line_no").collect()
    assert [(x["name"], x["total"], round(x["share"], 4)) for x in parts] == [("Premises", 5000, 0.6667), ("Wages", 2500, 0.3333)]
    band = pnl.net_profit_band(headline).collect()[0]
    assert band["bound"] == 100000 and band["side"] == -1


def test_deep_tree_is_flattened_completely(spark):
    day = (dt.date(2025, 7, 31), dt.date(2025, 7, 31))
    env = rt.parse_envelopes(docs(spark, [(1, "balance_sheet", *day, json.dumps(deep_chain(20)))]))
    assert rt.tree_levels(rt.current_sections(env)) >= 20
    rows = rt.report_nodes(env).orderBy("line_no").collect()
    assert [r["depth"] for r in rows] == list(range(20))
    assert [r["parent_line_no"] for r in rows] == [None] + list(range(1, 20))
    assert [r["is_group"] for r in rows] == [True] * 19 + [False]


def test_broken_and_failed_bodies(spark):
    day = (dt.date(2025, 7, 31), dt.date(2025, 7, 31))
    good = {"code": 0, "balance_sheet": [node("", "12.50", None, total_label="Total X"), node("Assets", None)]}
    rows = [
        (1, "balance_sheet", *day, '{"code": 0, "balance_sheet": ['),  # truncated, made up for the test
        (2, "balance_sheet", *day, json.dumps({"code": 14, "message": "Invalid value"})),
        (3, "balance_sheet", *day, json.dumps({"code": 5})),
        (4, "balance_sheet", *day, json.dumps(good)),
        (5, "balance_sheet", *day, "[1, 2]"),
    ]
    env = rt.parse_envelopes(docs(spark, rows))
    status = {r["report_id"]: r for r in rt.report_status(env).collect()}
    assert not status[1]["parsed"] and status[1]["section_count"] is None
    assert status[2]["message"] == "Invalid value" and status[3]["message"] == "Unknown error"
    assert status[4]["success"] and status[4]["section_count"] == 2
    assert not status[5]["parsed"]
    nodes = rt.report_nodes(env).orderBy("line_no").collect()
    assert [n["report_id"] for n in nodes] == [4, 4]
    assert nodes[0]["label"] == "Total X" and nodes[0]["total"] == D("12.50") and not nodes[0]["is_group"]
    assert nodes[1]["total"] is None
