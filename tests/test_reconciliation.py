"""Reports against the ledger and monthly comparisons, recomputed one report at a time with plain loops."""

import collections
import datetime as dt
import decimal
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import pnl
from ledgerlens.operators import report_tree as rt
from ledgerlens.operators.reconciliation import ledger_totals, reconcile, report_days
from ledgerlens.plans import reports
from tests import report_walk as walk

D = decimal.Decimal
SECTIONS = {"Gross Profit": {"Operating Income": 1, "Cost of Goods Sold": -1}, "Operating Profit": {"Operating Expense": -1}, "Net Profit/Loss": {"Non Operating Income": 1, "Non Operating Expense": -1}}
SCHEMA = "report_id long, org_id long, report_type string, basis string, from_date date, to_date date, fetched_time timestamp, body string"
POSTINGS = "org_id long, report_type string, basis string, date date, name_path array<string>, amount decimal(18,2)"


def report_paths(report):
    """Totals by account path of one parsed report."""
    out, above = collections.defaultdict(D), []
    for node in walk.nodes_of(report):
        above[node["depth"] :] = [node["label"] or ""]
        out[" > ".join(above)] += node["total"] or 0
    return out


def ledger_paths(report, postings):
    """Totals by account path of the ledger for one report's period."""
    out, profit = {}, report["report_type"] == "profit_and_loss"
    groups = {g for gs in SECTIONS.values() for g in gs}
    for p in postings:
        if (p["org_id"], p["report_type"], p["basis"]) != (report["org_id"], report["report_type"], report["basis"]) or not p["name_path"]:
            continue
        names, amount = [n or "" for n in p["name_path"]], p["amount"]
        if p["date"] > report["to_date"] or profit and (p["date"] < report["from_date"] or names[0] not in groups):
            continue
        if not profit:
            for i in range(1, len(names) + 1):
                out[" > ".join(names[:i])] = out.get(" > ".join(names[:i]), 0) + amount
            continue
        reached = False
        for section, signs in SECTIONS.items():
            out.setdefault(section, D(0))
            for g in signs:
                out.setdefault(f"{section} > {g}", D(0))
            if names[0] in signs:
                sign, reached = signs[names[0]], True
                for i in range(1, len(names) + 1):
                    path = " > ".join([section, *names[:i]])
                    out[path] = out.get(path, 0) + amount
            if reached:
                out[section] += sign * amount
    return out


def differences(found, postings):
    rows = []
    for report in found:
        told, booked = report_paths(report), ledger_paths(report, postings)
        for path in {*told, *booked}:
            a, b = told.get(path), booked.get(path)
            if (a or 0) != (b or 0):
                rows.append((report["report_id"], path, a, b, (a or 0) - (b or 0)))
    return sorted(rows)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_stored_reports_against_the_ledger(spark, request, tables):
    folder = request.getfixturevalue(tables)
    postings = {tuple(map(str, p.values())): p for p in pq.read_table(f"{folder}/ledger_postings.parquet").to_pylist()}.values()
    found = [r for r in walk.current(walk.envelopes(walk.load_documents(folder))) if r["report_type"] in ("profit_and_loss", "balance_sheet")]
    got = reports.report_ledger_reconciliation(spark, folder).select("report_id", "account_path", "report_total", "ledger_total", "difference")
    assert sorted(map(tuple, got.collect())) == differences(found, list(postings))


def landed(spark, rows):
    """Envelopes of made-up reports: id, type, from, to, sections."""
    docs = [(i, 7, kind, "Cash", a, b, dt.datetime(2026, 1, 1), json.dumps({"code": 0, kind: tree})) for i, kind, a, b, tree in rows]
    current = rt.current_sections(rt.parse_envelopes(spark.createDataFrame(docs, SCHEMA)))
    return current.select(*rt.REPORT_COLUMNS), rt.nodes_of_current(current)


def test_overlapping_periods_and_missing_sides(spark):
    day = lambda m, d: dt.date(2025, m, d)
    income = lambda total: [{"name": "Gross Profit", "total": total, "account_transactions": [{"name": "Operating Income", "total": total, "account_transactions": [{"name": "", "total": 1}]}]}]
    made = landed(spark, [
        (1, "profit_and_loss", day(1, 1), day(1, 31), income(100)), (2, "profit_and_loss", day(1, 1), day(3, 31), income(150)),
        (3, "balance_sheet", day(2, 10), day(2, 10), [{"name": "Assets", "total": "70.50"}]), (4, "profit_and_loss", day(6, 1), day(6, 30), []),
    ])
    lines = [
        ("profit_and_loss", day(1, 31), ["Operating Income"], 100), ("profit_and_loss", day(2, 1), ["Operating Income"], 50), ("profit_and_loss", day(4, 1), ["Operating Income"], 9),
        ("profit_and_loss", day(3, 1), ["Other"], 5), ("balance_sheet", day(2, 10), ["Assets", "Bank"], 70), ("balance_sheet", day(2, 11), ["Assets"], 1),
    ]
    postings = spark.createDataFrame([(7, kind, "Cash", d, path, D(a)) for kind, d, path, a in lines], POSTINGS)
    got = {(r["report_id"], r["account_path"]): tuple(map(lambda x: None if x is None else float(x), r[-3:])) for r in reconcile(*made, postings).collect()}
    profit = {(i, p): (None, t, -t) for i, t in ((1, 100.0), (2, 150.0)) for p in ("Operating Profit", "Net Profit/Loss")}
    unnamed = {(i, "Gross Profit > Operating Income > "): (1.0, None, 1.0) for i in (1, 2)}
    assert got == profit | unnamed | {(3, "Assets"): (70.5, 70.0, 0.5), (3, "Assets > Bank"): (None, 70.0, -70.0)}


def test_many_tasks_share_a_single_ledger(spark):
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(300)]
    reports = spark.createDataFrame([(i, 7, "balance_sheet", "Cash", d, d) for i, d in enumerate(days[9::10])], "report_id long, org_id long, report_type string, basis string, from_date date, to_date date")
    postings = spark.createDataFrame([(7, "balance_sheet", "Cash", d, ["Assets"], D(1)) for d in days], POSTINGS)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to send to every task
    try:
        found = ledger_totals(postings, report_days(reports), 8).select("*", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted((r["report_id"], int(r["ledger_total"])) for r in found) == [(i, 10 * i + 10) for i in range(30)]
    assert len({r["task"] for r in found}) > 2


def test_months_side_by_side(spark):
    tree = lambda total, *more: [{"name": "Net Profit/Loss", "total": total, "account_transactions": [{"name": n, "total": 5} for n in more]}]
    month = lambda y, m: (dt.date(y, m, 1), dt.date(y, m, 28))
    made = landed(spark, [(i, "profit_and_loss", *month(*when), t) for i, (when, t) in enumerate([
        ((2025, 3), tree(30, "Rent", "Rent")), ((2025, 2), tree(-20)), ((2025, 1), tree(7, "Old")), ((2024, 1), tree(1)),
    ])])
    got = {r["account_path"]: tuple(None if x is None else float(x) for x in r[3:]) for r in pnl.compare_months(*made, dt.date(2025, 3, 1)).collect()}
    assert got == {
        "Net Profit/Loss": (30, -20, None, 50, 250, 17, 1), "Net Profit/Loss > Rent": (10, 0, None, 10, None, 10, 0), "Net Profit/Loss > Old": (0, 0, None, 0, None, 5, 0),
    }
    january = {r["account_path"]: (r["previous_month"], r["change"], r["last_year"]) for r in pnl.compare_months(*made, dt.date(2025, 1, 1)).collect()}
    assert january["Net Profit/Loss"] == (None, None, 1)


def test_stored_months_against_plain_sums(spark, odd):
    found = [r for r in walk.current(walk.envelopes(walk.load_documents(odd))) if r["report_type"] == "profit_and_loss"]
    sums = {(r["org_id"], r["basis"], r["from_date"]): report_paths(r) for r in found if r["to_date"] == (r["from_date"] + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1)}
    total = lambda row, months: sum((sums[key].get(row["account_path"], 0) for m in months if (key := (row["org_id"], row["basis"], m)) in sums), D(0)) if any((row["org_id"], row["basis"], m) in sums for m in months) else None
    rows = reports.pnl_comparison_report(spark, odd, dt.date(2025, 5, 1)).collect()
    assert rows
    for r in rows:
        years = [[dt.date(y, m, 1) for m in range(1, 6)] for y in (2025, 2024)]
        assert (r["current"], r["previous_month"], r["last_year"]) == tuple(total(r, [m]) for m in (years[0][4], years[0][3], years[1][4]))
        assert (r["year_to_date"], r["last_year_to_date"]) == tuple(total(r, y) for y in years)
