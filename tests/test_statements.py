"""Statements, outlook and the month-end pack on made-up rows with results worked out by hand, and against SQL."""

import csv
import datetime as dt
import glob
import random

from ledgerlens.operators.statements import with_running_balance
from ledgerlens.plans import report_pack, statements
from tests.helpers import assert_same_rows


def test_running_balance_over_many_blocks(spark):
    random.seed(4)
    entries = [(random.choice(["big"] * 9 + ["small", None]), random.randint(0, 30), i, random.randint(-9, 9)) for i in range(3000)]
    made = spark.createDataFrame(entries, "account string, day int, id int, amount int").filter("account IS NOT NULL").repartition(4)
    want, seen = {}, {}
    for account, day, i, amount in sorted(e for e in entries if e[0]):
        line, balance = seen.get(account, (-1, 0))
        seen[account] = want[i] = (line + 1, balance + amount)
    got = with_running_balance(made, ["account"], ["day", "id"]).collect()
    assert {r["id"]: (r["line_no"], int(r["balance"])) for r in got} == want


def test_statements_and_outlook_match_sql(spark, sf001, odd):
    for tables in (sf001, odd):
        assert_same_rows(statements.customer_statements(spark, tables), tables, statements.CUSTOMER_STATEMENTS_SQL)
        assert_same_rows(statements.cash_flow_outlook(spark, tables), tables, statements.CASH_FLOW_OUTLOOK_SQL)


def test_a_statement_continues_the_one_before(spark, sf001):
    first = statements.customer_statements(spark, sf001, dt.date(2024, 3, 1), dt.date(2024, 8, 31))
    last = {}
    for r in first.orderBy("line_no").collect():
        last[r["org_id"], r["customer_id"]] = r["balance"]
    following = statements.customer_statements(spark, sf001, dt.date(2024, 9, 1), dt.date(2024, 9, 30)).filter("line_no = 0")
    opening = {(r["org_id"], r["customer_id"]): r["amount"] for r in following.collect()}
    assert last and all(opening[k] == balance for k, balance in last.items())


def test_printed_pack(spark, sf001, tmp_path):
    out = str(tmp_path / "pack")
    cells = report_pack.monthly_report_pack(spark, sf001, dt.date(2025, 11, 30), out_dir=out).collect()
    keys = [(r["org_id"], r["report"], r["item"], r["occurrence"], r["heading"]) for r in cells]
    assert len(set(keys)) == len(keys)
    found = {(r["report"], r["item"], r["heading"]) for r in cells}
    assert {("key_figures", "Net Profit/Loss", "Margin"), ("coverage", "Free Cash", "Amount"), ("aging", "AR Aging Summary as of 30/11/2025", "Total (FCY)")} <= found
    assert ("key_figures", "Total Expenses", "Margin") not in found
    sheet = [r for r in cells if r["report"] == "balance_sheet"]
    assert {r["heading"] for r in sheet} <= {"Current", "Prev_1 (2025-10-30)", "Prev_2 (2025-09-30)", "Prev_3 (2025-08-30)"}
    indents = {len(r["item"]) - len(r["item"].lstrip(" ")) for r in sheet}
    assert {0, 4, 8} <= indents
    org = sheet[0]["org_id"]
    files = glob.glob(f"{out}/org_id={org}/report=balance_sheet/*.csv")
    with open(files[0], encoding="utf-8", newline="") as f:
        printed = list(csv.reader(f))
    assert len(files) == 1 and printed[0] == ["Item", "Heading", "Text"]
    assert sorted((r["item"], r["heading"], r["text"]) for r in sheet if r["org_id"] == org) == sorted(map(tuple, printed[1:]))
    flat = report_pack.balance_sheet(spark, sf001, dt.date(2025, 11, 30), indented=False).collect()
    assert not any(r["item"].startswith("    ") for r in flat)
