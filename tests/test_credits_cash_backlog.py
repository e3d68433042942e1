"""Open credits, the cash flow statement and the fetch backlog: made-up rows worked out by hand, a plain loop, and SQL."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest

from ledgerlens.operators.allocation import allocate
from ledgerlens.plans import backlog, cash, credits
from ledgerlens.schemas import TABLES
from tests.helpers import assert_same_rows

JOBS = [
    (credits.apply_open_credits, credits.APPLY_OPEN_CREDITS_SQL),
    (cash.cash_flow_statement, cash.CASH_FLOW_STATEMENT_SQL),
    (backlog.fetch_backlog, backlog.FETCH_BACKLOG_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_matches_sql(spark, sf001, odd, job, sql):
    for tables in (sf001, odd):
        assert_same_rows(job(spark, tables), tables, sql)


def test_allocation_equals_a_plain_loop(spark):
    random.seed(5)
    sides = [[(random.choice("aaab"), i, random.randint(1, 6)) for i in range(n)] for n in (300, 260)]
    want = set()
    for account in "ab":
        paid, owed = ([[i, n] for a, i, n in side if a == account] for side in sides)
        while paid and owed:
            part = min(paid[0][1], owed[0][1])
            paid[0][1] -= part
            owed[0][1] -= part
            want.add((account, paid[0][0], owed[0][0], part, paid[0][1], owed[0][1]))
            paid, owed = ([x for x in side if x[1]] for side in (paid, owed))
    tables = [spark.createDataFrame(side, f"account string, {name} int, amount int").repartition(5) for side, name in zip(sides, ("credit", "debt"), strict=True)]
    got = allocate(*tables, ["account"], ["credit"], ["debt"]).collect()
    assert len(got) == len(want) and {(r[0], r[1], r[2], *map(int, r[3:])) for r in got} == want


def write(spark, folder, name, rows):
    """Store made-up ``rows``, dicts of the columns that matter; the others are null."""
    schema = TABLES[name]
    spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_cash_flow_by_hand(spark, tmp_path):
    folder, day = str(tmp_path), dt.date
    accounts = {1: "bank", 2: "fixed_asset", 3: "equity", 4: "accounts_receivable"}
    write(spark, folder, "chart_of_accounts", [{"org_id": 7, "account_id": k, "account_type": v} for k, v in accounts.items()])
    lines = [
        (1, day(2022, 5, 1), "Assets", 100), (1, day(2024, 2, 3), "Assets", 50), (2, day(2024, 2, 3), "Assets", 30),
        (3, day(2024, 2, 9), "Liabilities", 60), (4, day(2024, 2, 29), "Assets", 5), (9, day(2024, 3, 1), "Liabilities", 2),
    ]
    rows = [{"posting_id": i, "org_id": 7, "account_id": a, "date": d, "report_type": "balance_sheet", "basis": "Cash", "name_path": [p, "x"], "amount": Decimal(n)} for i, (a, d, p, n) in enumerate(lines)]
    sale = {**rows[0], "posting_id": 99, "date": day(2024, 2, 5), "report_type": "profit_and_loss", "name_path": ["Operating Income", "Sales"], "amount": Decimal(20)}
    write(spark, folder, "ledger_postings", [*rows, rows[1], sale])
    got = {r["month"]: [int(x) for x in r[2:]] for r in cash.cash_flow_statement(spark, folder, "Cash", day(2024, 1, 1), day(2024, 3, 1)).collect()}
    # opening, profit, working capital, investing, financing, closing, unexplained
    assert got == {day(2024, 1, 1): [100, 0, 0, 0, 0, 100, 0], day(2024, 2, 1): [100, 20, -5, -30, 60, 150, 5], day(2024, 3, 1): [150, 0, 2, 0, 0, 150, -2]}
    out = cash.export_cash_flow_csv(spark, folder, str(tmp_path / "csv"), "Cash")
    assert os.path.isdir(os.path.join(out, "org_id=7"))
