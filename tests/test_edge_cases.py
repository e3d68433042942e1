"""Small hand-built tables for the boundary cases of aging, settlement and P&L metrics."""

import datetime as dt
import decimal
import json


from ledgerlens import schemas
from ledgerlens.operators import aging, pnl, settlement
from ledgerlens.operators import balance_sheet as bs
from ledgerlens.operators import report_tree as rt
from ledgerlens.operators.current_state import current_documents

D = decimal.Decimal
AS_OF = dt.date(2025, 12, 31)
T0 = dt.datetime(2025, 1, 1, 8, 0)


def invoice(i, days_overdue, balance="100.00", status="sent", rate="1.000000", customer=1, name="Acme", org=7):
    due = None if days_overdue is None else AS_OF - dt.timedelta(days=days_overdue)
    return (i, org, f"INV-{i}", customer, name, status, dt.date(2025, 1, 1), due, "USD",
            None if rate is None else D(rate), D("100.00"), D(balance), None, T0)


def test_overdue_boundaries_and_exclusions(spark):
    rows = [invoice(i, d) for i, d in enumerate([-1, 0, 1, 15, 16, 30, 31, 45, 46])]
    rows += [
        invoice(20, None),                      # no due date: dropped
        invoice(21, 10, status=None),           # null status counts as open
        invoice(22, 10, status="PAID "),        # closed after normalization
        invoice(23, 10, balance="0.00"),        # zero balance: not open
        invoice(24, 10, balance="-5.00"),       # overpaid: not open
        invoice(25, 10, rate=None),             # null rate adds nothing to FCY
        invoice(26, 10, rate="0"),              # zero rate adds nothing to FCY
        invoice(27, 10, rate="2.000000"),
        invoice(28, 60, customer=None, name=None),
    ]
    df = spark.createDataFrame(rows, schemas.INVOICES)
    cur, _ = current_documents(df, "invoice_id")
    aged = aging.age_overdue(aging.open_documents(cur), AS_OF)
    buckets = {r["invoice_id"]: r["bucket"] for r in aged.collect()}
    assert 0 not in buckets and 20 not in buckets and 22 not in buckets and 23 not in buckets and 24 not in buckets
    assert [buckets[i] for i in range(1, 9)] == [
        "Current", "1-15 days", "1-15 days", "16-30 days", "16-30 days", "31-45 days", "31-45 days", ">45 days"]
    assert buckets[21] == "1-15 days"
    summary = {r["customer_id"]: r for r in aging.aging_summary(aged, "customer_id", "customer_name").collect()}
    acme = summary[1]
    # Kept: the eight aged invoices (0..46 days) and ids 21, 25, 26, 27.
    assert acme["total"] == D("1200.00")
    assert acme["current"] + acme["days_1_15"] + acme["days_16_30"] + acme["days_31_45"] + acme["days_over_45"] == acme["total"]
    # Nine of them at rate 1, id 27 at rate 2; the null and zero rates add nothing.
    assert acme["total_fcy"] == D("950.00")
    assert summary[None]["days_over_45"] == D("100.00")


def test_fcy_without_a_rate_column(spark):
    df = spark.createDataFrame([(7, 1, "A", "Current", D("10.00"))], "org_id long, customer_id long, customer_name string, bucket string, balance decimal(18,2)")
    row = aging.aging_summary(df, "customer_id", "customer_name").collect()[0]
    assert row["total_fcy"] == D("10.00")


def test_settlement_of_bills_paid_in_parts(spark):
    bills = spark.createDataFrame(
        [(1, 7, "Harbor Print", AS_OF + dt.timedelta(days=12), D("840.50")), (2, 7, "Mill Foods", AS_OF + dt.timedelta(days=45), D("1260.00")),
         (3, 7, "Quarry Tools", AS_OF - dt.timedelta(days=3), D("95.25")), (4, 7, "Undated", None, D("61.00")),
         (1, 8, "Same id, other organization", AS_OF, D("33.10"))],
        "bill_id long, org_id long, vendor_name string, due_date date, total decimal(18,2)")
    pays = spark.createDataFrame(
        [(7, 1, 11, D("300.25"), AS_OF), (7, 1, 12, D("140.00"), AS_OF), (7, 1, 12, D("140.00"), AS_OF),  # a repeated row counts once
         (7, 3, 13, D("80.25"), AS_OF), (7, None, 14, D("17.00"), AS_OF)],
        "org_id long, bill_id long, payment_id long, amount decimal(18,2), payment_date date")
    apps = spark.createDataFrame(
        [(21, 7, 1, D("15.00"), AS_OF), (22, 7, 1, D("35.25"), AS_OF), (23, 7, 2, D("400.00"), AS_OF),
         (24, 7, 2, D("8.00"), AS_OF),  # its credit never landed
         (21, 7, 999, D("2.00"), AS_OF)],
        "vendor_credit_id long, org_id long, bill_id long, credit_amount decimal(18,2), date date")
    credits = spark.createDataFrame([(21, 7), (22, 7), (23, 7)], "vendor_credit_id long, org_id long")
    paid, credited = settlement.settlement_totals(pays, apps, credits)
    out = {(r["org_id"], r["bill_id"]): (r["total_paid"], r["amount_due"], r["aging_bucket"])
           for r in settlement.settle_bills(bills, paid, credited, AS_OF).collect()}
    assert out == {
        (7, 1): (D("440.25"), D("350.00"), "0–30 days"),
        (7, 2): (D("0.00"), D("860.00"), "31–60 days"),
        (7, 3): (D("80.25"), D("15.00"), "Overdue"),
        (7, 4): (D("0.00"), D("61.00"), None),
        (8, 1): (D("0.00"), D("33.10"), "0–30 days"),
    }


def test_settlement_of_empty_inputs(spark):
    bills = spark.createDataFrame([], "bill_id long, org_id long, due_date date, total decimal(18,2)")
    pays = spark.createDataFrame([], "org_id long, bill_id long, payment_id long, amount decimal(18,2), payment_date date")
    apps = spark.createDataFrame([], "vendor_credit_id long, org_id long, bill_id long, credit_amount decimal(18,2), date date")
    credits = spark.createDataFrame([], "vendor_credit_id long, org_id long")
    paid, credited = settlement.settlement_totals(pays, apps, credits)
    assert settlement.settle_bills(bills, paid, credited, AS_OF).count() == 0


def node(name, total, kids=()):
    return {"name": name, "total": total, "account_transactions": list(kids)}


def pnl_env(spark, sections):
    body = json.dumps({"code": 0, "profit_and_loss": sections})
    docs = spark.createDataFrame(
        [(1, 7, "profit_and_loss", "Accrual", dt.date(2025, 7, 1), dt.date(2025, 7, 31), T0, body)], schemas.REPORT_DOCUMENTS)
    env = rt.parse_envelopes(docs)
    cur = rt.current_sections(env)
    return cur.select(*rt.REPORT_COLUMNS), rt.nodes_of_current(cur)


def test_metric_definitions_differ_as_intended(spark):
    sections = [
        node("Gross Profit", 500, [node("Operating Income", 1000), node("Cost of Goods Sold", 500)]),
        node("Gross Profit", 111, []),
        node("Operating Profit", 200, [node("Operating Expense", 300), node("Income Tax Expense", 40)]),
        node("Net Profit/Loss", 160, [node("Other Expense", -20)]),
    ]
    reports, nodes = pnl_env(spark, sections)
    m = pnl.pnl_metrics(reports, nodes).collect()[0]
    h = pnl.pnl_headline(reports, nodes).collect()[0]
    r = pnl.expense_ratio(reports, nodes).collect()[0]
    # Last match in the metrics, first match in the headline; a missing section is 0.
    assert m["gross_profit"] == D("111.00") and h["gross_profit"] == D("500.00")
    # 'Income Tax Expense' is revenue in the metrics, both in the ratio, expense in the headline.
    assert m["total_revenue"] == D("1040.00") and m["total_expenses"] == D("780.00")
    assert r["total_income"] == D("1040.00") and r["total_expenses"] == D("820.00")
    assert h["total_expenses"] == D("320.00")
    steps = [(s["step_name"], s["amount"]) for s in pnl.pnl_waterfall(reports, nodes).orderBy("step_no").collect()]
    assert steps == [("Revenue", D("1040.00")), ("Cost of Goods Sold", D("-500.00")), ("Operating Expense", D("-300.00")),
                     ("Income Tax Expense", D("-40.00")), ("Net Profit/Loss", D("200.00"))]


def bs_nodes(spark, sections):
    body = json.dumps({"code": 0, "balance_sheet": sections})
    docs = spark.createDataFrame(
        [(1, 7, "balance_sheet", "Accrual", AS_OF, AS_OF, T0, body)], schemas.REPORT_DOCUMENTS)
    return rt.report_nodes(rt.parse_envelopes(docs))


def tiers(spark, sections):
    rows = bs.tiered_balance_sheet(bs.promote_subtree(bs_nodes(spark, sections))).orderBy("row_no").collect()
    return [(r["account"], r["first_total"], r["sub_total"], r["grand_total"]) for r in rows]


def test_promotion_variants(spark):
    only_child = [node("Assets", 10, [node("Other Current Assets", 10, [node("Deposits", 10)])]), node("Liabilities", 10)]
    assert tiers(spark, only_child) == [
        ("Assets", None, None, D("10.00")), ("Other Current Assets", None, None, D("10.00")),
        ("Deposits", D("10.00"), None, None), ("Liabilities", None, None, D("10.00"))]
    grandchild = [node("Assets", 10, [node("Current Assets", 10, [node("Other Current Assets", 10)])])]
    assert tiers(spark, grandchild) == [
        ("Assets", None, None, D("10.00")), ("Current Assets", None, D("10.00"), None),
        ("Other Current Assets", D("10.00"), None, None)]
    many = [node("Assets", 12, [node(f"A{i:02d}", 1) for i in range(12)])]
    assert [t[0] for t in tiers(spark, many)] == ["Assets"] + [f"A{i:02d}" for i in range(12)]
