import datetime as dt
import tempfile

from pyspark.sql import functions as F

from ledgerlens.functions import columns as C
from ledgerlens.functions.periods import comparison_periods, period_start
from ledgerlens.operators.balance_sheet import comparison_dates
from ledgerlens.sources.pages import read_entity_pages
from ledgerlens.sources.tables import read_table
from tests.helpers import rows_of_spark


def test_due_bucket_boundaries(spark):
    expected = {-1: "Overdue", 91: ">90 days", None: None}
    for first, last in [(0, 30), (31, 60), (61, 90)]:
        expected |= {first: f"{first}–{last} days", last: f"{first}–{last} days"}
    df = spark.createDataFrame([(d,) for d in expected], "d int")
    assert {r[0]: r[1] for r in df.select("d", C.due_bucket("d")).collect()} == expected


def test_overdue_bucket_boundaries(spark):
    days = [0, 1, 15, 16, 30, 31, 45, 46]
    df = spark.createDataFrame([(d,) for d in days], "d int")
    got = [r[0] for r in df.select(C.overdue_bucket("d")).collect()]
    assert got == ["Current", "1-15 days", "1-15 days", "16-30 days", "16-30 days", "31-45 days", "31-45 days", ">45 days"]


def test_amount_formats(spark):
    df = spark.createDataFrame([("1234.50",), ("-1234.50",), ("0",)], "a string").select(F.col("a").cast("decimal(18,2)").alias("a"))
    rows = df.select(C.accounting_amount("a"), C.signed_amount("a"), C.plain_amount("a"), C.magnitude("a", 2)).collect()
    assert [tuple(r) for r in rows] == [
        ("$1,234.50", "$1,234.50", "1,234.50", "$1,234.50"),
        ("($1,234.50)", "$-1,234.50", "-1,234.50", "$1,234.50"),
        ("$0.00", "$0.00", "0.00", "$0.00"),
    ]


def test_percent_label_and_status(spark):
    df = spark.createDataFrame([(97.45, " Partially  Paid "), (None, None), (12.0, "PAID")], "p double, s string")
    rows = df.select(C.percent_label("p"), C.normalize_status("s")).collect()
    assert [tuple(r) for r in rows] == [("97.4%", "partially_paid"), ("N/A", None), ("12.0%", "paid")]


def test_periods(spark):
    df = spark.createDataFrame([(p,) for p in ("Today", "This Week", "This Month", "This Year")], "p string")
    got = [r[0] for r in df.select(period_start("p", F.lit(dt.date(2024, 2, 29)))).collect()]
    assert got == [dt.date(2024, 2, 29), dt.date(2024, 2, 26), dt.date(2024, 2, 1), dt.date(2024, 1, 1)]
    req = spark.createDataFrame([(dt.date(2024, 3, 31), "Monthly", 2), (dt.date(2024, 4, 30), "Monthly", 1),
                                 (dt.date(2024, 3, 31), "Daily", 3)], "as_of date, frequency string, n int")
    out = [(r["as_of"], r["k"], r["period_date"]) for r in comparison_periods(req).collect()]
    assert (dt.date(2024, 3, 31), 1, dt.date(2024, 2, 29)) in out
    assert (dt.date(2024, 4, 30), 1, dt.date(2024, 3, 30)) in out
    assert (dt.date(2024, 3, 31), 3, dt.date(2024, 3, 31)) in out
    assert comparison_dates(dt.date(2024, 3, 31), "Monthly", 2) == [dt.date(2024, 3, 31), dt.date(2024, 2, 29), dt.date(2024, 1, 31)]
    assert comparison_dates(dt.date(2024, 3, 31), "Daily", 3) == [dt.date(2024, 3, 31)]


def test_entity_pages_round_trip(spark, odd):
    bills = read_table(spark, odd, "bills")
    out = tempfile.mkdtemp(prefix="pages-")
    # Pages of about 200 records each, as the service returns them, written from the table.
    pages = bills.withColumn("page", F.floor(F.monotonically_increasing_id() / 200)).groupBy("page").agg(
        F.collect_list(F.struct(*bills.columns)).alias("bills"))
    pages.select("bills").write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(f"{out}/bills")
    back = read_entity_pages(spark, f"{out}/bills", "bills", one_page_per_file=False)
    assert rows_of_spark(back) == rows_of_spark(bills)
