"""Accuracy of the payment-delay forecast at a past day, and its rules on small tables."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.operators import forecast
from ledgerlens.plans.common import current_invoices, distinct_table


def test_better_than_a_constant_for_invoices_open_at_a_past_day(spark, data_root):
    tables, day = f"{data_root}/sf0.1", dt.date(2025, 6, 30)
    inv = current_invoices(spark, tables, ["invoice_id", "org_id", "customer_id", "status", "due_date", "total", "balance"])
    payments = distinct_table(spark, tables, "customer_payments", ["payment_id", "org_id", "invoice_id", "date", "amount"])
    history = forecast.delay_history(inv.filter(F.col("status") == "paid"), payments).cache()
    past = history.filter(F.col("paid_date") <= F.lit(day))
    waiting = history.filter((F.col("paid_date") > F.lit(day)) & (F.col("due_date") <= F.lit(day)))
    predicted = forecast.predict_delays(waiting.withColumn("balance", F.lit(1)), past, day).join(waiting.select("invoice_id", "delay"), "invoice_id")
    # The best constant for overdue invoices in general: the median delay of those paid late.
    constant = past.filter("delay > 0").agg(F.percentile("delay", 0.5)).first()[0]
    errors = predicted.agg(
        F.count("*").alias("n"),
        F.avg(F.abs(F.col("predicted_delay_days") - F.col("delay"))).alias("model"),
        F.avg(F.abs(F.lit(constant) - F.col("delay"))).alias("constant"),
    ).first()
    history.unpersist()
    assert errors["n"] > 50 and errors["model"] < errors["constant"], errors


def test_only_invoices_that_waited_as_long_count(spark):
    day = dt.date(2025, 3, 31)
    history = spark.createDataFrame([(7, 0.0)] * 9 + [(7, 30.0)] * 3, "org_id long, delay double")
    rows = [(i, 7, 1, None if age is None else day - dt.timedelta(days=age), 1) for i, age in enumerate([-10, 10, 100, None])]
    invoices = spark.createDataFrame(rows, "invoice_id long, org_id long, customer_id long, due_date date, balance int")
    found = {r[0]: r[1] for r in forecast.predict_delays(invoices, history, day).select("invoice_id", "predicted_delay_days").collect()}
    # Not due yet: most pay on the due date. 10 days late: only those that took 30 days. 100 days: 5 more, as from day 25.
    assert found == {0: 0.0, 1: 30.0, 2: 105.0, 3: None}
    nothing = forecast.predict_delays(invoices, history.limit(0), day).select("predicted_delay_days").orderBy("invoice_id")
    assert [r[0] for r in nothing.collect()] == [0.0, 11.0, 101.0, None]


def test_fully_paid_date_uses_cumulative_payments(spark):
    # Made-up invoice of 100 paid 40, 60 and then 10 (an overpayment).
    inv = spark.createDataFrame([(1, 9, 5, "2025-01-10", "100.00")], "org_id long, invoice_id long, customer_id long, due_date string, total string") \
        .select("org_id", "invoice_id", "customer_id", F.to_date("due_date").alias("due_date"), F.col("total").cast("decimal(18,2)").alias("total"))
    pays = spark.createDataFrame(
        [(1, 9, 1, "2025-01-05", "40.00"), (1, 9, 2, "2025-01-20", "60.00"), (1, 9, 3, "2025-02-01", "10.00")],
        "org_id long, invoice_id long, payment_id long, date string, amount string",
    ).select("org_id", "invoice_id", "payment_id", F.to_date("date").alias("date"), F.col("amount").cast("decimal(18,2)").alias("amount"))
    row = forecast.delay_history(inv, pays).collect()[0]
    assert str(row["paid_date"]) == "2025-01-20" and row["delay"] == 10.0
