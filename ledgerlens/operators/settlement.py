"""Bill settlement: total less payments and applied vendor credits.

Payments and credits are aggregated per bill *before* the join, so a bill with
several payments and several credits is never multiplied, and the join sides
are one row per bill.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.aging import age_to_due

MONEY_SUM = "decimal(28,2)"


def payment_lines(payments: DataFrame, bills: DataFrame) -> DataFrame:
    """Payments listed for landed bills, one row per (payment, bill), repeats once."""
    lines = payments.select("org_id", "bill_id", "payment_id", "amount", "payment_date").distinct()
    return lines.join(bills.select("org_id", "bill_id"), ["org_id", "bill_id"], "left_semi").select(
        "org_id",
        "bill_id",
        "payment_id",
        F.col("amount").alias("paid_amount"),
        F.col("payment_date").alias("paid_date"),
    )


def credit_lines(applications: DataFrame, credits: DataFrame, bills: DataFrame | None = None) -> DataFrame:
    """Vendor credit applications whose credit landed (and, if given, whose bill landed)."""
    apps = applications.select("org_id", "vendor_credit_id", "bill_id", "credit_amount", "date").distinct()
    apps = apps.join(credits.select("org_id", "vendor_credit_id"), ["org_id", "vendor_credit_id"], "left_semi")
    if bills is not None:
        apps = apps.join(bills.select("org_id", "bill_id"), ["org_id", "bill_id"], "left_semi")
    return apps


def settlement_totals(payments: DataFrame, applications: DataFrame, credits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(paid, credited): one row per (org, bill) with ``total_paid`` / ``total_credit``.

    A payment listed under two bills counts in full for each; repeats count once.
    """
    paid = (
        payments.filter(F.col("bill_id").isNotNull())
        .select("org_id", "bill_id", "payment_id", "amount", "payment_date")
        .distinct()
        .groupBy("org_id", "bill_id")
        .agg(F.sum("amount").alias("total_paid"))
    )
    credited = (
        credit_lines(applications, credits)
        .groupBy("org_id", "bill_id")
        .agg(F.sum("credit_amount").alias("total_credit"))
    )
    return paid, credited


def settle_bills(bills: DataFrame, paid: DataFrame, credited: DataFrame, as_of: dt.date) -> DataFrame:
    """Every bill with total paid, total credited, amount due and its due-date bucket."""
    zero = F.lit(0).cast(MONEY_SUM)
    settled = (
        bills.join(paid, ["org_id", "bill_id"], "left")
        .join(credited, ["org_id", "bill_id"], "left")
        .withColumn("total_paid", F.coalesce(F.col("total_paid"), zero).cast(MONEY_SUM))
        .withColumn("total_credit", F.coalesce(F.col("total_credit"), zero).cast(MONEY_SUM))
        .withColumn("amount_due", (F.col("total") - F.col("total_paid") - F.col("total_credit")).cast(MONEY_SUM))
    )
    return age_to_due(settled, as_of)
