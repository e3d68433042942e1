"""Payment-delay forecast for open invoices.

History: for every paid invoice, the day its payments first add up to its
total (else its last payment) less its due date. An open invoice has already
waited until the snapshot, so it is compared only with past invoices that
were still unpaid at the same age: the forecast adds the median of the days
those still took. Organizations with few such invoices lean on all others.

Invoices older than any that was ever paid get the days that the oldest
ones still took; for them the forecast is a lower bound rather than an estimate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ages, in days past due, are told apart in steps, from well before the due date on.
AGE_STEP, FIRST_AGE = 5, -60


def fully_paid_dates(paid_invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Per paid invoice: (org_id, invoice_id, customer_id, due_date, paid_date).

    Payments are first summed per invoice and day (map-side), so the running
    total per invoice orders at most one row per day, however many payments
    or repeats an invoice has.
    """
    daily = (
        payments.filter(F.col("invoice_id").isNotNull())
        .groupBy("org_id", "invoice_id", "date")
        .agg(F.sum("amount").alias("amount"))
    )
    inv = paid_invoices.select("org_id", "invoice_id", "customer_id", "due_date", "total")
    j = daily.join(inv, ["org_id", "invoice_id"])
    w = Window.partitionBy("org_id", "invoice_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    j = j.withColumn("paid_so_far", F.sum("amount").over(w))
    return j.groupBy("org_id", "invoice_id", "customer_id", "due_date").agg(
        F.coalesce(F.min(F.when(F.col("paid_so_far") >= F.col("total"), F.col("date"))), F.max("date")).alias("paid_date")
    )


def delay_history(paid_invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Observed delays: days from due date to full payment, per paid invoice with a due date."""
    h = fully_paid_dates(paid_invoices.filter(F.col("due_date").isNotNull()), payments)
    return h.withColumn("delay", F.datediff("paid_date", "due_date").cast("double"))


def remaining_days(history: DataFrame, by: list[str]) -> DataFrame:
    """Per ``by`` group a map ``ages``: age to the median days still taken from it, and the number of invoices.

    Invoices are first counted per whole day of delay, so what follows is as small as the range of delays.
    """
    days = history.filter(F.col("delay") > FIRST_AGE).groupBy(*by, "delay").agg(F.count(F.lit(1)).alias("n"))
    passed = F.sequence(F.lit(FIRST_AGE), F.col("delay").cast("int") - 1, F.lit(AGE_STEP))
    left = days.select(*by, "delay", "n", F.explode(passed).alias("age")).groupBy(*by, "age").agg(
        F.percentile(F.col("delay") - F.col("age"), 0.5, F.col("n")).alias("days"), F.sum("n").alias("n")
    )
    return left.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("age", F.struct("days", "n")))).alias("ages"))


def predict_delays(open_invoices: DataFrame, history: DataFrame, snapshot: dt.date, k: float = 20.0) -> DataFrame:
    """Days past due until full payment, and its date, per invoice open at ``snapshot``; always later than that day.

    ``history_count`` is the number of the organization's own invoices that the forecast rests on.
    Without a due date there is no forecast; without any history, payment is expected on the due date or the next day.
    """
    # A single row with one entry per age.
    everyone = F.broadcast(remaining_days(history, []).withColumnRenamed("ages", "all_ages"))
    own = remaining_days(history, ["org_id"])
    inv = open_invoices.select("invoice_id", "org_id", "customer_id", "due_date", "balance")
    inv = inv.withColumn("age", F.datediff(F.lit(snapshot), "due_date"))
    oldest = F.array_max(F.map_keys("all_ages"))
    step = F.greatest(F.lit(FIRST_AGE), (F.floor(F.col("age") / AGE_STEP) * AGE_STEP).cast("int"))
    known = inv.join(own, "org_id", "left").crossJoin(everyone).withColumn("step", step).withColumn("at", F.least("step", oldest))
    n = F.coalesce(F.col("ages")[F.col("at")]["n"], F.lit(0))
    usual = F.col("all_ages")[F.col("at")]["days"]
    days = (n * F.coalesce(F.col("ages")[F.col("at")]["days"], usual) + k * usual) / (n + k)
    start = F.when(F.col("step") > oldest, F.col("age")).otherwise(F.col("at"))
    delay = F.greatest(F.col("age") + 1.0, F.coalesce(start + days, F.lit(0.0)))
    out = known.select(
        "invoice_id", "org_id", "customer_id", "due_date", "balance",
        F.when(F.col("due_date").isNotNull(), delay).alias("predicted_delay_days"),
        F.when(F.col("due_date").isNotNull(), n).otherwise(F.lit(0)).cast("bigint").alias("history_count"),
    )
    paid = F.date_add("due_date", F.round("predicted_delay_days").cast("int"))
    return out.select(*out.columns[:6], paid.alias("predicted_paid_date"), "history_count")
