"""Aging of outstanding documents.

Two schemes exist and must not be merged: *overdue* aging counts days past due
at an as-of date (receivables/payables reports), *due* aging counts days until
due (bill settlement).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import (
    OVERDUE_COLUMNS,
    OVERDUE_LABELS,
    due_bucket,
    is_open,
    overdue_bucket,
)


def open_documents(docs: DataFrame) -> DataFrame:
    """Documents still outstanding: not draft/void/paid and with a positive balance."""
    return docs.filter(is_open("status", "balance"))


def age_overdue(docs: DataFrame, as_of: dt.date) -> DataFrame:
    """Keep documents due on or before ``as_of``; add ``days_overdue`` and ``bucket``.

    A null due date is dropped; a document due on ``as_of`` itself is 'Current'.
    """
    d = F.lit(as_of)
    return (
        docs.filter(F.col("due_date") <= d)
        .withColumn("days_overdue", F.datediff(d, F.col("due_date")))
        .withColumn("bucket", overdue_bucket("days_overdue"))
    )


def fcy_amount(amount: str = "balance", rate: str = "exchange_rate", columns: list[str] | None = None):
    """Amount in the document's own currency: amount / rate, null for a null or zero rate.

    When ``columns`` (the table's columns) has no rate column at all, the
    amount itself is the foreign-currency amount.
    """
    if columns is not None and rate not in columns:
        return F.col(amount)
    return F.try_divide(F.col(amount), F.col(rate))


def aging_summary(aged: DataFrame, party_id: str, party_name: str) -> DataFrame:
    """Per (org, party): foreign-currency total, the five bucket sums and the total.

    Money is summed first per (org, party, name) in a hash aggregate with a
    map-side partial step, so a hot customer is reduced before any shuffle.
    A second, small aggregation over one row per name variant then picks the
    smallest name and adds the partial sums. Bucket sums are conditional sums,
    so there is no pivot pass.
    """
    money = "decimal(28,2)"
    per_name = aged.groupBy("org_id", party_id, party_name).agg(
        F.sum(fcy_amount(columns=aged.columns)).alias("__fcy"),
        *[
            F.sum(F.when(F.col("bucket") == label, F.col("balance"))).alias(name)
            for label, name in zip(OVERDUE_LABELS, OVERDUE_COLUMNS)
        ],
        F.sum("balance").alias("total"),
    )
    return per_name.groupBy("org_id", party_id).agg(
        F.min(party_name).alias(party_name),
        F.bround(F.coalesce(F.sum("__fcy"), F.lit(0)), 2).cast(money).alias("total_fcy"),
        *[F.coalesce(F.sum(name), F.lit(0)).cast(money).alias(name) for name in OVERDUE_COLUMNS],
        F.coalesce(F.sum("total"), F.lit(0)).cast(money).alias("total"),
    )


def age_to_due(docs: DataFrame, as_of: dt.date) -> DataFrame:
    """Add ``days_to_due`` (due date less as-of) and its due-date ``aging_bucket``."""
    return docs.withColumn("days_to_due", F.datediff(F.col("due_date"), F.lit(as_of))).withColumn(
        "aging_bucket", due_bucket("days_to_due")
    )


def month_ends(first: dt.date, last: dt.date):
    """Column-free helper: the month ends from ``first``'s month to ``last``'s month."""
    out = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        nxt = dt.date(y + (m // 12), m % 12 + 1, 1)
        out.append(nxt - dt.timedelta(days=1))
        y, m = nxt.year, nxt.month
    return out


def aging_history(open_docs: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Overdue aging repeated at every month end from ``first`` to ``last``, per org.

    Instead of copying every document once per month end, each document emits
    at most two rows for the month ends that fall 0-45 days after its due date
    (the four small buckets) plus one event at the first month end more than 45
    days after it. Running sums over the month ends of each organization then
    give the '>45 days' column and the document count. The work is linear in
    the documents plus organizations x month ends.
    """
    ends = month_ends(first, last)
    lo, hi = F.lit(ends[0]), F.lit(ends[-1])
    money = "decimal(28,2)"
    docs = open_docs.filter(F.col("due_date").isNotNull()).select("org_id", "due_date", "balance")

    m1 = F.last_day("due_date")
    m2 = F.last_day(F.add_months(F.trunc("due_date", "month"), 1))
    near = (
        docs.select(
            "org_id",
            "due_date",
            "balance",
            F.explode(F.array(m1, m2)).alias("as_of"),
        )
        .withColumn("days", F.datediff("as_of", "due_date"))
        .filter((F.col("days") <= 45) & F.col("as_of").between(lo, hi))
        .withColumn("bucket", overdue_bucket("days"))
    )
    near_sums = near.groupBy("org_id", "as_of").agg(
        *[
            F.sum(F.when(F.col("bucket") == label, F.col("balance"))).alias(name)
            for label, name in zip(OVERDUE_LABELS[:4], OVERDUE_COLUMNS[:4])
        ]
    )

    # A document is counted from the first month end on/after its due date and
    # sits in '>45 days' from the first month end more than 45 days after it.
    # Events before the first month end of the range count from its start.
    kept_at = F.greatest(m1, lo)
    late_at = F.greatest(F.last_day(F.date_add("due_date", 46)), lo)
    events = docs.select(
        "org_id",
        F.explode(
            F.array(
                F.struct(kept_at.alias("at"), F.lit(1).alias("n"), F.lit(None).cast("decimal(18,2)").alias("amt")),
                F.struct(late_at.alias("at"), F.lit(0).alias("n"), F.col("balance").alias("amt")),
            )
        ).alias("e"),
    ).filter(F.col("e.at") <= hi)
    deltas = events.groupBy("org_id", F.col("e.at").alias("as_of")).agg(
        F.sum("e.n").alias("d_count"), F.sum("e.amt").alias("d_late")
    )

    spine = (
        deltas.select("org_id")
        .distinct()
        .select("org_id", F.explode(F.array(*[F.lit(d) for d in ends])).alias("as_of"))
    )
    w = Window.partitionBy("org_id").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    running = (
        spine.join(deltas, ["org_id", "as_of"], "left")
        .select(
            "org_id",
            "as_of",
            F.sum(F.coalesce("d_count", F.lit(0))).over(w).alias("invoice_count"),
            F.sum(F.coalesce("d_late", F.lit(0))).over(w).alias("days_over_45"),
        )
        .filter(F.col("invoice_count") > 0)
    )
    out = running.join(near_sums, ["org_id", "as_of"], "left")
    cols = [F.coalesce(F.col(c), F.lit(0)).cast(money).alias(c) for c in OVERDUE_COLUMNS]
    out = out.select("org_id", "as_of", *cols, F.col("invoice_count").cast("bigint").alias("invoice_count"))
    total = sum((F.col(c) for c in OVERDUE_COLUMNS[1:]), F.col(OVERDUE_COLUMNS[0]))
    return out.select(
        "org_id", "as_of", *OVERDUE_COLUMNS, total.cast(money).alias("total"), "invoice_count"
    )
