"""Balance-sheet layouts over the node table: flat, tiered and period comparison."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FREQUENCIES = ("Weekly", "Monthly", "Quarterly", "Yearly")


def sheets_at(nodes: DataFrame, dates: list[dt.date], basis: str = "Accrual") -> DataFrame:
    """Nodes of the current balance sheets of ``basis`` dated at any of ``dates``."""
    return nodes.filter(
        (F.col("report_type") == "balance_sheet")
        & (F.col("basis") == basis)
        & F.col("to_date").isin(*dates)
    )


def flat_balance_sheet(nodes: DataFrame) -> DataFrame:
    """Labelled nodes in pre-order as (account, depth, balance), numbered per organization."""
    labelled = nodes.filter(F.col("label").isNotNull())
    w = Window.partitionBy("org_id").orderBy("to_date", "from_date", "report_id", "line_no")
    return labelled.select(
        "org_id",
        F.row_number().over(w).cast("int").alias("row_no"),
        F.col("label").alias("account"),
        "depth",
        F.coalesce(F.col("total"), F.lit(0)).cast("decimal(18,2)").alias("balance"),
    )


def promote_subtree(nodes: DataFrame, section: str = "Assets", child: str = "Other Current Assets") -> DataFrame:
    """Move the first ``child`` directly under the first ``section`` to a section of its own.

    The subtree lands right after that section, each node one level shallower;
    the section keeps its total. Works on ``path``: sections are re-keyed to
    2 x position, and the moved subtree to 2 x position + 1, so ordering by the
    new path gives the new pre-order. Nothing changes when there is no match.
    """
    w = Window.partitionBy("report_id")
    sec_pos = F.min(F.when((F.col("depth") == 0) & (F.col("name") == section), F.col("path")[0])).over(w)
    n = nodes.withColumn("__sec", sec_pos)
    child_pos = F.min(
        F.when(
            (F.col("depth") == 1) & (F.col("name") == child) & (F.col("path")[0] == F.col("__sec")),
            F.col("path")[1],
        )
    ).over(w)
    n = n.withColumn("__child", child_pos)
    moved = (
        F.col("__child").isNotNull()
        & (F.size("path") >= 2)
        & (F.col("path")[0] == F.col("__sec"))
        & (F.col("path")[1] == F.col("__child"))
    )
    head = F.col("path")[0] * 2
    new_path = F.when(F.col("__moved"), F.concat(F.array(head + 1), F.slice("path", 3, 1 << 30))).otherwise(
        F.concat(F.array(head), F.slice("path", 2, 1 << 30))
    )
    return (
        n.withColumn("__moved", moved)
        .withColumn("path", new_path)
        .withColumn("depth", F.when(F.col("__moved"), F.col("depth") - 1).otherwise(F.col("depth")))
        .drop("__sec", "__child", "__moved")
    )


def tiered_balance_sheet(nodes: DataFrame) -> DataFrame:
    """Labelled nodes with the total in exactly one of grand/sub/first total columns."""
    labelled = nodes.filter(F.col("label").isNotNull())
    w = Window.partitionBy("org_id").orderBy("to_date", "from_date", "report_id", "path")
    t = F.coalesce(F.col("total"), F.lit(0)).cast("decimal(18,2)")
    none = F.lit(None).cast("decimal(18,2)")
    grand = F.col("depth") == 0
    sub = ~grand & F.col("is_group")
    return labelled.select(
        "org_id",
        F.row_number().over(w).cast("int").alias("row_no"),
        F.col("label").alias("account"),
        F.when(~grand & ~sub, t).otherwise(none).alias("first_total"),
        F.when(sub, t).otherwise(none).alias("sub_total"),
        F.when(grand, t).otherwise(none).alias("grand_total"),
    )


def shift_date(d: dt.date, frequency: str, k: int) -> dt.date:
    """``d`` less k weeks, months, quarters or years (day clamped to the month's length)."""
    if frequency == "Weekly":
        return d - dt.timedelta(weeks=k)
    months = {"Monthly": 1, "Quarterly": 3, "Yearly": 12}.get(frequency)
    if months is None:
        return d
    total = d.year * 12 + (d.month - 1) - months * k
    y, m = divmod(total, 12)
    return dt.date(y, m + 1, min(d.day, calendar.monthrange(y, m + 1)[1]))


def comparison_dates(as_of: dt.date, frequency: str, n: int) -> list[dt.date]:
    """d_0..d_n for ``n`` from 0 to 4; an unknown frequency gives only d_0."""
    if not 0 <= int(n) <= 4:
        raise ValueError(f"a report compares 0 to 4 earlier periods, not {n}")
    if frequency not in FREQUENCIES:
        return [as_of]
    return [shift_date(as_of, frequency, k) for k in range(int(n) + 1)]


def compare_periods(rows: DataFrame, key: list[str], value: str, dates: list[dt.date], dtype: str) -> DataFrame:
    """Widen (key..., to_date, value) rows into current, prev_1..prev_4 columns by date.

    The date grid has at most five entries, so it is a literal map; one
    aggregation on the key produces every column.
    """
    grid = F.create_map(*[x for k, d in enumerate(dates) for x in (F.lit(d), F.lit(k))])
    tagged = rows.withColumn("__k", grid[F.col("to_date")])
    cols = []
    for k, name in enumerate(["current", "prev_1", "prev_2", "prev_3", "prev_4"]):
        if k < len(dates):
            cols.append(F.max(F.when(F.col("__k") == k, F.col(value))).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return tagged.groupBy(*key).agg(*cols)


def balance_sheet_comparison(nodes: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Per (org, account, occurrence): its total in each sheet, null where absent."""
    labelled = nodes.filter(F.col("label").isNotNull())
    w = Window.partitionBy("report_id", "label").orderBy("line_no")
    rows = labelled.select(
        "org_id",
        "to_date",
        F.col("label").alias("account"),
        F.row_number().over(w).cast("int").alias("occurrence"),
        F.coalesce(F.col("total"), F.lit(0)).cast("decimal(18,2)").alias("total"),
    )
    return compare_periods(rows, ["org_id", "account", "occurrence"], "total", dates, "decimal(18,2)")
