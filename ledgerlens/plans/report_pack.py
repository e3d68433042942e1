"""The month-end pack: one layout of printed cells for key figures, coverage, aging totals and the balance sheet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import day_month_year, indent_label, percent_label, plain_amount, signed_amount
from ledgerlens.operators import balance_sheet as bs
from ledgerlens.operators import pnl
from ledgerlens.operators import report_tree as rt
from ledgerlens.plans import periods, receivables, reports
from ledgerlens.plans.exports import AGING_HEADERS, comparison_headers
from ledgerlens.session import fresh_folder
from ledgerlens.sources.writers import write_csv

#: Key figures in print order: item, amount and margin.
FIGURES = (
    ("Net Profit/Loss", "net_profit", "net_margin"), ("Gross Profit", "gross_profit", "gross_margin"),
    ("Operating Profit", "operating_profit", "operating_margin"), ("Total Expenses", "total_expenses", None),
)
COVERAGE = ("Accrual P&L", "Cash P&L", "Bank Balance", "Free Cash")


def _cells(rows: DataFrame, report: str, cells: list[tuple[Column, str, Column]]) -> DataFrame:
    """A printed cell for each ``(item, heading, text)`` of every row."""
    every = [F.struct(item.alias("item"), F.lit(heading).alias("heading"), text.alias("text"), F.lit(place).alias("place")) for place, (item, heading, text) in enumerate(cells)]
    return rows.select("org_id", F.lit(report).alias("report"), F.lit(1).alias("occurrence"), F.inline(F.array(*every)))


def key_figures(spark: SparkSession, tables_dir: str, as_of: dt.date) -> DataFrame:
    """Profits, expenses and margins of the Accrual report for the month of ``as_of``."""
    first = as_of.replace(day=1)
    month = f"{reports.PNL} AND basis = 'Accrual' AND from_date = DATE'{first}' AND to_date = last_day(DATE'{first}')"
    current = rt.current_sections(reports.envelopes(spark, tables_dir, month))
    metrics = pnl.pnl_metrics(current.select(*rt.REPORT_COLUMNS), rt.nodes_of_current(current))
    cells = []
    for item, amount, margin in FIGURES:
        cells.append((F.lit(item), "Amount", signed_amount(amount)))
        if margin:
            cells.append((F.lit(item), "Margin", F.concat(percent_label(margin), F.lit(" margin"))))
    return _cells(metrics, "key_figures", cells)


def coverage(spark: SparkSession, tables_dir: str, as_of: dt.date) -> DataFrame:
    """Results and cash from the first of the month to ``as_of``."""
    lines = periods.financial_coverage_summary(spark, tables_dir, as_of.replace(day=1), as_of).filter(F.col("category").isin(*COVERAGE))
    return _cells(lines, "coverage", [(F.col("category"), "Amount", plain_amount("amount"))]).withColumn("place", F.array_position(F.array(*map(F.lit, COVERAGE)), F.col("item")).cast("int"))


def aging(spark: SparkSession, tables_dir: str, as_of: dt.date) -> DataFrame:
    """Receivables and payables by days overdue, over all counterparties."""
    found = []
    for name, job in (("AR", receivables.ar_aging_report), ("AP", receivables.ap_aging_report)):
        sums = job(spark, tables_dir, as_of).groupBy("org_id").agg(*(F.sum(c).alias(c) for c in AGING_HEADERS))
        item = F.concat(F.lit(f"{name} Aging Summary as of "), day_month_year(F.lit(as_of)))
        found.append(_cells(sums, "aging", [(item, heading, plain_amount(c)) for c, heading in AGING_HEADERS.items()]))
    return found[0].unionByName(found[1])


def balance_sheet(spark: SparkSession, tables_dir: str, as_of: dt.date, indented: bool, n: int = 3) -> DataFrame:
    """The balance sheet beside those of ``n`` earlier months; sheets match on the account as printed."""
    dates = bs.comparison_dates(as_of, "Monthly", n)
    names = comparison_headers(dates)
    headings = F.create_map(*(F.lit(x) for k, d in enumerate(dates) for x in (d, names[f"prev_{k}" if k else "current"])))
    nodes = reports.sheet_nodes(spark, tables_dir, dates).filter("label IS NOT NULL")
    nodes = nodes.withColumn("item", indent_label("label", "depth") if indented else F.col("label"))
    nth = F.row_number().over(Window.partitionBy("report_id", "item").orderBy("line_no"))
    cells = nodes.withColumn("occurrence", nth).groupBy("org_id", "item", "occurrence", headings[F.col("to_date")].alias("heading"))
    cells = cells.agg(F.max(F.coalesce("total", F.lit(0))).alias("total"), F.min("line_no").alias("place"))
    return cells.select("org_id", F.lit("balance_sheet").alias("report"), "item", "occurrence", "heading", plain_amount("total").alias("text"), "place")


def monthly_report_pack(
    spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2025, 12, 31), indented: bool = True, out_dir: str | None = None
) -> DataFrame:
    """Every organization's month-end pack, a row per printed cell, written as one CSV per organization and report.

    Accounts of the balance sheet are indented by four spaces a level unless ``indented`` is false.
    """
    parts = [job(spark, tables_dir, as_of) for job in (key_figures, coverage, aging)] + [balance_sheet(spark, tables_dir, as_of, indented)]
    cells = parts[0]
    for part in parts[1:]:
        cells = cells.unionByName(part)
    cells = cells.checkpoint(eager=True)
    folders = ["org_id", "report"]
    # A pack is a few hundred cells, so each of its reports is one task's and one file.
    in_order = cells.repartition(*folders).sortWithinPartitions(*folders, "place", "item", "occurrence", "heading")
    headers = {"item": "Item", "heading": "Heading", "text": "Text"}
    write_csv(in_order.select(*folders, "item", "heading", "text"), out_dir or fresh_folder(spark, "report_pack"), headers, folders)
    return cells.select("org_id", "report", "item", "occurrence", "heading", "text")
