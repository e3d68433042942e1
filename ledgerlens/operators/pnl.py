"""P&L analytics over the node table of current profit-and-loss reports.

Sections are depth-0 nodes and groups depth-1 nodes. Name tests are
case-sensitive substring tests on ``name`` (missing as ''), never on the total
label, and a null total counts as 0. Every metric is one hash aggregation per
report: first/last matches use ``min_by``/``max_by`` over the line number with a
FILTER clause, sums are filtered sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import accounting_amount, percent_label
from ledgerlens.operators import balance_sheet as bs

REPORT_OUT = ["report_id", "org_id", "basis", "from_date", "to_date"]
MONEY_SUM = "decimal(28,2)"


def prepared(nodes: DataFrame) -> DataFrame:
    """P&L nodes with ``nm`` (name, '' when missing) and ``t`` (total, 0 when null)."""
    return nodes.filter(F.col("report_type") == "profit_and_loss").withColumn(
        "nm", F.coalesce(F.col("name"), F.lit(""))
    ).withColumn("t", F.coalesce(F.col("total"), F.lit(0).cast("decimal(18,2)")))


def _pick(func: str, section: str, alias: str) -> Column:
    """Total of the first (``min_by``) or last (``max_by``) section named exactly ``section``."""
    e = F.expr(f"{func}(t, line_no) FILTER (WHERE depth = 0 AND nm = '{section}')")
    return F.coalesce(e, F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)").alias(alias)


def _sum_where(cond: str, alias: str) -> Column:
    return F.coalesce(F.expr(f"sum(t) FILTER (WHERE {cond})"), F.lit(0)).cast(MONEY_SUM).alias(alias)


def per_report(reports: DataFrame, nodes: DataFrame, *aggs: Column) -> DataFrame:
    """Aggregate ``nodes`` per report and attach to every current P&L report (empty ones too)."""
    agg = prepared(nodes).groupBy("report_id").agg(*aggs)
    base = reports.filter(F.col("report_type") == "profit_and_loss").select(*REPORT_OUT)
    return base.join(agg, "report_id", "left")


INCOME = "depth = 1 AND nm LIKE '%Income%'"
EXPENSE_OR_COST = "depth = 1 AND (nm LIKE '%Expense%' OR nm LIKE '%Cost%')"


def _fill(df: DataFrame, cols: list[str], dtype: str) -> DataFrame:
    for c in cols:
        df = df.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast(dtype))
    return df


def pnl_metrics(reports: DataFrame, nodes: DataFrame) -> DataFrame:
    """Last-match profit lines, revenue, remaining expense/cost groups and three margins."""
    out = per_report(
        reports,
        nodes,
        _pick("max_by", "Gross Profit", "gross_profit"),
        _pick("max_by", "Operating Profit", "operating_profit"),
        _pick("max_by", "Net Profit/Loss", "net_profit"),
        _sum_where(INCOME, "total_revenue"),
        _sum_where(f"{EXPENSE_OR_COST} AND NOT nm LIKE '%Income%'", "total_expenses"),
    )
    out = _fill(out, ["gross_profit", "operating_profit", "net_profit"], "decimal(18,2)")
    out = _fill(out, ["total_revenue", "total_expenses"], MONEY_SUM)
    rev = F.col("total_revenue")

    def margin(c: str) -> Column:
        return F.when(rev > 0, F.col(c).cast("double") * 100.0 / rev.cast("double")).otherwise(F.lit(0.0))

    return out.select(
        *REPORT_OUT, "gross_profit", "operating_profit", "net_profit", "total_revenue", "total_expenses",
        margin("gross_profit").alias("gross_margin"),
        margin("operating_profit").alias("operating_margin"),
        margin("net_profit").alias("net_margin"),
    )


def margin_table(metrics: DataFrame) -> DataFrame:
    """The three margins of each report as labelled rows."""
    items = F.array(
        F.struct(F.lit(1).alias("line_no"), F.lit("Gross Margin").alias("margin_type"), F.col("gross_margin").alias("percentage")),
        F.struct(F.lit(2).alias("line_no"), F.lit("Operating Margin").alias("margin_type"), F.col("operating_margin").alias("percentage")),
        F.struct(F.lit(3).alias("line_no"), F.lit("Net Margin").alias("margin_type"), F.col("net_margin").alias("percentage")),
    )
    return metrics.select("report_id", "org_id", F.inline(items))


def expense_ratio(reports: DataFrame, nodes: DataFrame) -> DataFrame:
    """Income, expenses (keywords tested independently) and their ratio, 'N/A' without income."""
    out = per_report(
        reports,
        nodes,
        _sum_where(INCOME, "total_income"),
        _sum_where(EXPENSE_OR_COST, "total_expenses"),
    )
    out = _fill(out, ["total_income", "total_expenses"], MONEY_SUM)
    inc = F.col("total_income")
    ratio = F.when(inc > 0, F.col("total_expenses").cast("double") * 100.0 / inc.cast("double"))
    return out.withColumn("expense_ratio", ratio).withColumn("ratio_label", percent_label("expense_ratio")).select(
        *REPORT_OUT, "total_income", "total_expenses", "expense_ratio", "ratio_label"
    )


def pnl_headline(reports: DataFrame, nodes: DataFrame) -> DataFrame:
    """First-match profit lines and the sum of expense groups (cost groups left out)."""
    out = per_report(
        reports,
        nodes,
        _pick("min_by", "Gross Profit", "gross_profit"),
        _pick("min_by", "Operating Profit", "operating_profit"),
        _pick("min_by", "Net Profit/Loss", "net_profit"),
        _sum_where("depth = 1 AND nm LIKE '%Expense%'", "total_expenses"),
    )
    out = _fill(out, ["gross_profit", "operating_profit", "net_profit"], "decimal(18,2)")
    out = _fill(out, ["total_expenses"], MONEY_SUM)
    return out.select(*REPORT_OUT, "gross_profit", "operating_profit", "net_profit", "total_expenses")


def net_profit_band(headline: DataFrame) -> DataFrame:
    """Net profit, its side of zero and the display bound max(1.2 x |net|, 100000)."""
    net = F.col("net_profit")
    bound = F.greatest(F.abs(net) * F.lit(1.2).cast("decimal(2,1)"), F.lit(100000).cast("decimal(21,3)"))
    return headline.select(
        *REPORT_OUT, "net_profit", F.signum(net).cast("int").alias("side"), bound.cast("decimal(30,3)").alias("bound")
    )


def pnl_waterfall(reports: DataFrame, nodes: DataFrame) -> DataFrame:
    """Revenue, then each positive expense/cost group negated, then the closing net step."""
    p = prepared(nodes)
    base = reports.filter(F.col("report_type") == "profit_and_loss").select(*REPORT_OUT)
    revenue = (
        p.groupBy("report_id")
        .agg(F.expr(f"sum(t) FILTER (WHERE {INCOME})").alias("amount"))
        .filter(F.col("amount") > 0)
        .select("report_id", F.lit(0).alias("ord"), F.lit("Revenue").alias("step_name"), "amount")
    )
    costs = p.filter(F.expr(EXPENSE_OR_COST) & (F.col("t") > 0)).select(
        "report_id", F.col("line_no").alias("ord"), F.col("nm").alias("step_name"), (-F.col("t")).alias("amount")
    )
    steps = revenue.unionByName(costs).withColumn("amount", F.col("amount").cast(MONEY_SUM))
    w = Window.partitionBy("report_id").orderBy("ord")
    relative = steps.select(
        "report_id",
        F.row_number().over(w).cast("int").alias("step_no"),
        "step_name",
        "amount",
        F.lit("relative").alias("kind"),
        F.sum("amount").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast(MONEY_SUM).alias("running_total"),
    )
    closing_sums = relative.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")
    )
    closing = base.join(closing_sums, "report_id", "left").select(
        "report_id",
        (F.coalesce(F.col("n"), F.lit(0)) + 1).cast("int").alias("step_no"),
        F.lit("Net Profit/Loss").alias("step_name"),
        F.coalesce(F.col("s"), F.lit(0)).cast(MONEY_SUM).alias("amount"),
        F.lit("total").alias("kind"),
        F.coalesce(F.col("s"), F.lit(0)).cast(MONEY_SUM).alias("running_total"),
    )
    out = base.join(relative, "report_id").unionByName(base.join(closing, "report_id"))
    return out.select(*REPORT_OUT, "step_no", "step_name", "amount", "kind", "running_total")


def expense_breakdown(nodes: DataFrame, parent_depth: int = 1) -> DataFrame:
    """Positive direct children of nodes at ``parent_depth`` named with 'Expense', with shares.

    Each node carries its parent's name from the numbering window, so this is
    one filter over the node table and a share window per report.
    """
    p = prepared(nodes)
    kids = p.filter(
        (F.col("depth") == parent_depth + 1)
        & (F.col("t") > 0)
        & F.coalesce(F.col("parent_name"), F.lit("")).contains("Expense")
    )
    w = Window.partitionBy("report_id")
    return kids.select(
        *REPORT_OUT,
        "line_no",
        F.coalesce(F.col("name"), F.lit("Unknown")).alias("name"),
        F.col("t").alias("total"),
        (F.col("t").cast("double") / F.sum(F.col("t").cast("double")).over(w)).alias("share"),
    )


def section_summary(nodes: DataFrame) -> DataFrame:
    """Sections in report order with total and a positive/negative/neutral class."""
    p = prepared(nodes).filter(F.col("depth") == 0)
    nm = F.col("nm")
    cls = (
        F.when(nm.contains("Profit") | nm.contains("Income"), "positive")
        .when(nm.contains("Loss") | nm.contains("Expense"), "negative")
        .otherwise("neutral")
    )
    return p.select(*REPORT_OUT, "line_no", nm.alias("section_name"), F.col("t").alias("total"), cls.alias("class"))


def pnl_statement(nodes: DataFrame) -> DataFrame:
    """Indented, formatted statement rows for depths 0-2, in pre-order."""
    p = prepared(nodes).filter(F.col("depth") <= 2)
    w = Window.partitionBy("report_id").orderBy("line_no")
    kind = F.when(F.col("depth") == 0, "section").when(F.col("depth") == 1, "account").otherwise("sub_account")
    return p.select(
        *REPORT_OUT,
        F.row_number().over(w).cast("int").alias("row_no"),
        F.concat(F.repeat(F.lit("  "), F.col("depth")), F.col("nm")).alias("account"),
        F.col("t").alias("amount"),
        accounting_amount("t").alias("formatted"),
        F.col("depth").alias("level"),
        kind.alias("type"),
    )


def pnl_two_level(nodes: DataFrame) -> DataFrame:
    """Each section's direct children, then the section itself; amounts in the first tier."""
    p = nodes.filter((F.col("report_type") == "profit_and_loss") & (F.col("depth") <= 1))
    # Appending a maximal position to a section's path sorts it after its children.
    key = F.when(F.col("depth") == 0, F.concat(F.col("path"), F.array(F.lit(2147483647)))).otherwise(F.col("path"))
    w = Window.partitionBy("report_id").orderBy(key)
    return p.select(
        "report_id", "org_id", "from_date", "to_date",
        F.row_number().over(w).cast("int").alias("row_no"),
        F.col("name").alias("account"),
        F.coalesce(F.col("total"), F.lit(0)).cast("decimal(18,2)").alias("first_total"),
        F.lit(None).cast("decimal(18,2)").alias("sub_total"),
        F.lit(None).cast("decimal(18,2)").alias("grand_total"),
    )


def net_profit_trend(headline: DataFrame, first_month, last_month) -> DataFrame:
    """Net profit per (org, basis) and month from monthly reports; 0 where a month has none."""
    monthly = headline.filter(
        (F.trunc("from_date", "month") == F.col("from_date")) & (F.last_day("from_date") == F.col("to_date"))
    ).select("org_id", "basis", F.col("from_date").alias("month"), "net_profit")
    keys = headline.select("org_id", "basis").distinct()
    spine = keys.select(
        "org_id", "basis",
        F.explode(F.sequence(F.lit(first_month), F.lit(last_month), F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    per_month = monthly.groupBy("org_id", "basis", "month").agg(F.first("net_profit").alias("net_profit"))
    out = spine.join(per_month, ["org_id", "basis", "month"], "left")
    return out.select(
        "org_id", "basis", "month",
        F.coalesce(F.col("net_profit"), F.lit(0)).cast("decimal(18,2)").alias("net_profit"),
        F.col("net_profit").isNotNull().alias("has_report"),
    )


def non_zero_accounts(nodes: DataFrame) -> DataFrame:
    """Drop childless account nodes whose total is 0 or null; keep every group and section."""
    zero_leaf = (~F.col("is_group")) & F.col("account_id").isNotNull() & (F.coalesce(F.col("total"), F.lit(0)) == 0)
    return nodes.filter(~zero_leaf).select("report_id", "org_id", "line_no", "depth", "label", "total", "is_group")


def compare_months(reports: DataFrame, nodes: DataFrame, month: dt.date) -> DataFrame:
    """Per (org, basis, account path): the month beside earlier ones, from reports that cover one calendar month each.

    ``current``, ``previous_month`` and ``last_year`` are 0 if that month's report lacks the account and null
    if there is no such report; the years to date add up the reports that exist. Every account path is
    summed once, whatever the number of months.
    """
    months = compared_months(month)
    named = {"current": months[:1], "previous_month": [bs.shift_date(month, "Monthly", 1)], "last_year": [bs.shift_date(month, "Yearly", 1)]}
    named |= {"year_to_date": months[: month.month], "last_year_to_date": [bs.shift_date(m, "Yearly", 1) for m in months[: month.month]]}
    keys = ["org_id", "basis"]
    sums = nodes.groupBy(*keys, "account_path").agg(*(F.sum(F.when(F.col("from_date").isin(days), F.col("total"))).alias(name) for name, days in named.items()))
    filed = reports.groupBy(*keys).agg(*(F.max(F.col("from_date").isin(days)).alias(f"has_{name}") for name, days in named.items()))
    figures = {name: F.when(F.col(f"has_{name}"), F.coalesce(name, F.lit(0))).cast(MONEY_SUM).alias(name) for name in named}
    same = [F.col(f"s.{k}").eqNullSafe(F.col(f"f.{k}")) for k in keys]
    found = sums.alias("s").join(filed.alias("f"), same[0] & same[1]).select("s.org_id", "s.basis", "account_path", *figures.values())
    change = F.col("current") - F.col("previous_month")
    share = F.when(F.col("previous_month") != 0, change.cast("double") * 100 / F.abs("previous_month").cast("double"))
    return found.select(
        *keys, "account_path", "current", "previous_month", "last_year", change.cast(MONEY_SUM).alias("change"), share.alias("change_pct"),
        "year_to_date", "last_year_to_date",
    )


def compared_months(month: dt.date) -> list[dt.date]:
    """First days of all months that a comparison for ``month`` reads, itself first: both years to date and the month before."""
    this_year = [bs.shift_date(month, "Monthly", k) for k in range(month.month)]
    return [*this_year, *(bs.shift_date(m, "Yearly", 1) for m in this_year), bs.shift_date(month, "Monthly", 1)]
