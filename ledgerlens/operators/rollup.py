"""Report trees rolled up from general-ledger postings.

A posting carries ``name_path``, its chain of names from the report group down
to the posting account. Every prefix of a path is a tree node, and a node's
total is the sum of the postings under it. Postings are first pre-aggregated per
(organization, period, full path), so the prefix explosion runs over distinct
paths, not over raw postings, and the trees are numbered with windows over one
organization-period at a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.aging import month_ends

MONEY_SUM = "decimal(28,2)"

# The fixed layout of a P&L: sections in order, each with its groups in order.
PNL_LAYOUT = (
    ("Gross Profit", ("Operating Income", "Cost of Goods Sold")),
    ("Operating Profit", ("Operating Expense",)),
    ("Net Profit/Loss", ("Non Operating Income", "Non Operating Expense")),
)
PNL_GROUPS = tuple(g for _, gs in PNL_LAYOUT for g in gs)


def postings_of(postings: DataFrame, report_type: str, basis: str) -> DataFrame:
    """Distinct postings of one report type and basis with a non-empty name path.

    Copies of a posting agree in all columns, so only those that a rollup reads are compared.
    """
    return (
        postings.filter((F.col("report_type") == report_type) & (F.col("basis") == basis))
        .select("posting_id", "org_id", "account_id", "date", "name_path", "amount")
        .distinct()
        .filter(F.size("name_path") >= 1)
    )


def prefix_totals(leaf: DataFrame, by: list[str]) -> DataFrame:
    """From per-path sums (``s``, ``acct``) to per-node sums for every path prefix.

    Output per (by..., node_path): ``total``, ``account_id`` (smallest account of
    postings ending exactly at the node) and ``has_child`` (a longer path exists).
    """
    n = F.size("name_path")
    exploded = leaf.select(*by, "name_path", "s", "acct", F.explode(F.sequence(F.lit(1), n)).alias("L"))
    return exploded.groupBy(*by, F.slice("name_path", 1, F.col("L")).alias("node_path")).agg(
        F.sum("s").alias("total"),
        F.min(F.when(F.col("L") == n, F.col("acct"))).alias("account_id"),
        F.max(F.col("L") < n).alias("has_child"),
    )


def _layout_index(first: Column) -> tuple[Column, Column]:
    sec = F.lit(None).cast("int")
    grp = F.lit(None).cast("int")
    for si, (_, groups) in enumerate(PNL_LAYOUT):
        for gi, g in enumerate(groups):
            sec = F.when(first == g, F.lit(si)).otherwise(sec)
            grp = F.when(first == g, F.lit(gi)).otherwise(grp)
    return sec, grp


def group_sums(pnl_postings: DataFrame) -> DataFrame:
    """Per (org, month): the five group totals (0 when none)."""
    first = F.element_at("name_path", 1)
    return pnl_postings.groupBy("org_id", F.trunc("date", "month").alias("month")).agg(
        *[F.coalesce(F.sum(F.when(first == g, F.col("amount"))), F.lit(0)).alias(g) for g in PNL_GROUPS]
    )


def section_totals(groups: DataFrame) -> dict[str, Column]:
    gross = F.col("Operating Income") - F.col("Cost of Goods Sold")
    operating = gross - F.col("Operating Expense")
    net = operating + F.col("Non Operating Income") - F.col("Non Operating Expense")
    return {"Gross Profit": gross, "Operating Profit": operating, "Net Profit/Loss": net}


def rollup_pnl(postings: DataFrame, basis: str = "Accrual") -> DataFrame:
    """Monthly P&L trees per organization: sections, the five groups and every account below."""
    p = postings_of(postings, "profit_and_loss", basis).filter(F.element_at("name_path", 1).isin(*PNL_GROUPS))
    month = F.trunc("date", "month")
    leaf = p.groupBy("org_id", month.alias("month"), "name_path").agg(
        F.sum("amount").alias("s"), F.min("account_id").alias("acct")
    )
    nodes = prefix_totals(leaf, ["org_id", "month"])
    below = nodes.filter(F.size("node_path") >= 2)
    own_group = nodes.filter(F.size("node_path") == 1).select(
        "org_id", "month", F.col("node_path")[0].alias("g"), F.col("account_id").alias("g_acct")
    )

    sums = group_sums(p)
    sections = section_totals(sums)
    fixed = F.array(
        *[
            F.struct(
                F.lit(name).alias("name"),
                F.lit(si).alias("sec"),
                F.lit(-1).alias("grp"),
                F.array().cast("array<string>").alias("node_path"),
                sections[name].alias("total"),
            )
            for si, (name, _) in enumerate(PNL_LAYOUT)
        ],
        *[
            F.struct(
                F.lit(g).alias("name"),
                F.lit(si).alias("sec"),
                F.lit(gi).alias("grp"),
                F.array(F.lit(g)).alias("node_path"),
                F.col(f"`{g}`").alias("total"),
            )
            for si, (_, groups) in enumerate(PNL_LAYOUT)
            for gi, g in enumerate(groups)
        ],
    )
    top = (
        sums.select("org_id", "month", F.inline(fixed))
        .join(own_group.withColumnRenamed("g", "name"), ["org_id", "month", "name"], "left")
        .select(
            "org_id", "month", "name", "sec", "grp", "node_path",
            F.col("total").cast(MONEY_SUM).alias("total"),
            F.lit(True).alias("is_group"),
            F.when(F.col("grp") >= 0, F.col("g_acct")).alias("account_id"),
            F.when(F.col("grp") < 0, F.lit(0)).otherwise(F.lit(1)).alias("depth"),
        )
    )
    sec, grp = _layout_index(F.col("node_path")[0])
    deep = below.select(
        "org_id", "month",
        F.element_at("node_path", -1).alias("name"),
        sec.alias("sec"), grp.alias("grp"), "node_path",
        F.col("total").cast(MONEY_SUM).alias("total"),
        F.col("has_child").alias("is_group"),
        "account_id",
        F.size("node_path").alias("depth"),
    )
    tree = top.unionByName(deep)
    w = Window.partitionBy("org_id", "month").orderBy("sec", "grp", "node_path")
    return tree.select(
        "org_id",
        F.lit(basis).alias("basis"),
        F.col("month").alias("from_date"),
        F.last_day("month").alias("to_date"),
        F.row_number().over(w).cast("int").alias("line_no"),
        F.col("depth").cast("int").alias("depth"),
        "name",
        "total",
        "is_group",
        F.col("account_id").cast("bigint").alias("account_id"),
    )


def pnl_rollup_trend(postings: DataFrame, first_month: dt.date, last_month: dt.date, basis: str = "Accrual") -> DataFrame:
    """Monthly net profit and revenue per organization from postings, 0 for empty months.

    Every organization with a posting of this report type and basis is listed.
    """
    p = postings_of(postings, "profit_and_loss", basis).filter(F.element_at("name_path", 1).isin(*PNL_GROUPS))
    sums = group_sums(p)
    net = section_totals(sums)["Net Profit/Loss"]
    per_month = sums.select(
        "org_id", "month", net.alias("net_profit"), (F.col("`Operating Income`") + F.col("`Non Operating Income`")).alias("revenue")
    )
    listed = postings.filter((F.col("report_type") == "profit_and_loss") & (F.col("basis") == basis))
    spine = listed.select("org_id").distinct().select(
        "org_id", F.explode(F.sequence(F.lit(first_month), F.lit(last_month), F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    out = spine.join(per_month, ["org_id", "month"], "left")
    return out.select(
        "org_id",
        F.lit(basis).alias("basis"),
        "month",
        F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue"),
        F.coalesce("net_profit", F.lit(0)).cast(MONEY_SUM).alias("net_profit"),
    )


def rollup_balance_sheet(postings: DataFrame, first: dt.date, last: dt.date, basis: str = "Accrual") -> DataFrame:
    """Balance-sheet trees per organization at every month end: each node sums postings to date.

    Postings are bucketed by the month end they first count at (earlier ones
    into the first month end), summed per node and bucket, and turned into
    running totals over the month ends with a window per (organization, node).
    A node enters the trees from the month end of its first posting on.
    """
    ends = month_ends(first, last)
    lo, hi = F.lit(ends[0]), F.lit(ends[-1])
    p = postings_of(postings, "balance_sheet", basis)
    at = F.greatest(F.last_day("date"), lo)
    leaf = p.filter(at <= hi).groupBy("org_id", at.alias("as_of"), "name_path").agg(
        F.sum("amount").alias("s"), F.min("account_id").alias("acct")
    )
    deltas = prefix_totals(leaf, ["org_id", "as_of"])
    starts = deltas.groupBy("org_id", "node_path").agg(F.min("as_of").alias("start"))
    month_starts = F.sequence(F.trunc("start", "month"), F.trunc(hi, "month"), F.expr("INTERVAL 1 MONTH"))
    spine = starts.select("org_id", "node_path", F.explode(month_starts).alias("m")).select(
        "org_id", "node_path", F.last_day("m").alias("as_of")
    )
    w = Window.partitionBy("org_id", "node_path").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    running = spine.join(deltas, ["org_id", "node_path", "as_of"], "left").select(
        "org_id",
        "node_path",
        "as_of",
        F.sum(F.coalesce("total", F.lit(0))).over(w).alias("total"),
        F.min("account_id").over(w).alias("account_id"),
        (F.coalesce(F.max(F.col("has_child").cast("int")).over(w), F.lit(0)) > 0).alias("is_group"),
    )
    tw = Window.partitionBy("org_id", "as_of").orderBy("node_path")
    return running.select(
        "org_id",
        F.lit(basis).alias("basis"),
        F.col("as_of").alias("from_date"),
        F.col("as_of").alias("to_date"),
        F.row_number().over(tw).cast("int").alias("line_no"),
        (F.size("node_path") - 1).cast("int").alias("depth"),
        F.element_at("node_path", -1).alias("name"),
        F.col("total").cast(MONEY_SUM).alias("total"),
        "is_group",
        F.col("account_id").cast("bigint").alias("account_id"),
    )


def balance_sheet_rollup_comparison(postings: DataFrame, dates: list[dt.date], basis: str = "Accrual") -> DataFrame:
    """Per (org, account path): rolled-up balance at d_0..d_n, null where the node is absent."""
    p = postings_of(postings, "balance_sheet", basis)
    ordered = sorted(set(dates))
    bucket = F.lit(None).cast("date")
    for d in reversed(ordered):
        bucket = F.when(F.col("date") <= F.lit(d), F.lit(d)).otherwise(bucket)
    leaf = p.withColumn("b", bucket).filter(F.col("b").isNotNull()).groupBy("org_id", "b", "name_path").agg(
        F.sum("amount").alias("s"), F.min("account_id").alias("acct")
    )
    nodes = prefix_totals(leaf, ["org_id", "b"])
    cols = []
    for k, name in enumerate(["current", "prev_1", "prev_2", "prev_3", "prev_4"]):
        if k < len(dates):
            upto = F.col("b") <= F.lit(dates[k])
            cols.append(
                F.when(F.max(upto.cast("int")) == 1, F.sum(F.when(upto, F.col("total")))).cast(MONEY_SUM).alias(name)
            )
        else:
            cols.append(F.lit(None).cast(MONEY_SUM).alias(name))
    out = nodes.groupBy("org_id", "node_path").agg(*cols)
    return out.select(
        "org_id",
        F.concat_ws(" > ", "node_path").alias("account_path"),
        (F.size("node_path") - 1).cast("int").alias("depth"),
        "current", "prev_1", "prev_2", "prev_3", "prev_4",
    )
