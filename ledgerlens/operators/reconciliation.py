"""Reports of the bookkeeping service against the general ledger, account by account.

Every report asks for the ledger's totals between two days of its own, so postings are not copied to reports. For each
organization, report type and basis, the days that its reports begin after and end on cut the ledger into intervals. Postings
are summed by account and interval, running sums per account give its balance on each of these days, and a report's total is
the balance on its last day, less that before its first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.rollup import PNL_GROUPS, PNL_LAYOUT

LEDGER = ["org_id", "report_type", "basis"]
MONEY_SUM = "decimal(28,2)"
#: Groups that reduce the profit; each section also holds the result of those before it.
COSTS = ("Cost of Goods Sold", "Operating Expense", "Non Operating Expense")


def report_days(reports: DataFrame) -> DataFrame:
    """Per ledger, the days that its reports add to (``sign`` 1) or take from (-1), numbered ``at`` from 0 to ``days``."""
    uses = [F.struct(F.col("to_date").alias("day"), F.lit(1).alias("sign"))]
    before = F.struct(F.date_sub("from_date", 1).alias("day"), F.lit(-1).alias("sign"))
    uses = F.when(F.col("report_type") == "profit_and_loss", F.array(*uses, before)).otherwise(F.array(*uses))
    ledger = Window.partitionBy(*LEDGER)
    days = reports.select(*LEDGER, "report_id", F.inline(uses)).withColumn("at", F.dense_rank().over(ledger.orderBy("day")) - 1)
    return days.withColumn("days", F.max("at").over(ledger) + 1)


def _first_days(dates: DataFrame, days: DataFrame) -> DataFrame:
    """``at`` and ``days`` of the first report day on or after each of a ledger's ``dates`` that has one."""
    told = days.select(*LEDGER, F.col("day").alias("date"), F.struct("at", "days").alias("first")).distinct()
    later = Window.partitionBy(*LEDGER).orderBy(F.desc("date"))
    both = dates.distinct().withColumn("asked", F.lit(True)).unionByName(told, allowMissingColumns=True)
    return both.withColumn("first", F.min("first").over(later)).filter("asked AND first IS NOT NULL").select(*LEDGER, "date", "first.*")


def _prefixes(first: int) -> Column:
    """Paths of the nodes above and at a posting's account, from the ``first`` level of its names on."""
    levels = F.when(F.size("name_path") >= first, F.sequence(F.lit(first), F.size("name_path"))).otherwise(F.array().cast("array<int>"))
    return F.transform(levels, lambda i: F.array_join(F.slice("name_path", F.lit(1), i), " > ", ""))


def _profit_nodes() -> Column:
    """Nodes of the profit and loss tree that a posting counts in, with its sign; the fixed ones exist beside any posting."""
    group, above, fixed, own = F.col("name_path")[0], [], [], F.lit(None).cast("string")
    for section, groups in PNL_LAYOUT:
        above += groups
        sign = F.when(group.isin(*[g for g in above if g in COSTS]), -1).when(group.isin(*above), 1).otherwise(0)
        fixed.append(F.struct(F.lit(section).alias("account_path"), sign.alias("sign")))
        fixed += [F.struct(F.lit(f"{section} > {g}").alias("account_path"), F.when(group == g, 1).otherwise(0).alias("sign")) for g in groups]
        own = F.when(group.isin(*groups), section).otherwise(own)
    accounts = F.transform(_prefixes(2), lambda p: F.struct(F.concat(own, F.lit(" > "), p).alias("account_path"), F.lit(1).alias("sign")))
    return F.concat(F.array(*fixed), accounts)


def ledger_totals(postings: DataFrame, days: DataFrame, tasks: int) -> DataFrame:
    """``report_id``, ``account_path``, ``ledger_total`` and the ``postings`` behind it, from distinct ``postings``.

    Every step deals a ledger's rows out by date or account, so that the largest ledger is shared by many tasks.
    """
    profit = F.col("report_type") == "profit_and_loss"
    known = postings.filter(F.size("name_path") >= 1).filter((F.col("report_type") == "balance_sheet") | (profit & F.col("name_path")[0].isin(*PNL_GROUPS)))
    dated = known.repartition(tasks, *LEDGER, "date").join(_first_days(known.select(*LEDGER, "date"), days), [*LEDGER, "date"])
    leaf = dated.repartition(tasks, *LEDGER, "name_path", "at").groupBy(*LEDGER, "name_path", "at", "days").agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n"))
    balance = F.transform(_prefixes(1), lambda p: F.struct(p.alias("account_path"), F.lit(1).alias("sign")))
    counted = leaf.select(*LEDGER, "at", "days", "amount", "n", F.inline(F.when(profit, _profit_nodes()).otherwise(balance)))
    nodes = counted.repartition(tasks, *LEDGER, "account_path").groupBy(*LEDGER, "account_path", "at", "days").agg(F.sum(F.col("amount") * F.col("sign")).alias("amount"), F.sum("n").alias("n"))
    in_order = Window.partitionBy(*LEDGER, "account_path").orderBy("at")
    sums = [F.sum(c).over(in_order).alias(c) for c in ("amount", "n")]
    balances = nodes.select(*LEDGER, "account_path", "at", *sums, F.coalesce(F.lead("at").over(in_order), "days").alias("next"))
    # A balance holds on every report day until the account's next change.
    held = balances.select(*LEDGER, "account_path", "amount", "n", F.explode(F.sequence("at", F.col("next") - 1)).alias("at"))
    used = held.repartition(tasks, *LEDGER, "at").join(days.select(*LEDGER, "at", "report_id", "sign"), [*LEDGER, "at"])
    return used.select("report_id", "account_path", (F.col("amount") * F.col("sign")).alias("ledger_total"), (F.col("n") * F.col("sign")).alias("postings"))


def reconcile(reports: DataFrame, nodes: DataFrame, postings: DataFrame, tasks: int = 8) -> DataFrame:
    """Accounts whose totals differ between ``reports`` (with their ``nodes``) and the ledger's distinct ``postings``.

    A side that lacks the account has a null total, which counts as 0 in the difference. ``tasks`` share each large step.
    """
    told = nodes.select("report_id", "account_path", F.coalesce("total", F.lit(0)).alias("report_total"))
    both = told.unionByName(ledger_totals(postings, report_days(reports), tasks), allowMissingColumns=True)
    sums = both.repartition(tasks, "report_id", "account_path").groupBy("report_id", "account_path").agg(*(F.sum(c).alias(c) for c in ("report_total", "ledger_total", "postings")))
    sums = sums.withColumn("ledger_total", F.when(F.col("postings") > 0, F.col("ledger_total")))
    difference = F.coalesce("report_total", F.lit(0)) - F.coalesce("ledger_total", F.lit(0))
    found = sums.withColumn("difference", difference).filter("difference != 0").join(reports, "report_id")
    money = [F.col(c).cast(MONEY_SUM).alias(c) for c in ("report_total", "ledger_total", "difference")]
    return found.select(*reports.columns, "account_path", *money)
