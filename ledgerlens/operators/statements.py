"""Account statements: entries in order with a running balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONEY_SUM = "decimal(28,2)"


def with_running_balance(entries: DataFrame, account: list[str], order: list[str]) -> DataFrame:
    """Number each account's ``entries`` from 0 in ``order`` as ``line_no`` and add up their ``amount`` as ``balance``.

    Entries are sorted over the whole cluster into blocks of even size, so an account with very many entries lies in
    several blocks. Lines and balances are counted within blocks, which then start from the sums of the account's
    earlier blocks. The sorted entries are checkpointed, as their block numbers must not change.
    """
    sorted_once = entries.repartitionByRange(*account, *order).withColumn("block", F.spark_partition_id()).checkpoint(eager=True)
    block = [*account, "block"]
    sums = sorted_once.groupBy(*block).agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("sum"))
    earlier = Window.partitionBy(*account).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*block, *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("lines", "sum")))
    within = Window.partitionBy(*block).orderBy(*order)
    counted = sorted_once.withColumn("line", F.row_number().over(within)).withColumn("running", F.sum("amount").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    joined = counted.join(starts, block)
    return joined.select(
        *entries.columns,
        (F.col("lines_before") + F.col("line") - 1).cast("int").alias("line_no"),
        (F.col("sum_before") + F.col("running")).cast(MONEY_SUM).alias("balance"),
    )
