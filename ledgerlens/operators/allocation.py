"""Settling debts with credits, both in a given order, without walking through them one by one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.statements import MONEY_SUM, with_running_balance


def allocate(credits: DataFrame, debts: DataFrame, account: list[str], credit_order: list[str], debt_order: list[str]) -> DataFrame:
    """Which credit pays how much of which debt, when each is used up before the next of its ``account``.

    Both sides have a positive ``amount`` and the columns of their order, in which no two rows of an account agree and no name
    is on both sides. Laid end to end, credits and debts are two divisions of the same line. Every end on either side closes a
    stretch in which one credit pays one debt; counting the ends before it tells which. So both are found by
    their number in joins on equal keys, and an account with very many rows is spread over many tasks.
    The result has the order columns of both, ``applied``, ``credit_left`` and ``debt_left``.
    """
    paid = with_running_balance(credits.select(*account, *credit_order, "amount"), account, credit_order)
    owed = with_running_balance(debts.select(*account, *debt_order, "amount"), account, debt_order)
    ends = paid.select(*account, F.col("balance").alias("end"), F.lit(1).alias("amount")).unionByName(owed.select(*account, F.col("balance").alias("end"), F.lit(0).alias("amount")))
    # Of two equal ends the second closes an empty stretch, which is left out below.
    counted = with_running_balance(ends, account, ["end", "amount"])
    credits_before = (F.col("balance") - F.col("amount")).cast("int")
    stretches = counted.select(*account, "end", credits_before.alias("credit_no"), (F.col("line_no") - credits_before).alias("debt_no"))
    paid = paid.select(*account, *credit_order, F.col("line_no").alias("credit_no"), F.col("balance").alias("credit_end"), (F.col("balance") - F.col("amount")).alias("credit_start"))
    owed = owed.select(*account, *debt_order, F.col("line_no").alias("debt_no"), F.col("balance").alias("debt_end"), (F.col("balance") - F.col("amount")).alias("debt_start"))
    met = stretches.join(paid, [*account, "credit_no"]).join(owed, [*account, "debt_no"])
    start = F.greatest("credit_start", "debt_start")
    parts = {"applied": F.col("end") - start, "credit_left": F.col("credit_end") - F.col("end"), "debt_left": F.col("debt_end") - F.col("end")}
    return met.select(*account, *credit_order, *debt_order, *(v.cast(MONEY_SUM).alias(k) for k, v in parts.items())).filter("applied > 0")
