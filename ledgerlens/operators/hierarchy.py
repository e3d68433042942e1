"""Chains of parent accounts resolved by pointer doubling.

Each account starts pointing at its parent (within its organization). In each
round every account that has not reached its root jumps to the pointer of the
account it points at, taking that account's name path with it, so the
distance covered doubles: a chain of length L needs about log2(L) rounds of
one join each, with no limit on L. An account whose chain grows longer than
its organization has accounts is on, or leads into, a cycle. A first pass
without names finds those accounts, so names are only gathered along chains that end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_hierarchy(accounts: DataFrame) -> DataFrame:
    """Per account: root_account_id, level (parent steps) and path_names (root first).

    ``accounts`` needs account_id, org_id, account_name, parent_account_id.
    A parent missing from the same organization ends the chain. Accounts on or
    leading into a cycle get nulls.
    """
    a = accounts.select("account_id", "org_id", "account_name", "parent_account_id")
    ids = a.select(F.col("account_id").alias("parent_account_id"), "org_id", F.lit(True).alias("__known"))
    sizes = a.groupBy("org_id").agg(F.count(F.lit(1)).alias("org_size"))
    start = (
        a.join(ids, ["parent_account_id", "org_id"], "left")
        .join(sizes, "org_id")
        .select(
            "account_id",
            "org_id",
            "org_size",
            F.col("account_id").alias("hop"),
            F.when(F.col("__known"), F.col("parent_account_id")).alias("next"),
            F.lit(0).alias("steps"),
            F.array(F.col("account_name")).alias("path"),
        )
        .checkpoint(eager=True)
    )
    nameless = start.withColumn("path", F.array().cast("array<string>"))
    ended = _follow(nameless).filter("next IS NULL AND steps <= org_size").select("account_id", "org_id")
    named = _follow(start.join(ended, ["account_id", "org_id"], "left_semi"))
    found = named.select(
        "account_id", "org_id", F.col("hop").alias("root_account_id"), F.col("steps").cast("int").alias("level"), F.col("path").alias("path_names")
    )
    return start.select("account_id", "org_id").join(found, ["account_id", "org_id"], "left")


def _follow(state: DataFrame) -> DataFrame:
    """Jump from pointer to pointer until every chain has ended or outgrown its organization."""
    while True:
        active = F.col("next").isNotNull() & (F.col("steps") <= F.col("org_size"))
        moving, still = state.filter(active), state.filter(~active)
        if moving.isEmpty():
            return state
        y = state.select(
            F.col("account_id").alias("next"),
            "org_id",
            F.col("hop").alias("y_hop"),
            F.col("next").alias("y_next"),
            F.col("steps").alias("y_steps"),
            F.col("path").alias("y_path"),
        )
        moved = moving.join(y, ["next", "org_id"]).select(
            "account_id",
            "org_id",
            "org_size",
            F.col("y_hop").alias("hop"),
            F.col("y_next").alias("next"),
            (F.col("steps") + 1 + F.col("y_steps")).alias("steps"),
            F.concat(F.col("y_path"), F.col("path")).alias("path"),
        )
        state = still.union(moved).checkpoint(eager=True)
