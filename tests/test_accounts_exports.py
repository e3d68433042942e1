import datetime as dt
import glob
import json
import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq

from ledgerlens.operators.hierarchy import resolve_hierarchy
from ledgerlens.plans import accounts
from ledgerlens.sources.tables import read_table
from tests.helpers import assert_same_rows


def brute_force(rows):
    by = {(r["org_id"], r["account_id"]): r for r in rows}
    out = []
    for r in rows:
        chain, cur, seen, ok = [r], r, {r["account_id"]}, True
        while cur["parent_account_id"] is not None and (cur["org_id"], cur["parent_account_id"]) in by:
            cur = by[(cur["org_id"], cur["parent_account_id"])]
            if cur["account_id"] in seen:
                ok = False
                break
            seen.add(cur["account_id"])
            chain.append(cur)
        if ok:
            out.append((r["account_id"], r["org_id"], chain[-1]["account_id"], len(chain) - 1,
                        [c["account_name"] for c in reversed(chain)]))
        else:
            out.append((r["account_id"], r["org_id"], None, None, None))
    return out


def test_hierarchy_matches_brute_force(spark, sf001, odd):
    for tables in (sf001, odd):
        rows = pq.read_table(f"{tables}/chart_of_accounts.parquet").to_pylist()
        got = {r[0]: tuple(r) for r in accounts.account_hierarchy(spark, tables).collect()}
        for want in brute_force(rows):
            g = got[want[0]]
            assert (g[0], g[1], g[2], g[3], None if g[4] is None else list(g[4])) == want


def test_hierarchy_matches_sql(spark, sf001, odd):
    for tables in (sf001, odd):
        assert_same_rows(accounts.account_hierarchy(spark, tables), tables, accounts.ACCOUNT_HIERARCHY_SQL)


def test_hierarchy_long_chain_and_cycle(spark):
    # Made-up accounts: a chain of 40, a two-account cycle and an account leading into it.
    rows = [(i, 1, f"a{i}", i - 1 if i > 0 else None) for i in range(40)]
    rows += [(100, 1, "c1", 101), (101, 1, "c2", 100), (102, 1, "c3", 100), (103, 2, "other org", 5)]
    df = spark.createDataFrame(rows, "account_id long, org_id long, account_name string, parent_account_id long")
    got = {r["account_id"]: r for r in resolve_hierarchy(df).collect()}
    assert got[39]["level"] == 39 and got[39]["root_account_id"] == 0 and len(got[39]["path_names"]) == 40
    assert all(got[i]["root_account_id"] is None for i in (100, 101, 102))
    assert got[103]["root_account_id"] == 103 and got[103]["level"] == 0
