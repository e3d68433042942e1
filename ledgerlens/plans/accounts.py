"""Chart-of-accounts jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.hierarchy import resolve_hierarchy
from ledgerlens.sources.tables import read_table


def account_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account's root account, level and path of names from the root down."""
    return resolve_hierarchy(read_table(spark, tables_dir, "chart_of_accounts"))


ACCOUNT_HIERARCHY_SQL = """
WITH RECURSIVE chain(account_id, org_id, cur, steps, names, visited) AS (
  SELECT account_id, org_id, account_id, 0, [account_name], [account_id] FROM chart_of_accounts
  UNION ALL
  SELECT c.account_id, c.org_id, p.account_id, c.steps + 1, list_prepend(p.account_name, c.names),
         list_append(c.visited, p.account_id)
  FROM chain c
  JOIN chart_of_accounts a ON a.account_id = c.cur AND a.org_id = c.org_id
  JOIN chart_of_accounts p ON p.account_id = a.parent_account_id AND p.org_id = c.org_id
  WHERE NOT list_contains(c.visited, p.account_id)
),
last AS (SELECT * FROM chain QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY steps DESC) = 1)
SELECT l.account_id, l.org_id,
  CASE WHEN p.account_id IS NULL THEN l.cur END AS root_account_id,
  CAST(CASE WHEN p.account_id IS NULL THEN l.steps END AS INTEGER) AS level,
  CASE WHEN p.account_id IS NULL THEN l.names END AS path_names
FROM last l
JOIN chart_of_accounts a ON a.account_id = l.cur AND a.org_id = l.org_id
LEFT JOIN chart_of_accounts p ON p.account_id = a.parent_account_id AND p.org_id = a.org_id
"""
