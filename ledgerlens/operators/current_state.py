"""Current state of change feeds, repeat removal and quarantine.

A change feed lands every version of a document, with page-overlap repeats and
versions arriving out of order. The current state of a document is the version
with the greatest modification time; exact repeats count once. Both steps are a
single shuffle on the document id, so the work spreads evenly however skewed
organizations or customers are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import normalize_status


def split_unusable(df: DataFrame, required: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (usable, quarantine); quarantine rows carry a ``reason``.

    A row is unusable when any of ``required`` is null; the reason names the
    first such column. The usable side is a plain conjunction of null tests,
    so it reaches the Parquet scan as pushed filters.
    """
    reason = F.lit(None).cast("string")
    for c in reversed(required):
        reason = F.when(F.col(c).isNull(), F.lit(f"null {c}")).otherwise(reason)
    ok = F.lit(True)
    for c in required:
        ok = ok & F.col(c).isNotNull()
    usable = df.filter(ok)
    quarantine = df.filter(~ok).withColumn("reason", reason)
    return usable, quarantine


def latest_versions(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version_col``.

    Ties on the version are broken by the other columns, so the choice never
    depends on row order or on how often a row repeats. Written as
    ``row_number() == 1`` so Spark adds a map-side group limit before the one
    shuffle on ``key``.
    """
    others = [c for c in df.columns if c not in (key, version_col)]
    w = Window.partitionBy(key).orderBy(F.col(version_col).desc(), *[F.col(c).desc() for c in others])
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def with_normalized_status(df: DataFrame) -> DataFrame:
    return df.withColumn("status", normalize_status("status"))


def current_documents(
    feed: DataFrame, key: str, columns: list[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """(current state, quarantine) of an invoice or bill change feed.

    Rows with a null id, organization or modification time are set aside; every
    other id keeps its latest version with its status normalized. ``columns``
    restricts the result (and therefore the scan) to what a job needs; rows
    equal in id and modification time are copies, so the choice is the same.
    """
    usable, quarantine = split_unusable(feed, [key, "org_id", "last_modified_time"])
    if columns is not None:
        keep = [c for c in feed.columns if c in set(columns) | {key, "org_id", "last_modified_time"}]
        usable = usable.select(*keep)
    current = latest_versions(usable, key, "last_modified_time")
    if "status" in current.columns:
        current = with_normalized_status(current)
    if columns is not None:
        current = current.select(*[c for c in current.columns if c in columns])
    return current, quarantine


def distinct_rows(df: DataFrame) -> DataFrame:
    """Every distinct row once (page-overlap repeats removed)."""
    return df.distinct()


def first_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One deterministic row per key: the greatest row by the other columns, in order."""
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in others])
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")
