"""Read the landed tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table, read as Parquet with its declared schema.

    Only the columns a job selects are read, and its filters reach the scan.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))
