"""Writers of result tables and exports.

Every writer creates its output folder and never replaces an existing one
(``errorifexists``). Spark commits the files of a job only when the job
succeeds and marks the folder with ``_SUCCESS``; a job that stops part way
leaves no committed table, so a rerun into a new folder gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                cluster_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet to a new folder ``path``, partitioned by ``partition_by``.

    Rows are first range-partitioned on the partition columns followed by
    ``cluster_by`` (a key): Spark samples the data so write tasks get equal
    shares, a large organization is split over several tasks and small ones
    share a task. Each task then writes files for a few folders only, instead
    of every task writing one small file into every folder.
    """
    if partition_by:
        df = df.repartitionByRange(*partition_by, *(cluster_by or []))
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def read_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by :func:`write_table` back in ``schema``'s column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


# CSV options that keep leading spaces (indented account names) and empty strings.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "emptyValue": "",
}


def write_csv(df: DataFrame, path: str, headers: dict[str, str] | None = None,
              partition_by: list[str] | None = None, order_by: list[str] | None = None) -> str:
    """Export ``df`` as CSV with a header row (no index), one folder per partition value.

    ``headers`` renames columns to their display names. With ``order_by`` the
    rows are range-partitioned on the partition and order columns and sorted
    within each task, so a large organization is written by several tasks and
    its part files, read in name order, follow the report's own order.
    """
    out = df
    if order_by:
        out = out.repartitionByRange(*(partition_by or []), *order_by).sortWithinPartitions(
            *(partition_by or []), *order_by
        )
    if headers:
        for c, h in headers.items():
            out = out.withColumnRenamed(c, h)
    w = out.write.mode("errorifexists").options(**CSV_OPTIONS)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)
    return path
