"""Landed files that each hold one whole response."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas

#: How the name of a report's file gives its id and the time of its fetch, and the format of that time.
REPORT_FILE = r"/([0-9]+)_([0-9]{8}T[0-9]{6}\.[0-9]{6}Z)\.json$"
FETCH_TIME = "yyyyMMdd'T'HHmmss.SSSSSSX"


def _decoded(name: Column) -> Column:
    return F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def folder_value(name: str) -> Column:
    """The value of folder ``name=value`` in the path of a ``file``; folders escape some characters, and paths do so again."""
    return F.nullif(_decoded(_decoded(F.regexp_extract("file", f"/{name}=([^/]*)/", 1))), F.lit(""))


def read_whole_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """A row per file below ``paths``, in whatever folder: its path as ``file`` and its text as ``body``.

    Filters on ``file`` are applied to the listing, before anything is read. Spark's readers skip files of no length, so
    these are added from the listing that every read makes first, with an empty text.
    """
    read = spark.read.option("recursiveFileLookup", True).text(paths, wholetext=True)
    files = read.select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("body"))
    listed = read.inputFiles()
    if not listed:
        return files
    plain = F.regexp_replace("file", "^([^:/]+):/+", "$1:/").alias("plain")  # a listing writes file:///x where a read has file:/x
    # The names come from the same reader, as another one would send a second listing of all files to the driver.
    names = read.select(F.col("_metadata.file_path").alias("file"))
    empty = spark.createDataFrame([(path,) for path in listed], "file string").select("file", plain).join(names.select(plain), "plain", "left_anti")
    return files.unionByName(empty.select("file", F.lit("").alias("body")))


def read_report_files(
    spark: SparkSession, path: str, report_type: str | None = None, basis: str | None = None,
    first: dt.date | None = None, last: dt.date | None = None,
) -> DataFrame:
    """Landed report responses, a file each, shaped as the table of report responses plus their ``file``.

    Folders name ``org_id``, ``report_type``, ``basis``, ``from_date`` and ``to_date``, a file's name its id and fetch time:
    ``<report_id>_<yyyyMMddTHHmmss.ffffffZ>.json``. What a path doesn't name is null. Only the folders of the
    given type and basis, dated ``first`` to ``last``, are read.
    """
    files = read_whole_files(spark, path)
    files = files.filter(F.lit(True) if report_type is None else folder_value("report_type") == report_type)
    files = files.filter(F.lit(True) if basis is None else folder_value("basis") == basis)
    dated = folder_value("to_date").try_cast("date")
    files = files.filter(F.lit(True) if first is None else dated >= F.lit(first)).filter(F.lit(True) if last is None else dated <= F.lit(last))
    named = {"report_id": F.nullif(F.regexp_extract("file", REPORT_FILE, 1), F.lit("")), "body": F.col("body")}
    named["fetched_time"] = F.try_to_timestamp(F.regexp_extract("file", REPORT_FILE, 2), F.lit(FETCH_TIME))
    return files.select(*(named.get(f.name, folder_value(f.name)).try_cast(f.dataType).alias(f.name) for f in schemas.REPORT_DOCUMENTS), "file")
