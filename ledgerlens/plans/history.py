"""Version history of invoices and bills: the books as they stood at any moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.current_state import split_unusable, with_normalized_status
from ledgerlens.plans.common import BILL_COLUMNS, INVOICE_COLUMNS
from ledgerlens.session import fresh_folder
from ledgerlens.sources.commits import Result
from ledgerlens.sources.tables import read_table

HISTORY_COLUMNS = [
    "doc_type", "doc_id", "version_no", "org_id", "valid_from", "valid_to", "status", "counterparty_id",
    "counterparty_name", "date", "due_date", "currency_code", "exchange_rate", "total", "balance",
]


def version_history(feed: DataFrame, key: str) -> DataFrame:
    """Every version of each document in ``feed``, with ``version_no``, ``valid_from`` and ``valid_to``.

    Rows equal in ``key`` and modification time are one version. All windows share one shuffle on
    ``key`` and one sort, and the order in which versions landed does not matter.
    """
    time = F.col("last_modified_time")
    others = [F.col(c).desc() for c in feed.columns if c not in (key, "last_modified_time")]
    by_time = Window.partitionBy(key).orderBy(time, *others)
    first = feed.withColumn("__before", F.lag(time).over(by_time)).filter(F.col("__before").isNull() | (F.col("__before") != time))
    versions = Window.partitionBy(key).orderBy(time)
    numbered = first.withColumn("version_no", F.row_number().over(versions)).withColumn("valid_to", F.lead(time).over(versions))
    return with_normalized_status(numbered.withColumnRenamed("last_modified_time", "valid_from").drop("__before"))


def document_version_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Invoice and bill versions with their times of validity, written by organization and read back.

    Rows without an id, organization or modification time go to table ``quarantine`` with a reason.
    """
    out_dir = out_dir or fresh_folder(spark, "version_history")
    histories, rejects = [], []
    for doc_type, columns, party in (("invoice", INVOICE_COLUMNS, "customer"), ("bill", BILL_COLUMNS, "vendor")):
        key = f"{doc_type}_id"
        usable, rejected = split_unusable(read_table(spark, tables_dir, f"{doc_type}s").select(*columns), [key, "org_id", "last_modified_time"])
        named = {key: "doc_id", f"{party}_id": "counterparty_id", f"{party}_name": "counterparty_name"}
        histories.append(version_history(usable, key).withColumnsRenamed(named).withColumn("doc_type", F.lit(doc_type)).select(*HISTORY_COLUMNS))
        rejects.append(rejected.withColumnsRenamed(named).withColumn("doc_type", F.lit(doc_type)))
    history = histories[0].unionByName(histories[1])
    result = Result.latest(spark, out_dir)
    result.write("history", history, ["org_id"], ["doc_type", "doc_id"])
    result.write("quarantine", rejects[0].unionByName(rejects[1], allowMissingColumns=True))
    result.commit()
    return result.read("history", history.schema)


def _history_sql(doc_type: str, party: str) -> str:
    return f"""
SELECT '{doc_type}' AS doc_type, {doc_type}_id AS doc_id,
  CAST(row_number() OVER versions AS INTEGER) AS version_no, org_id,
  last_modified_time AS valid_from, lead(last_modified_time) OVER versions AS valid_to,
  regexp_replace(regexp_replace(lower(status), '^\\s+|\\s+$', '', 'g'), '\\s+', '_', 'g') AS status,
  {party}_id AS counterparty_id, {party}_name AS counterparty_name, date, due_date, currency_code, exchange_rate, total, balance
FROM (SELECT DISTINCT ON ({doc_type}_id, last_modified_time) * FROM {doc_type}s
  WHERE {doc_type}_id IS NOT NULL AND org_id IS NOT NULL AND last_modified_time IS NOT NULL)
WINDOW versions AS (PARTITION BY {doc_type}_id ORDER BY last_modified_time)"""


DOCUMENT_VERSION_HISTORY_SQL = f"{_history_sql('invoice', 'customer')} UNION ALL {_history_sql('bill', 'vendor')}"
