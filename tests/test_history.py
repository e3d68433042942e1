from pyspark.sql import functions as F

from ledgerlens.plans import history
from ledgerlens.plans.common import current_invoices
from tests.helpers import assert_same_rows, rows_of_spark


def test_history_matches_sql(spark, sf001, odd):
    for tables in (sf001, odd):
        assert_same_rows(history.document_version_history(spark, tables), tables, history.DOCUMENT_VERSION_HISTORY_SQL)


def test_late_version_corrects_its_neighbours(spark):
    rows = [(1, "2025-03-01", "Paid"), (1, "2025-01-01", "draft"), (1, "2025-02-01", "Sent"), (1, "2025-01-01", "draft")]
    feed = spark.createDataFrame(rows, "invoice_id long, day string, status string")
    feed = feed.select("invoice_id", "status", F.to_timestamp("day").alias("last_modified_time"))
    found = history.version_history(feed, "invoice_id").select("version_no", "status", F.to_date("valid_from").cast("string"), F.to_date("valid_to").cast("string"))
    assert sorted(map(tuple, found.collect())) == [
        (1, "draft", "2025-01-01", "2025-02-01"), (2, "sent", "2025-02-01", "2025-03-01"), (3, "paid", "2025-03-01", None),
    ]


def test_open_versions_are_the_current_documents(spark, odd):
    columns = ["invoice_id", "status", "balance"]
    latest = history.document_version_history(spark, odd).filter("doc_type = 'invoice' AND valid_to IS NULL")
    assert rows_of_spark(latest.select("doc_id", "status", "balance")) == rows_of_spark(current_invoices(spark, odd, columns).select(*columns))
