import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import schemas
from ledgerlens.operators.current_state import current_documents
from ledgerlens.plans import ingest
from ledgerlens.plans.common import CURRENT_BILLS_SQL, CURRENT_INVOICES_SQL
from ledgerlens.sources.commits import Result
from ledgerlens.sources.tables import read_table
from tests.helpers import assert_same_rows, rows_of_spark


def test_feeds_match_sql(spark, sf001, odd):
    for tables in (sf001, odd):
        assert_same_rows(ingest.ingest_invoice_feed(spark, tables), tables, f"SELECT * FROM {CURRENT_INVOICES_SQL}")
        assert_same_rows(ingest.ingest_bill_feed(spark, tables), tables, f"SELECT * FROM {CURRENT_BILLS_SQL}")


def test_distinct_tables_match_sql(spark, odd):
    for t in ingest.DEDUP_TABLES:
        cols = ", ".join(schemas.TABLES[t].fieldNames())
        assert_same_rows(ingest.ingest_distinct(spark, odd, t), odd, f"SELECT DISTINCT {cols} FROM {t}")


def test_quarantine_and_rerun(spark, odd):
    out = tempfile.mkdtemp(prefix="ingest-")
    feed = read_table(spark, odd, "invoices")
    first = ingest.ingest_change_feed(feed, "invoice_id", out)
    a = rows_of_spark(first.read("current", schemas.INVOICES))
    again = ingest.ingest_change_feed(feed.repartition(7).union(feed.limit(50)), "invoice_id", out)
    assert a == rows_of_spark(again.read("current", schemas.INVOICES)) == rows_of_spark(first.read("current", schemas.INVOICES))
    nulls = feed.filter(F.col("invoice_id").isNull() | F.col("org_id").isNull() | F.col("last_modified_time").isNull())
    q = first.read("quarantine", T.StructType([*schemas.INVOICES, T.StructField("reason", T.StringType())]))
    assert q.count() == nulls.count() and q.filter(F.col("reason").isNull()).count() == 0


def test_upsert_equals_full_ingest(spark, odd):
    for table, job in (("invoices", ingest.upsert_invoice_changes), ("bills", ingest.upsert_bill_changes)):
        key = ingest.FEED_KEYS[table]
        full = current_documents(read_table(spark, odd, table), key)[0]
        assert rows_of_spark(job(spark, odd)) == rows_of_spark(full)


def test_upsert_is_idempotent_and_order_free(spark, odd):
    out = tempfile.mkdtemp(prefix="upsert-")
    feed = read_table(spark, odd, "invoices")
    ts = F.col("last_modified_time")
    early = feed.filter(ts < F.lit(dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)))
    mid = feed.filter(ts.between(dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc), dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)))
    late = feed.filter(ts > F.lit(dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)))
    for name, batches in (("a", [late, mid, mid]), ("b", [mid.unionByName(late)])):
        ingest.ingest_change_feed(early, "invoice_id", f"{out}/{name}")
        for batch in batches:
            ingest.upsert_changes(spark, f"{out}/{name}", batch, "invoices")
    want = rows_of_spark(current_documents(feed.filter(ts.isNotNull()), "invoice_id")[0])
    for name in "ab":
        assert rows_of_spark(Result.latest(spark, f"{out}/{name}").read("current", schemas.INVOICES)) == want


def test_a_stop_between_two_writes_leaves_the_old_tables(spark, tmp_path, monkeypatch):
    columns = "invoice_id long, org_id long, status string, last_modified_time timestamp"
    versions = [spark.createDataFrame([(1, 7, status, dt.datetime(2025, 1, day))], columns) for day, status in ((1, "sent"), (2, "paid"))]
    root, schema = str(tmp_path / "invoices"), versions[0].schema
    ingest.ingest_change_feed(versions[0], "invoice_id", root)
    with monkeypatch.context() as broken:
        broken.setattr(Result, "commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            ingest.ingest_change_feed(versions[1], "invoice_id", root)
    assert [r["status"] for r in Result.latest(spark, root).read("current", schema).collect()] == ["sent"]
    ingest.ingest_change_feed(versions[1], "invoice_id", root)
    latest = Result.latest(spark, root)
    assert [r["status"] for r in latest.read("current", schema).collect()] == ["paid"] and latest.version == 2
