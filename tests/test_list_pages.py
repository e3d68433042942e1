import os
import tempfile

from ledgerlens.plans import ingest
from ledgerlens.sources.commits import Result

REFUSED = "file string, org_id long, reason string"


def test_pages_with_another_code_or_without_the_array_are_set_aside(spark):
    pages = tempfile.mkdtemp(prefix="pages-")
    os.mkdir(f"{pages}/org_id=7")
    # Made-up responses: readable, with a quoted amount; empty; refused; without records; cut off.
    bodies = [
        '{"code": 0,\n "expenses": [{"expense_id": 1, "total": "12.50"}]}',
        '{"code": 0, "expenses": []}',
        '{"code": 57, "expenses": [{"expense_id": 2}]}',
        '{"code": 0, "message": "success"}',
        '{"code": 0, "expenses": [{"expense_id": 3}, {"expe',
        '{"code": 0, "expenses": [{"expense_id": 4}]} trailing text',
        '{"code": 0, "expenses": [{"expense_id": 5}]}\n{"code": 0, "expenses": [{"expense_id": 6}]}',
        '[{"code": 0, "expenses": [{"expense_id": 7}]}]',
        "",
    ]
    for i, body in enumerate(bodies):
        with open(f"{pages}/org_id=7/page{i}.json", "w", encoding="utf-8") as f:
            f.write(body)
    out = tempfile.mkdtemp(prefix="ingest-") + "/run"
    found = ingest.ingest_list_pages(spark, pages, "expenses", out).collect()
    assert [(r["expense_id"], r["org_id"]) for r in found] == [(1, 7)]
    refused = {(r["file"][-10:], r["reason"]) for r in Result.latest(spark, out).read("pages_quarantine", REFUSED).collect()}
    assert refused == {("page2.json", "response code is not 0"), ("page3.json", "no expenses array"), ("page8.json", "file is empty"), *((f"page{i}.json", "page is not valid JSON") for i in (4, 5, 6, 7))}
