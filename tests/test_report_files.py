"""Landed report files: a file for each response, its key and fetch time in the path. All responses are made up."""

import datetime as dt
import json
import os
import re
from urllib.parse import quote

from ledgerlens.plans import ingest
from ledgerlens.sources.commits import Result
from ledgerlens.sources.landed_files import read_report_files, read_whole_files

REFUSED = "file string, report_id long, org_id long, reason string"


def land(root, number, body, basis="Accrual", org=7, hour=1, kind="profit_and_loss", month=7):
    days = f"from_date=2025-{month:02d}-01/to_date=2025-{month:02d}-28"
    folder = f"{root}/org_id={org}/report_type={kind}/basis={quote(basis)}/{days}"
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{number}_20250801T{hour:02d}0000.000001Z.json", "w", encoding="utf-8") as f:
        f.write(body)


def response(*names, kind="profit_and_loss", indent=None, **more):
    context = {"report_basis": "Cash", "from_date": "1999-01-01"}  # never overrides the path
    return json.dumps({"code": 0, kind: [{"name": n, "total": "1.50"} for n in names], "page_context": context, **more}, indent=indent, ensure_ascii=False)


def test_files_become_the_trees_of_current_reports(spark, tmp_path):
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    land(root, 1, response("old"))
    land(root, 2, response("Überschuss ", "净利润", indent=3).replace("\n", "\r\n"), hour=2)
    land(root, 3, response("late failure", code=57, message="busy"), hour=3)
    land(root, 4, response("cut off")[:-9], hour=4)
    land(root, 5, "", hour=5)
    land(root, 6, response("other basis"), basis="Cash & 1+1")
    land(root, 7, '{"code": 0, "code": 0, "profit_and_loss": [{"name": "twice", "name": "repeated key"}]}', org=8)
    land(root, 8, response("a", kind="balance_sheet"), kind="balance_sheet", month=6)
    os.makedirs(f"{root}/org_id=9")
    with open(f"{root}/org_id=9/notes.json", "w", encoding="utf-8") as f:
        f.write(response("nowhere"))
    for _ in range(2):  # a rerun gives the same tables
        nodes = ingest.ingest_report_files(spark, root, out).orderBy("report_id", "line_no").collect()
        assert [(r["report_id"], r["org_id"], r["basis"], r["line_no"], r["name"]) for r in nodes] == [
            (2, 7, "Accrual", 1, "Überschuss "), (2, 7, "Accrual", 2, "净利润"), (6, 7, "Cash & 1+1", 1, "other basis"), (7, 8, "Accrual", 1, "repeated key"), (8, 7, "Accrual", 1, "a"),
        ]
        assert {r["from_date"] for r in nodes} == {dt.date(2025, 7, 1), dt.date(2025, 6, 1)}
        refused = {r["file"].rsplit("/", 1)[1].split("_")[0]: (r["org_id"], r["reason"]) for r in Result.latest(spark, out).read("quarantine", REFUSED).collect()}
        assert refused == {
            "3": (7, "error code 57: busy"), "4": (7, "body is not a JSON object"), "5": (7, "body is not a JSON object"), "notes.json": (9, "report key or fetch time is missing"),
        }


def test_only_the_wanted_folders_are_read(spark, tmp_path):
    for number, (kind, month) in enumerate([("balance_sheet", 5), ("balance_sheet", 6), ("balance_sheet", 7), ("profit_and_loss", 6)]):
        land(tmp_path, number, response("a", kind=kind), kind=kind, month=month)
    land(tmp_path, 9, "", kind="balance_sheet", month=6, hour=7)
    found = read_report_files(spark, str(tmp_path), "balance_sheet", "Accrual", dt.date(2025, 6, 1), dt.date(2025, 6, 30))
    assert sorted((r["report_id"], r["fetched_time"].microsecond) for r in found.collect()) == [(1, 1), (9, 1)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "DataFilters: []" not in re.search("FileScan text .*", plan)[0]


def test_files_are_listed_once(spark, tmp_path):
    for org in range(40):  # so many folders that tasks list them
        land(str(tmp_path), org, "" if org == 5 else response("a"), org=org)
    spark.sparkContext.setJobGroup("listing", "reading files")
    try:
        files = read_whole_files(spark, str(tmp_path))
        listings = len(spark.sparkContext.statusTracker().getJobIdsForGroup("listing"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert listings == 1
    assert files.count() == 40 and files.filter("body = ''").count() == 1
