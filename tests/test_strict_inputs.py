"""Responses, pages and parameters that must not be accepted or lost silently. All bodies are made up for these tests."""

import datetime as dt
import json

import pytest

from ledgerlens.operators import report_tree as rt
from ledgerlens.operators.balance_sheet import comparison_dates
from ledgerlens.operators.hierarchy import resolve_hierarchy
from ledgerlens.operators.rollup import pnl_rollup_trend
from ledgerlens.sources.pages import read_entity_pages, unreadable_pages

SCHEMA = "report_id long, org_id long, report_type string, basis string, from_date date, to_date date, fetched_time timestamp, body string"
JULY = (dt.date(2025, 7, 1), dt.date(2025, 7, 31), dt.datetime(2025, 8, 1))


def parsed(spark, *bodies, kind="cash_flow"):
    rows = [(i, 1, kind, "Cash", *JULY[:2], JULY[2], body) for i, body in enumerate(bodies)]
    return rt.parse_envelopes(spark.createDataFrame(rows, SCHEMA))


def test_only_whole_objects_with_code_zero_are_usable(spark):
    good = '{"code": 0, "cash_flow": [{"name": "a"}]}'
    bodies = [good, good + " <html>", good + ", 1", good.replace("0,", "0.4,"), '{"code": 0, "balance_sheet": []}', None, "[]"]
    got = {r["report_id"]: r["usable"] for r in parsed(spark, *bodies).collect()}
    assert got == {0: True, 1: False, 2: False, 3: False, 4: False, 5: False, 6: False}


def test_child_list_of_another_type_hides_no_deeper_node(spark):
    tree = [{"name": "a", "account_transactions": [{"name": "b", "account_transactions": ""}, {"name": "c", "account_transactions": [{"name": "d", "account_transactions": [{"name": "e"}]}]}]}]
    nodes = rt.report_nodes(parsed(spark, json.dumps({"code": 0, "cash_flow": tree})))
    assert [(r["name"], r["depth"]) for r in nodes.orderBy("line_no").collect()] == [("a", 0), ("b", 1), ("c", 1), ("d", 2), ("e", 3)]


def test_number_of_compared_periods_is_checked():
    assert len(comparison_dates(dt.date(2025, 1, 31), "Monthly", 4)) == 5
    for n in (-1, 5):
        with pytest.raises(ValueError):
            comparison_dates(dt.date(2025, 1, 31), "Monthly", n)


def test_trend_lists_organizations_without_known_groups(spark):
    columns = "posting_id long, org_id long, account_id long, date date, report_type string, basis string, name_path array<string>, amount decimal(18,2)"
    rows = [(1, 7, 1, dt.date(2025, 1, 5), "profit_and_loss", "Cash", ["Other", "x"], None)]
    got = pnl_rollup_trend(spark.createDataFrame(rows, columns), dt.date(2025, 1, 1), dt.date(2025, 2, 1), "Cash").collect()
    assert sorted((r["org_id"], r["month"].month, int(r["net_profit"])) for r in got) == [(7, 1, 0), (7, 2, 0)]


def test_chains_end_in_roots_or_cycles(spark):
    rows = [(1, 1, "a", None), (2, 1, "b", 1), (3, 1, "c", 2), (4, 1, "d", 5), (5, 1, "e", 4), (6, 1, "f", 5), (7, 1, "g", 99)]
    got = resolve_hierarchy(spark.createDataFrame(rows, "account_id long, org_id long, account_name string, parent_account_id long")).collect()
    want = {1: (1, 0, ["a"]), 2: (1, 1, ["a", "b"]), 3: (1, 2, ["a", "b", "c"]), 7: (7, 0, ["g"])}
    assert {r["account_id"]: (r["root_account_id"], r["level"], r["path_names"]) for r in got} == want | {i: (None, None, None) for i in (4, 5, 6)}


def test_pages_keep_their_folder_and_broken_ones_are_listed(spark, tmp_path):
    folder = tmp_path / "org_id=7"
    folder.mkdir()
    (folder / "1.json").write_text('{"bills": [{"bill_id": 1}, {"bill_id": 2}]}')
    (folder / "2.json").write_text('{"bills": [{"bill_id": 3}, {"bi')
    (folder / "3.json").write_text('{"code": 0}')
    assert sorted((r["bill_id"], r["org_id"]) for r in read_entity_pages(spark, str(tmp_path), "bills").collect()) == [(1, 7), (2, 7)]
    failed = {r["file"].rsplit("/", 1)[1]: (r["org_id"], r["reason"]) for r in unreadable_pages(spark, str(tmp_path), "bills").collect()}
    assert failed == {"2.json": (7, "page is not valid JSON"), "3.json": (7, "no bills array")}
