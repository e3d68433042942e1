"""Straightforward Python re-computation of the report jobs, used as a test oracle.

It walks each JSON body with the standard library, one report at a time, which
is simple to read and check by eye, and compares with the Spark jobs on small
tables.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os

import pyarrow.parquet as pq

D = decimal.Decimal
CENT = D("0.01")


def load_documents(tables_dir: str) -> list[dict]:
    return pq.read_table(os.path.join(tables_dir, "report_documents.parquet")).to_pylist()


def _json_object(body):
    try:
        v = json.loads(body, parse_float=D, parse_int=D)
    except Exception:
        return None
    return v if isinstance(v, dict) else None


def _money(x):
    if isinstance(x, bool) or x is None:
        return None
    try:
        return D(str(x)).quantize(CENT, rounding=decimal.ROUND_HALF_UP)
    except Exception:
        return None


def _text(x):
    if x is None:
        return None
    if isinstance(x, str):
        return x
    return str(x)


def envelopes(docs: list[dict]) -> list[dict]:
    out = []
    for d in docs:
        v = _json_object(d["body"])
        e = dict(d)
        e["parsed"] = v is not None
        e["doc"] = v
        code = v.get("code") if v is not None else None
        e["code"] = int(code) if isinstance(code, D) and code == code.to_integral_value() else None
        e["message"] = _text(v.get("message")) if v is not None else None
        secs = v.get(d["report_type"]) if v is not None else None
        e["sections"] = secs if isinstance(secs, list) else None
        e["usable"] = e["parsed"] and e["code"] == 0 and e["sections"] is not None
        out.append(e)
    return out


KEY = ("org_id", "report_type", "basis", "from_date", "to_date")


def current(envs: list[dict]) -> list[dict]:
    best = {}
    for e in envs:
        if not e["usable"]:
            continue
        k = tuple(e[c] for c in KEY)
        if k not in best or (e["fetched_time"], e["report_id"]) > (best[k]["fetched_time"], best[k]["report_id"]):
            best[k] = e
    return list(best.values())


def nodes_of(report: dict) -> list[dict]:
    rows = []

    def walk(node, depth, parent_line):
        if not isinstance(node, dict):
            node = {}
        kids = node.get("account_transactions")
        kids = kids if isinstance(kids, list) else []
        name, tl = _text(node.get("name")), _text(node.get("total_label"))
        row = {
            "report_id": report["report_id"],
            "org_id": report["org_id"],
            "report_type": report["report_type"],
            "basis": report["basis"],
            "from_date": report["from_date"],
            "to_date": report["to_date"],
            "line_no": len(rows) + 1,
            "parent_line_no": parent_line,
            "depth": depth,
            "name": name,
            "total_label": tl,
            "label": (name or None) or (tl or None),
            "total": _money(node.get("total")),
            "is_group": len(kids) > 0,
            "account_id": _text(node.get("account_id")),
            "kids": [],
        }
        rows.append(row)
        for k in kids:
            child = walk(k, depth + 1, row["line_no"])
            row["kids"].append(child)
        return row

    for s in report["sections"]:
        walk(s, 0, None)
    return rows


NODE_COLUMNS = [
    "report_id", "org_id", "report_type", "basis", "from_date", "to_date", "line_no", "parent_line_no", "depth",
    "name", "total_label", "label", "total", "is_group", "account_id",
]


def all_nodes(tables_dir: str) -> list[dict]:
    out = []
    for r in current(envelopes(load_documents(tables_dir))):
        out.extend(nodes_of(r))
    return out


def _nm(n):
    return n["name"] or ""


def _t(n):
    return n["total"] if n["total"] is not None else D(0)


def pnl_reports(tables_dir: str):
    for r in current(envelopes(load_documents(tables_dir))):
        if r["report_type"] == "profit_and_loss":
            yield r, nodes_of(r)


def pnl_metrics(tables_dir: str):
    out = []
    for r, ns in pnl_reports(tables_dir):
        secs = [n for n in ns if n["depth"] == 0]
        groups = [n for n in ns if n["depth"] == 1]

        def last(name):
            m = [n for n in secs if _nm(n) == name]
            return _t(m[-1]) if m else D(0)

        rev = sum((_t(g) for g in groups if "Income" in _nm(g)), D(0))
        exp = sum(
            (_t(g) for g in groups if "Income" not in _nm(g) and ("Expense" in _nm(g) or "Cost" in _nm(g))), D(0)
        )
        gp, op, npf = last("Gross Profit"), last("Operating Profit"), last("Net Profit/Loss")

        def margin(p):
            return float(p) * 100.0 / float(rev) if rev > 0 else 0.0

        out.append((r["report_id"], r["org_id"], r["basis"], r["from_date"], r["to_date"], gp, op, npf, rev, exp,
                    margin(gp), margin(op), margin(npf)))
    return out


def pnl_headline(tables_dir: str):
    out = []
    for r, ns in pnl_reports(tables_dir):
        secs = [n for n in ns if n["depth"] == 0]

        def first(name):
            m = [n for n in secs if _nm(n) == name]
            return _t(m[0]) if m else D(0)

        exp = sum((_t(n) for n in ns if n["depth"] == 1 and "Expense" in _nm(n)), D(0))
        out.append((r["report_id"], r["org_id"], r["basis"], r["from_date"], r["to_date"],
                    first("Gross Profit"), first("Operating Profit"), first("Net Profit/Loss"), exp))
    return out


def pnl_waterfall(tables_dir: str):
    out = []
    for r, ns in pnl_reports(tables_dir):
        head = (r["report_id"], r["org_id"], r["basis"], r["from_date"], r["to_date"])
        steps = []
        rev = sum((_t(n) for n in ns if n["depth"] == 1 and "Income" in _nm(n)), D(0))
        if rev > 0:
            steps.append(("Revenue", rev))
        for n in ns:
            if n["depth"] == 1 and ("Expense" in _nm(n) or "Cost" in _nm(n)) and _t(n) > 0:
                steps.append((_nm(n), -_t(n)))
        run = D(0)
        for i, (name, amt) in enumerate(steps):
            run += amt
            out.append(head + (i + 1, name, amt, "relative", run))
        out.append(head + (len(steps) + 1, "Net Profit/Loss", run, "total", run))
    return out


def expense_breakdown(tables_dir: str, parent_depth: int = 1):
    out = []
    for r, ns in pnl_reports(tables_dir):
        rows = []
        for n in ns:
            if n["depth"] == parent_depth and "Expense" in _nm(n):
                for k in n["kids"]:
                    if _t(k) > 0:
                        rows.append(k)
        tot = sum(float(_t(k)) for k in rows)
        for k in rows:
            out.append((r["report_id"], r["org_id"], r["basis"], r["from_date"], r["to_date"], k["line_no"],
                        k["name"] if k["name"] is not None else "Unknown", _t(k), float(_t(k)) / tot))
    return out


def _fmt(a: D) -> str:
    if a == 0:
        return "$0.00"
    s = "{:,.2f}".format(abs(a))
    return f"(${s})" if a < 0 else f"${s}"


def pnl_analysis_report(tables_dir: str):
    out = []
    for r, ns in pnl_reports(tables_dir):
        rows = [n for n in ns if n["depth"] <= 2]
        for i, n in enumerate(rows):
            out.append((r["report_id"], r["org_id"], r["basis"], r["from_date"], r["to_date"], i + 1,
                        "  " * n["depth"] + _nm(n), _t(n), _fmt(_t(n)), n["depth"],
                        ["section", "account", "sub_account"][n["depth"]]))
    return out


def pnl_two_level_report(tables_dir: str):
    out = []
    for r, ns in pnl_reports(tables_dir):
        rows = []
        for s in (n for n in ns if n["depth"] == 0):
            rows.extend(s["kids"])
            rows.append(s)
        for i, n in enumerate(rows):
            out.append((r["report_id"], r["org_id"], r["from_date"], r["to_date"], i + 1, n["name"], _t(n), None, None))
    return out


def balance_sheets(tables_dir: str, as_of: dt.date):
    for r in current(envelopes(load_documents(tables_dir))):
        if r["report_type"] == "balance_sheet" and r["basis"] == "Accrual" and r["to_date"] == as_of:
            yield r, nodes_of(r)


def tiered_balance_sheet(tables_dir: str, as_of: dt.date):
    out = []
    for r, ns in sorted(balance_sheets(tables_dir, as_of), key=lambda x: (x[0]["org_id"], x[0]["from_date"], x[0]["report_id"])):
        roots = [n for n in ns if n["depth"] == 0]
        assets = next((s for s in roots if s["name"] == "Assets"), None)
        moved = None
        if assets is not None:
            moved = next((k for k in assets["kids"] if k["name"] == "Other Current Assets"), None)
        order = []

        def walk(n, depth):
            order.append((n, depth))
            for k in n["kids"]:
                if k is moved:
                    continue
                walk(k, depth + 1)

        for s in roots:
            walk(s, 0)
            if s is assets and moved is not None:
                walk(moved, 0)
        row_no = 0
        for n, depth in order:
            if n["label"] is None:
                continue
            row_no += 1
            t = _t(n)
            if depth == 0:
                tiers = (None, None, t)
            elif n["is_group"]:
                tiers = (None, t, None)
            else:
                tiers = (t, None, None)
            out.append((r["org_id"], row_no, n["label"]) + tiers)
    return out


def flat_balance_sheet(tables_dir: str, as_of: dt.date):
    out = []
    counters = {}
    for r, ns in sorted(balance_sheets(tables_dir, as_of), key=lambda x: (x[0]["org_id"], x[0]["from_date"], x[0]["report_id"])):
        for n in ns:
            if n["label"] is None:
                continue
            counters[r["org_id"]] = counters.get(r["org_id"], 0) + 1
            out.append((r["org_id"], counters[r["org_id"]], n["label"], n["depth"], _t(n)))
    return out


def report_status(tables_dir: str):
    out = []
    for e in envelopes(load_documents(tables_dir)):
        success = e["parsed"] and e["code"] == 0
        msg = None
        if e["parsed"] and not success:
            msg = e["message"] if e["message"] is not None else "Unknown error"
        count = (len(e["sections"]) if e["sections"] is not None else 0) if e["parsed"] else None
        out.append((e["report_id"], e["org_id"], e["report_type"], e["basis"], e["from_date"], e["to_date"],
                    e["fetched_time"], e["parsed"], success, msg, count, bool(count)))
    return out


def report_restatements(tables_dir: str):
    by_key = {}
    for e in envelopes(load_documents(tables_dir)):
        if e["usable"]:
            by_key.setdefault(tuple(e[c] for c in KEY), []).append(e)
    out = []
    for k, es in by_key.items():
        if len(es) < 2:
            continue
        es.sort(key=lambda e: (e["fetched_time"], e["report_id"]), reverse=True)

        def secs(e):
            seen, res = {}, {}
            for s in e["sections"]:
                s = s if isinstance(s, dict) else {}
                lab = (_text(s.get("name")) or None) or (_text(s.get("total_label")) or None) or ""
                seen[lab] = seen.get(lab, 0) + 1
                res[(lab, seen[lab])] = _money(s.get("total"))
            return res

        cur, prev = secs(es[0]), secs(es[1])
        for sk in set(cur) | set(prev):
            a, b = prev.get(sk), cur.get(sk)
            if a != b or (sk in cur) != (sk in prev) and (a is not None or b is not None):
                if a == b:
                    continue
                out.append(k + (sk[0], sk[1], a, b))
    return out
