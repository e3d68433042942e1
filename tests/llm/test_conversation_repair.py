"""Cheapest repairs of conversations against a plain search over all edits. All turns are made up for the tests."""

import hashlib
import random

from ledgerlens.llm import conversation_repair as cr

SPACE = " \t\n\v\f\r"


def plain_repair(rows):
    """Report and repaired turns of one conversation's (turn, role, text) rows in order."""
    counts, seen, marks = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), []
    for _, role, text in rows:
        fault = "blank" if not text.strip(SPACE) else "duplicate" if (role, text) in seen else "truncated" if text.rstrip(SPACE)[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        marks.append(fault)

    def settle(best):
        """Add empty turns wherever that helps."""
        for _ in range(4):
            for state, (cost, audit, kept) in list(best.items()):
                role = "assistant" if state == "u" else "user"
                better(best, role[0], (cost + 2, audit + "I", [*kept, (role, "")]))

    def better(best, state, found):
        if state not in best or found[:2] < best[state][:2]:
            best[state] = found

    best = {"": (0, "", [])}
    settle(best)
    for (_, role, text), fault in zip(rows, marks, strict=True):
        following = {}
        for state, (cost, audit, kept) in best.items():
            better(following, state, (cost + 3, audit + "D", kept))
            if fault in ("blank", "duplicate"):
                continue
            more = fault == "truncated"
            needed = "assistant" if state == "u" else "user"
            if role[:1] == needed[0] or role[:1] == "s" and state == "":
                better(following, role[0], (cost + more, audit + "K", [*kept, (role, text)]))
            better(following, needed[0], (cost + 2 + more, audit + "R", [*kept, (needed, text)]))
        best = following
        settle(best)
    cost, audit, kept = min((best[s] for s in ("", "a") if s in best), key=lambda x: x[:2])
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    return (gaps, *counts.values(), illegal, cost, audit), kept


def test_cheapest_edits_of_every_kind(spark):
    random.seed(3)
    words = ["Yes.", "No!", "Why", "And then?", " ", "", "Well,", "Fine. ", "I see.\n", *(f"Part {i}." for i in range(20))]
    talks = {}
    for name in range(400):
        size = random.choice([1, 2, 3, 5, 8, 40])
        roles = random.choice([["user", "assistant"], ["user", "assistant", "system"], ["system", "user", "assistant", "tool", ""], ["assistant"]])
        talks[name] = [(None if random.random() < 0.02 else i + i // 7, random.choice(roles), random.choice(words)) for i in range(size)]
        talks[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).digest()))
    rows = [(name, *row, "other") for name, talk in talks.items() for row in talk]
    random.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    reports, repaired = cr.repair(table)
    got = {r[0]: tuple(r)[1:] for r in reports.collect()}
    kept = {name: [] for name in talks}
    for r in repaired.orderBy("conv_id", "position").collect():
        assert r["position"] == len(kept[r["conv_id"]])
        kept[r["conv_id"]].append((r["role"], r["text"]))
    hashes = {r[0]: r[1] for r in cr.digests(repaired).collect()}
    for name, talk in talks.items():
        report, turns = plain_repair(talk)
        assert got[name] == report, talk
        assert kept[name] == turns, talk
        assert hashes.get(name) == (hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest() if turns else None)


def test_a_long_conversation_and_odd_rows(spark):
    long = [(1, i, "user" if i % 5 else "system", f"Line {i}{'.' if i % 11 else ''}") for i in range(4_000)]
    odd = [(None, None, None, None), (None, 3, "user", "Hello."), (2, 1, "user", "a" * 3_000_000 + "."), (2, 1, "user", "a" * 3_000_000 + "."), (3, None, None, "No role.")]
    reports, repaired = cr.repair(spark.createDataFrame(long + odd, "conv_id long, turn long, role string, text string"))
    got = {r["conv_id"]: r for r in reports.collect()}
    assert (got[1]["cost"], got[1]["audit"]) == plain_repair([r[1:] for r in long])[0][5:]
    assert (got[None]["blank"], got[None]["cost"], got[None]["audit"]) == (1, 5, "DKI")
    assert (got[2]["duplicate"], got[2]["audit"]) == (1, "KDI")
    assert got[3]["audit"] == "D"
    assert [tuple(r) for r in repaired.filter("conv_id IS NULL").collect()] == [(None, 0, "user", "Hello."), (None, 1, "assistant", "")]


def test_no_conversations(spark):
    reports, repaired = cr.repair(spark.createDataFrame([], "conv_id string, turn int, role string, text string"))
    assert reports.count() == repaired.count() == cr.digests(repaired).count() == 0
