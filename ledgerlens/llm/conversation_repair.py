"""Repairing the structure of conversations with the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user's and an assistant's turn, or nothing.
Turns are read in order and kept, given another role, or deleted, and empty turns may be put in between. Blank turns
and repeats of an earlier turn must go. Every conversation is then a shortest path through a lattice with a
row of nodes for each turn and a node for each state of the grammar.

The path is found by the auction algorithm: a path grows from its origin along the arc that is cheapest by the price of
the node behind it. A node whose price is below that bid takes it as its new price and leaves the path. Once
the path reaches the end, prices are distances, and a path is cheapest exactly if all its arcs are tight. Of these,
the one whose edits come first in ASCII order is followed. Long conversations are solved in chunks from
the last to the first, each with the prices that the next has settled, so work grows with the number of turns.

Spark sorts the turns of every conversation. A task holds three numbers a turn of one conversation, as its edits are one
value of the result, but never its texts: they stream past the edits.

Edge cases: a null text is blank, a null role is none of the three; both stay as empty strings. Turns are taken by number, nulls
first, turns of one number by role and a digest of the text. Other columns are ignored. A
conversation whose turns are all deleted has a report and no repaired turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import written

DELETE, INSERT, KEEP, REROLE = "DIKR"
START, SYSTEM, USER, ASSISTANT = range(4)  # the last role so far
ROLES = {USER: "user", ASSISTANT: "assistant"}
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
#: A turn's mark is four times its fault plus the state that its role's initial names (START for any other).
END = 16
CHUNK = 16
_MEMORY = 50_000

#: Pairs of neighbouring roles that a sound conversation may hold.
_LEGAL = np.zeros((4, 4), bool)
_LEGAL[[SYSTEM, USER, ASSISTANT], [USER, ASSISTANT, USER]] = True


def _arcs(mark: int, state: int) -> list[tuple[str, int, int]]:
    """Edits at a turn, in ASCII order: label, cost and how many nodes further the arc leads."""
    needed = ASSISTANT if state == USER else USER
    insert = (INSERT, 2, needed - state)
    if mark == END:
        return [("", 0, 4 - state), insert] if state in (START, ASSISTANT) else [insert]
    fault, role = divmod(mark, 4)
    arcs = [(DELETE, 3, 4), insert]
    if fault in (SOUND, TRUNCATED):
        if role == needed or role == SYSTEM and state == START:
            arcs.append((KEEP, fault, 4 + role - state))
        arcs.append((REROLE, 2 + fault, 4 + needed - state))
    return arcs


ARCS = [[_arcs(mark, state) for state in range(4)] for mark in range(END + 1)]


@lru_cache(_MEMORY)
def _auction(marks: bytes, after: tuple[int, ...]) -> tuple[int, ...]:
    """Prices of all nodes of a chunk, given those of the row after it; the first row's are distances."""
    last = 4 * len(marks)
    prices = [0] * last + list(after)
    for origin in range(4):
        path = [origin]
        while (node := path[-1]) < last:
            bid, following = min((cost + prices[node + step], node + step) for _, cost, step in ARCS[marks[node // 4]][node % 4])
            if bid == prices[node]:
                path.append(following)
            else:
                prices[node] = bid
                if len(path) > 1:
                    path.pop()
    return tuple(prices)


@lru_cache(_MEMORY)
def _trace(marks: bytes, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """The first cheapest edits of a chunk in ASCII order, and the state they end in."""
    prices, last = _auction(marks, after), 4 * len(marks)

    @lru_cache(None)
    def tight(node: int) -> tuple[str, int] | None:
        """The first tight arc from which tight arcs lead on to the end."""
        if node >= last:
            return "", node
        for label, cost, step in ARCS[marks[node // 4]][node % 4]:
            if prices[node] == cost + prices[node + step] and tight(node + step):
                return label, node + step
        return None

    labels, node = [], state
    while node < last:
        label, node = tight(node)
        labels.append(label)
    return "".join(labels), node - last


def cheapest_edits(marks: bytes) -> tuple[int, str]:
    """The least cost of a conversation's edits, and their initials in order."""
    marks += bytes([END])
    chunks, after, cost = [], (0, 0, 0, 0), 0
    for start in reversed(range(0, len(marks), CHUNK)):
        chunks.append((marks[start : start + CHUNK], after))
        entry = _auction(*chunks[-1])[:4]
        cost += min(entry)  # prices of the next chunk start from nought again, so that few sets of them occur
        after = tuple(price - min(entry) for price in entry)
    audit, state = [], START
    for chunk in reversed(chunks):
        labels, state = _trace(*chunk, state)
        audit.append(labels)
    return cost + after[START], "".join(audit)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, pa.RecordBatch]]:
    """Stretches of rows of one conversation, and whether it begins there."""
    before = None
    for batch in batches:
        start = 0
        for end in pc.run_end_encode(batch.column("conv_id")).run_ends.to_pylist() if batch.num_rows else []:
            name = batch.column("conv_id")[start].as_py()
            yield before != (name,), batch.slice(start, end - start)
            before, start = (name,), end


def _describe(marks: np.ndarray, turns: np.ndarray) -> dict[str, int | str]:
    """Faults and edits of one conversation; ``turns`` are its known turn numbers in order."""
    counts = np.bincount(marks // 4, minlength=4)
    roles = marks % 4
    cost, audit = cheapest_edits(marks.astype(np.uint8).tobytes())
    return {
        "gaps": int(turns[-1] - turns[0] - np.count_nonzero(np.diff(turns))) if len(turns) else 0,
        "blank": int(counts[BLANK]),
        "duplicate": int(counts[DUPLICATE]),
        "truncated": int(counts[TRUNCATED]),
        "illegal": int(np.count_nonzero(~_LEGAL[roles[:-1], roles[1:]])),
        "cost": cost,
        "audit": audit,
    }


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, found, parts = [], [], []

    def close() -> None:
        if parts:
            marks = np.concatenate([p.column("mark").to_numpy() for p in parts])
            turns = np.concatenate([p.column("turn").drop_null().to_numpy() for p in parts])
            names.append(parts[0].column("conv_id").slice(0, 1))
            found.append(_describe(marks, turns))

    def out() -> pa.RecordBatch:
        rows = pa.RecordBatch.from_pylist(found, pa.schema([*((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())]))
        return pa.RecordBatch.from_arrays([pa.concat_arrays(names), *rows.columns], names=["conv_id", *rows.schema.names])

    for begins, part in _conversations(batches):
        if begins:
            close()
            parts = []
            if len(found) >= 5000:
                yield out()
                names, found = [], []
        parts.append(part)
    close()
    if found:
        yield out()


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns; each conversation's edits come before its turns."""
    audit, at, state, position = "", 0, START, 0
    for begins, part in _conversations(batches):
        roles, texts = [], []
        first = position = 0 if begins else position
        for edits, role, text in zip(*(part.column(c).to_pylist() for c in ("audit", "role", "text")), strict=True):
            if edits is not None:
                audit, at, state = edits, 0, START
            else:
                edit, at = audit[at], at + 1
                if edit == KEEP:
                    state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
                elif edit == REROLE:
                    state = ASSISTANT if state == USER else USER
                    role = ROLES[state]
                if edit != DELETE:
                    roles.append(role)
                    texts.append(text)
            while audit[at : at + 1] == INSERT:
                state, at = ASSISTANT if state == USER else USER, at + 1
                roles.append(ROLES[state])
                texts.append("")
        position += len(roles)
        if roles:
            name = part.column("conv_id").take(pa.array(np.zeros(len(roles), np.int64)))
            yield pa.RecordBatch.from_arrays([name, pa.array(np.arange(first, position)), pa.array(roles, pa.string()), pa.array(texts, pa.string())], names=["conv_id", "position", "role", "text"])


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reports and repaired turns of conversations with columns ``conv_id``, ``turn``, ``role`` and ``text``.

    Reports: ``conv_id``, ``gaps`` (missing turn numbers), ``blank``, ``duplicate``, ``truncated`` (turns by their first
    fault), ``illegal`` (neighbours whose roles may not follow each other), ``cost`` and ``audit`` (the edits' initials).
    Repaired turns: ``conv_id``, ``position`` (from 0), ``role`` and ``text``, in order within each partition.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    turns = turns.withColumn("digest", F.unhex(F.md5("text")))
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    ended = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    # Earlier turns with the same words; the shuffle is by conversation, as the sort below needs it.
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn"))
    marked = turns.select("conv_id", "turn", "role", "digest", blank.alias("blank"), ended.alias("ended")).repartition("conv_id").withColumn("copy", copy)
    fault = F.when(F.col("blank"), BLANK).when(F.col("copy") > 1, DUPLICATE).when(~F.col("ended"), TRUNCATED).otherwise(SOUND)
    initial = F.instr(F.lit("sua"), F.substring("role", 1, 1)) * (F.length("role") > 0).cast("int")
    marks = marked.sortWithinPartitions("conv_id", "turn", "role", "digest", "copy").select("conv_id", "turn", (4 * fault + initial).cast("int").alias("mark"))
    id_type = turns.schema["conv_id"].dataType.simpleString()
    reports = written(marks.mapInArrow(_reports, f"conv_id {id_type}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"), "conversation-edits")
    edits = reports.select("conv_id", "audit").unionByName(turns, allowMissingColumns=True)
    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "digest")
    repaired = ordered.select("conv_id", "audit", "role", "text").mapInArrow(_edited, f"conv_id {id_type}, position long, role string, text string")
    return reports, repaired


def digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``: the hash of each conversation's ``role:text`` lines, read as they stream by."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, found, lines = [], [], None

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.concat_arrays(names), pa.array(found)], names=["conv_id", "repaired_sha256"])

        for begins, part in _conversations(batches):
            if begins:
                if lines:
                    found.append(lines.hexdigest())
                if len(found) >= 5000:
                    yield out()
                    names, found = [], []
                names.append(part.column("conv_id").slice(0, 1))
                lines = hashlib.sha256()
            for position, role, text in zip(*(part.column(c).to_pylist() for c in ("position", "role", "text")), strict=True):
                lines.update(f"{chr(10) if position else ''}{role}:{text}".encode())
        if lines:
            found.append(lines.hexdigest())
            yield out()

    return repaired.mapInArrow(run, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")
