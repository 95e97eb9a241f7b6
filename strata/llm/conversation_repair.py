"""Repairing conversations whose turns were lost, emptied, doubled, cut off or mislabelled.

A sound conversation is empty, or an optional system turn followed by pairs of user and assistant
turns.  Every turn is kept, given another role, or deleted, and empty turns may be inserted.  The
cheapest such edits are found by depth-first branch and bound.  Only what a turn costs matters for
that, so the search reads narrow rows without texts.  :func:`repair_turns` then applies the edits.

An audit holds one letter per edit, in order: ``K`` keep, ``R`` re-role, ``D`` delete, ``I`` insert.
Among equally cheap repairs the one whose audit comes first in ASCII order wins.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import Stage

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Turns that are searched together.  Of longer conversations, the best repair for each role in which
#: a stretch can end goes on to the next stretch.
STRETCH = 16

#: The role that an edit can give the next turn, by the initial of the last one; empty at the start.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
COMPLETE = ("", "a")

_REPAIRS = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
_TURNS = "conv_id long, position long, edit string, role string, text string, checksum string"


class Turn(NamedTuple):
    initial: str
    must_go: bool
    truncated: bool


def _keeps(last: str, initial: str) -> bool:
    return initial == NEXT[last] or (not last and initial == "s")


def _least_rest(turns: list[Turn]) -> list[int]:
    """For each position, a bound on what the turns from there on cost: each one's cheapest edit."""
    rest = [0]
    for turn in reversed(turns):
        keep = (TRUNCATED if turn.truncated else 0) + (0 if turn.initial in ("s", "u", "a") else REROLE)
        rest.append(rest[-1] + (DELETE if turn.must_go else min(DELETE, keep)))
    return rest[::-1]


def cheapest_edits(turns: list[Turn], last: str = "", ends: tuple[str, ...] = COMPLETE) -> tuple[int, str] | None:
    """The least ``(cost, audit)`` that leads from role ``last`` to one of ``ends``; None if none does.

    A prefix is given up if its cost and the bound for the rest exceed the best repair found, or if
    another prefix reached the same turn and role at less cost, or at the same with a smaller audit.
    Equally cheap prefixes to one turn and role never begin with one another, so that is safe.
    """
    rest = _least_rest(turns)
    best: tuple[int, str] | None = None
    reached: dict[tuple[int, str], tuple[int, str]] = {}
    stack = [(0, "", 0, last)]
    while stack:
        cost, audit, at, role = stack.pop()
        known = reached.get((at, role))
        if (known and known <= (cost, audit)) or (best and best <= (cost + rest[at], audit)):
            continue
        reached[at, role] = cost, audit
        if at == len(turns) and role in ends:
            best = cost, audit
        # The last one pushed is tried first: keeping turns soon gives a good repair to measure others by.
        stack.append((cost + INSERT, audit + "I", at, NEXT[role]))
        if at < len(turns):
            turn = turns[at]
            stack.append((cost + DELETE, audit + "D", at + 1, role))
            if not turn.must_go:
                cost += TRUNCATED if turn.truncated else 0
                stack.append((cost + REROLE, audit + "R", at + 1, NEXT[role]))
                if _keeps(role, turn.initial):
                    stack.append((cost, audit + "K", at + 1, turn.initial))
    return best


class _Search:
    """The repair of one conversation, fed turn by turn."""

    def __init__(self):
        self.settled: list[str] = []
        self.open = {"": (0, "")}
        self.waiting: list[Turn] = []

    def add(self, turn: Turn) -> None:
        if len(self.waiting) == STRETCH:
            self._advance([(end,) for end in NEXT])
        self.waiting.append(turn)

    def _advance(self, ends: list[tuple[str, ...]]) -> None:
        reached = {}
        for end in ends:
            found = [(cost + more[0], audit + more[1]) for last, (cost, audit) in self.open.items()
                     if (more := cheapest_edits(self.waiting, last, end))]
            if found:
                reached[end[-1]] = min(found)
        # What all open repairs have in common is settled.
        common = len(os.path.commonprefix([audit for _, audit in reached.values()]))
        self.settled.append(next(iter(reached.values()))[1][:common])
        self.open = {end: (cost, audit[common:]) for end, (cost, audit) in reached.items()}
        self.waiting = []

    def finish(self) -> tuple[int, str]:
        self._advance([COMPLETE])
        (cost, audit), = self.open.values()
        return cost, "".join(self.settled) + audit


def _search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns in, one row per conversation out."""
    current: dict | None = None
    search, turns, before = _Search(), [], ""

    def closed() -> dict:
        current["cost"], current["audit"] = search.finish()
        first, last, distinct = turns or (0, -1, 0)
        return {**current, "gaps": last - first + 1 - distinct}

    schema = pa.schema([(n, pa.string() if n == "audit" else pa.int64())
                        for n in (c.split()[0] for c in _REPAIRS.split(", "))])
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if current is None or row["conv_id"] != current["conv_id"]:
                if current is not None:
                    done.append(closed())
                current = {"conv_id": row["conv_id"], "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
                search, turns, before = _Search(), [], ""
            if row["turn"] is not None:
                turns = [turns[0], row["turn"], turns[2] + (row["turn"] != turns[1])] if turns else [row["turn"]] * 2 + [1]
            initial = row["initial"]
            for copy in range(row["copies"]):
                fault = row["fault"] or ("duplicate" if copy or not row["first"] else "truncated" if row["cut"] else "")
                if fault:
                    current[fault] += 1
                current["illegal"] += bool(before) and before + initial not in ("su", "ua", "au")
                before = initial or " "
                search.add(Turn(initial, fault in ("blank", "duplicate"), fault == "truncated"))
        if done:
            yield pa.RecordBatch.from_pylist(done, schema=schema)
    if current is not None:
        yield pa.RecordBatch.from_pylist([closed()], schema=schema)


def _narrow(turns: DataFrame) -> DataFrame:
    """The turns with NULL role and text as empty, and a digest of the text to order and compare by."""
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))


def find_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id, turn, role, text``): its faults and cheapest repair.

    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``.  Turns are read by
    ``turn`` (NULL first), then role, then a digest of the text.  Each counts for its first fault: blank,
    equal in role and text to an earlier one, or not ending in ``.``, ``!`` or ``?``.  ``gaps`` are numbers missing
    between the first and last turn; ``illegal`` counts neighbours whose roles may not follow each other.
    NULL roles and texts are empty; a NULL ``conv_id`` is a conversation of its own; other columns are ignored.
    """
    blank = F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
    rows = _narrow(turns).select("conv_id", "turn", "role", "digest", blank.alias("fault"),
                                 (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("cut"))
    rows = rows.groupBy(rows.columns).agg(F.count("*").alias("copies"))
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    rows = rows.select("conv_id", "turn", "role", "digest", F.substring("role", 1, 1).alias("initial"), "fault", "cut",
                       "copies", (F.row_number().over(same) == 1).alias("first"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest").drop(
        "role", "digest").mapInArrow(_search_batches, _REPAIRS)


def _edit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's audit, followed by its turns, in; the repaired turns out."""
    conv_id, audit, at, position, last, total = None, "", 0, 0, "", hashlib.sha256()
    names = [c.split()[0] for c in _TURNS.split(", ")]
    schema = pa.schema([(n, pa.int64() if n in ("conv_id", "position") else pa.string()) for n in names])

    def placed(edit: str, role: str, text: str) -> dict:
        nonlocal position, last
        total.update((("\n" if position else "") + f"{role}:{text}").encode())
        position, last = position + 1, role[0]
        return dict(zip(names, (conv_id, position, edit, role, text, total.hexdigest())))

    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["audit"] is not None:
                conv_id, audit, at, position, last, total = row["conv_id"], row["audit"], 0, 0, "", hashlib.sha256()
            else:
                edit, at = audit[at], at + 1
                if edit != "D":
                    out.append(placed(edit, row["role"] if edit == "K" else ROLES[NEXT[last]], row["text"]))
            while at < len(audit) and audit[at] == "I":
                out.append(placed("I", ROLES[NEXT[last]], ""))
                at += 1
        yield pa.RecordBatch.from_pylist(out, schema=schema)


def repair_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns after the edits of :func:`find_repairs`: ``conv_id, position, edit, role, text, checksum``.

    ``position`` counts from 1.  ``checksum`` is the SHA-256 of the conversation up to this turn, written as
    lines ``role:text``.  Conversations repaired to nothing have no rows.
    """
    none = lambda kind: F.lit(None).cast(kind)
    plans = repairs.select("conv_id", none("long").alias("turn"), none("string").alias("role"), none("string").alias("text"),
                           none("binary").alias("digest"), "audit")
    rows = _narrow(turns).withColumn("audit", none("string")).unionByName(plans).repartition("conv_id")
    return rows.sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "digest").drop(
        "turn", "digest").mapInArrow(_edit_batches, _TURNS)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The repairs and the repaired turns, both stored.

    ``conversations`` (column ``conv_id``) may name conversations of which no turn is left; they get a row
    of zeros and an empty audit.
    """
    stage = Stage(turns.sparkSession, "conversation-repair")
    repairs = find_repairs(turns)
    if conversations is not None:
        zeros = [F.lit(0).cast("long").alias(c) for c in repairs.columns[1:-1]]
        lost = conversations.select(F.col("conv_id").cast("long"), *zeros, F.lit("").alias("audit"))
        found = repairs.unionByName(lost).groupBy("conv_id")
        repairs = found.agg(*(F.max(c).alias(c) for c in repairs.columns[1:]))
    repairs = stage.write(repairs, "repairs")
    return repairs, stage.write(repair_turns(turns, repairs), "turns")
