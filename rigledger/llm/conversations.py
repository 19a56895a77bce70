"""Repairs conversations whose turns are missing, repeated, cut off or given to the wrong role.

A repaired conversation may open with the system and then alternates user and assistant.  Its
role initials form the grammar

    conversation -> nothing | exchanges | s exchanges
    exchanges    -> exchange | exchanges exchange
    exchange     -> u a

Turns are parsed by a generalised LR parser that also tries to delete a turn, to give it another role and
to insert an empty one, each at a cost.  Parses with the same state on top of their stack go on alike, so
the stacks form a graph in which equal tops are merged, and only the cheapest way to each is kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
ROLES = ("user", "assistant")
#: The state after a role's initial is read on top of a state.  `a` completes an exchange, which is reduced at once.
SHIFT = {("start", "s"): "opened", ("start", "u"): "asked", ("opened", "u"): "asked", ("talked", "u"): "asked", ("asked", "a"): "talked"}
COMPLETE = ("start", "talked")
FLUSH_CHARS = 1 << 22
_SOLID = re.compile(r"[^ \t-\r]")

Turn = tuple[str, str]


class Top(NamedTuple):
    """The cheapest way to a stack top: its cost, its edits' initials, and the repaired turns as a linked list."""

    cost: int
    audit: str
    turns: tuple | None


def fault(text: str, seen: bool) -> str | None:
    """The first fault of a turn: `blank`, `duplicate` of an earlier one, or `truncated` (no final stop)."""
    if not _SOLID.search(text):
        return "blank"
    if seen:
        return "duplicate"
    return None if text.rstrip(" \t\n\v\f\r")[-1] in ".!?" else "truncated"


def _merge(tops: dict[str, Top], state: str | None, cost: int, audit: str, turns: tuple | None) -> None:
    if state and (state not in tops or (cost, audit) < tops[state][:2]):
        tops[state] = Top(cost, audit, turns)


def _insert(tops: dict[str, Top]) -> dict[str, Top]:
    """Adds what can be reached by empty turns.  Two in a row lead from a complete exchange to the next, so one pass is enough."""
    for role, states in zip(ROLES, (("start", "opened", "talked"), ("asked",))):
        for state in states:
            if state in tops:
                top = tops[state]
                _merge(tops, SHIFT[state, role[0]], top.cost + INSERT, top.audit + "I", (top.turns, (role, "")))
    return tops


def cheapest_repair(turns: Iterable[tuple[str, str, str | None]]) -> tuple[int, str, list[Turn]]:
    """Cost, edits and result of the cheapest repair of (role, text, fault) in order; of equal costs the least `audit` wins.

    `audit` has an initial for each edit: Keep, Rerole, Delete or Insert.
    """
    tops = _insert({"start": Top(0, "", None)})
    for role, text, wrong in turns:
        after: dict[str, Top] = {}
        extra = CUT_OFF if wrong == "truncated" else 0
        for state, (cost, audit, kept) in tops.items():
            _merge(after, state, cost + DELETE, audit + "D", kept)
            if wrong not in ("blank", "duplicate"):
                _merge(after, SHIFT.get((state, role[:1])), cost + extra, audit + "K", (kept, (role, text)))
                for other in ROLES:
                    _merge(after, SHIFT.get((state, other[0])), cost + extra + REROLE, audit + "R", (kept, (other, text)))
        tops = _insert(after)
    cost, audit, link = min((tops[x] for x in COMPLETE if x in tops), key=lambda x: x[:2])
    repaired = []
    while link:
        link, turn = link
        repaired.append(turn)
    return cost, audit, repaired[::-1]


def _examine(rows: list[tuple[int | None, str, str]]) -> dict:
    seen, marked = set(), []
    for _, role, text in rows:
        marked.append((role, text, fault(text, (role, text) in seen)))
        seen.add((role, text))
    numbers = {turn for turn, _, _ in rows if turn is not None}
    cost, audit, repaired = cheapest_repair(marked)
    count = lambda kind: sum(x[2] == kind for x in marked)
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(marked, marked[1:])]
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, "blank": count("blank"), "duplicate": count("duplicate"),
            "truncated": count("truncated"), "illegal": sum(x not in ("su", "ua", "au") for x in pairs), "cost": cost, "audit": audit,
            "repaired": [{"role": role, "text": text} for role, text in repaired]}


_RESULT = pa.schema([("conv", pa.int64()), *((x, pa.int64()) for x in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                     ("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (x for batch in batches for x in zip(*(batch.column(i).to_pylist() for i in range(4))))
    done, held = [], 0
    for conv, turns in groupby(rows, key=lambda x: x[0]):
        turns = [x[1:] for x in turns]
        done.append({"conv": conv, **_examine(turns)})
        held += sum(len(text) + 100 for _, _, text in turns)
        if held >= FLUSH_CHARS:
            yield pa.RecordBatch.from_pylist(done, _RESULT)
            done, held = [], 0
    yield pa.RecordBatch.from_pylist(done, _RESULT)


def repair(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
           text_column: str = "text") -> DataFrame:
    """One row per conversation: what was wrong with it, the cheapest repair and its result.

    Turns are taken by number, nulls first; those of one number by role and text.  `gaps` counts missing turn
    numbers; `blank`, `duplicate` and `truncated` count turns by their first fault, `illegal` the neighbours whose roles
    may not follow each other.  Blank and duplicate turns must go; a cut-off turn that stays adds to the `cost`.
    `audit` holds the edits' initials and `repaired` the resulting turns (role, text).

    Null roles and texts count as empty, turns without a conversation id as one conversation.  Repeated rows are
    duplicates.  Other columns are ignored.  An empty table gives no rows.  Conversations stream through a task one by one;
    each must fit its memory, as its repair is a single row.
    """
    text = lambda x: F.coalesce(F.col(x), F.lit(""))
    rows = turns.select(F.col(id_column).cast("long").alias("conv"), F.col(turn_column).cast("long").alias("turn"),
                        text(role_column).alias("role"), text(text_column).alias("text"))
    fixed = rows.repartition("conv").sortWithinPartitions("conv", "turn", "role", "text").mapInArrow(
        _repair, "conv long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
                 "repaired array<struct<role:string,text:string>>")
    return fixed.withColumnRenamed("conv", id_column)
