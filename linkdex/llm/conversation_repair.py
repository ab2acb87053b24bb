"""Repair of damaged conversations by the cheapest edits.

A sound conversation is empty, or an optional system turn and then turns of
user and assistant in alternation, from a user's to an assistant's.  Turns are
kept, given another role, deleted or inserted; a branch-and-bound search finds
the edits of least cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Edits and their costs.  A turn that breaks off costs more unless it goes.
DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
BROKEN_OFF = 1

# What the turns so far end with, and for each the role that comes next and
# what they end with then.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = [("user", USER), ("user", USER), ("assistant", ASSISTANT), ("user", USER)]
COMPLETE = (NOTHING, ASSISTANT)

# Whatever the turns end with, inserting or deleting completes them for this.
COMPLETION = 2 * COST[INSERT]

BLANKS = " \t\n\v\f\r"

_TURN = pa.struct([("role", pa.string()), ("text", pa.string())])


def _edits(turn: str, end: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, new end) of everything that can be done with a turn, in the
    order of the edits' letters.  A turn is the initial of its role, then '-'
    if it breaks off; 'x' stands for one that has to go."""
    role, then = NEXT[end]
    more = BROKEN_OFF * turn.endswith("-")
    yield DELETE, COST[DELETE], end
    if turn != "x":
        if turn[0] == role[0]:
            yield KEEP, COST[KEEP] + more, then
        elif turn[0] == "s" and end == NOTHING:
            yield KEEP, COST[KEEP] + more, SYSTEM
        yield REROLE, COST[REROLE] + more, then


def _bounds(turns: tuple[str, ...]) -> list[list[int]]:
    """Least cost of the turns from each place on, for every end before it, if
    the conversation might stop at any role."""
    bounds = [[0] * 4]
    for turn in reversed(turns):
        after = bounds[-1]
        here = [min(cost + after[then] for _, cost, then in _edits(turn, end)) for end in range(4)]
        # An inserted turn changes the end; a second one never pays.
        bounds.append([min(here[end], COST[INSERT] + here[NEXT[end][1]]) for end in range(4)])
    return bounds[::-1]


@lru_cache(maxsize=100_000)
def cheapest_edits(turns: tuple[str, ...]) -> tuple[int, str]:
    """Least cost of repairing ``turns`` (written as in ``_edits``) and the
    edits in order; of equally cheap ones those first in code-point order.

    Depth first, smaller letters first: of two equally cheap ways to the same
    place and end, or to a whole repair, the earlier one wins.  A way is given
    up when its cost and the bound of what follows don't beat the best repair,
    or when an earlier one got to the same place and end for no more.  As the
    bounds miss the cost of completion only, few costs are tried in any place.
    """
    bounds = _bounds(turns)
    best, audit = bounds[0][NOTHING] + COMPLETION + 1, ""
    reached = [[best] * 4 for _ in bounds]
    stack, path = [(0, NOTHING, 0, 0, "")], []
    while stack:
        place, end, cost, depth, edit = stack.pop()
        if cost + bounds[place][end] >= best or cost >= reached[place][end]:
            continue
        reached[place][end] = cost
        path[depth:] = edit
        depth += len(edit)
        if place == len(turns) and end in COMPLETE:
            best, audit = cost, "".join(path)
            continue
        steps = [(place, NEXT[end][1], cost + COST[INSERT], depth, INSERT)]
        if place < len(turns):
            steps += [(place + 1, then, cost + more, depth, edit) for edit, more, then in _edits(turns[place], end)]
        stack += sorted(steps, key=lambda step: step[4], reverse=True)
    return best, audit


def _faults(turns: list[dict]) -> list[str | None]:
    """The first fault of every turn: blank, duplicate, truncated or none."""
    seen, faults = set(), []
    for turn in turns:
        said = (turn["role"], turn["text"])
        end = turn["text"].rstrip(BLANKS)[-1:]
        fault = "blank" if not end else "duplicate" if said in seen else None if end in ".!?" else "truncated"
        faults.append(fault)
        seen.add(said)
    return faults


def _edited(turns: list[dict], audit: str) -> list[dict]:
    """``turns`` after the edits of ``audit``."""
    out, end, left = [], NOTHING, iter(turns)
    for edit in audit:
        turn = None if edit == INSERT else next(left)
        if edit == DELETE:
            continue
        role, then = NEXT[end]
        if edit == KEEP:
            then = SYSTEM if turn["role"][0] == "s" else then
            out.append(turn)
        else:
            out.append({"role": role, "text": turn["text"] if turn else ""})
        end = then
    return out


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    legal = {"su", "ua", "au"}
    for batch in batches:
        rows = []
        for turns in batch.column("turns"):
            turns = turns.as_py()
            faults = _faults(turns)
            initials = [t["role"][:1] for t in turns]
            marks = (
                "x" if f in ("blank", "duplicate") else (i or " ") + "-" * (f == "truncated")
                for f, i in zip(faults, initials)
            )
            cost, audit = cheapest_edits(tuple(marks))
            illegal = sum(a + b not in legal for a, b in zip(initials, initials[1:]))
            counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
            rows.append((*counts, illegal, cost, audit, _edited(turns, audit)))
        columns = list(zip(*rows)) or [()] * 7
        types = [pa.int64()] * 5 + [pa.string(), pa.list_(_TURN)]
        yield pa.record_batch(
            [batch.column(0), batch.column(1), *(pa.array(c, t) for c, t in zip(columns, types))],
            names=["conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"],
        )


def repair_conversations(
    rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation of ``rows``: its faults and its cheapest repair.

    Columns: ``key``; ``gaps`` (turn numbers missing between the first and the
    last); ``blank``, ``duplicate`` and ``truncated`` turns, each counted by its
    first fault; ``illegal`` (neighbouring roles that may not follow each
    other); ``cost``; ``audit`` (a letter for each edit: D, I, K, R);
    ``repaired`` (role and text of every turn left).

    Turns are in the order of ``turn``, nulls first; equal numbers in that of
    role and text.  A null role or text counts as one space, so the turn needs
    another role or is blank.  Repeated rows are duplicates.  Rows with a null
    key are one conversation.  Other columns are ignored.  A conversation has
    to fit in one row, texts included.
    """
    kind = rows.schema[key].dataType.simpleString()
    said = F.struct(
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit(" ")).alias("role"),
        F.coalesce(F.col(text), F.lit(" ")).alias("text"),
    )
    grouped = rows.groupBy(F.col(key).alias("conversation")).agg(
        (F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn)).alias("gaps"),
        F.sort_array(F.collect_list(said)).alias("turns"),
    )
    turns = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    grouped = grouped.select("conversation", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), turns.alias("turns"))
    counts = ", ".join(f"{c} bigint" for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    found = grouped.mapInArrow(
        _repaired, f"conversation {kind}, {counts}, audit string, repaired array<struct<role:string,text:string>>"
    )
    return found.withColumnRenamed("conversation", key)
