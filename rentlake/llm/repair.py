"""Repair of conversations whose turns are missing, empty, repeated, cut off or under the wrong role.

A sound conversation is an optional system turn and then pairs of a user's and an assistant's
turn. Its cheapest repair is a lightest derivation: an item stands for the rows from some
place on, repaired so that they may follow a given state, and a deduction adds one edit in
front of an item. An agenda takes out the lightest item first. As every deduction adds cost
or covers a row more, an item taken out is final, and the search ends with the item for the
whole conversation.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

SPACE = " \t\n\v\f\r"
ENDS = ".!?"
#: What may follow each state, by the initial of the next role, and the state after it.
NEXT = {"start": {"s": "opened", "u": "asked"}, "opened": {"u": "asked"}, "asked": {"a": "answered"}, "answered": {"u": "asked"}}
#: States in which a conversation may end; one without any turn is sound.
FINAL = ("start", "answered")
ROLES = {"u": "user", "a": "assistant"}
DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
#: Orders of the adjacent roles' initials that occur in sound conversations.
LEGAL = ("su", "ua", "au")

_TURNS = ArrayType(StructType().add("role", "string").add("text", "string"))
_REPAIR = StructType()
for _name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"):
    _REPAIR = _REPAIR.add(_name, "long")
_REPAIR = _REPAIR.add("audit", "string").add("repaired", _TURNS)


def _edits(row: tuple[str, str], after: str) -> Iterator[tuple[str, str, int]]:
    """Edits of a row that leave a sound conversation going from state ``after``: the edit, the state before it, the cost."""
    initial, fault = row
    yield DELETE, after, COST[DELETE]
    if fault in ("blank", "duplicate"):
        return
    extra = int(fault == "truncated")
    for before, follows in NEXT.items():
        for role, state in follows.items():
            if state == after:
                if role == initial:
                    yield KEEP, before, COST[KEEP] + extra
                if role in ROLES:
                    yield REROLE, before, COST[REROLE] + extra


def cheapest_repair(rows: tuple[tuple[str, str], ...]) -> tuple[int, str, str]:
    """Cost, edits and resulting role initials (``-`` where a row goes) of the lightest repair.

    ``rows`` holds each row's role initial and fault. Of equally cheap repairs, the one whose
    edits come first in ASCII order is chosen. An edit and the state before it settle the item
    that follows, so the first edit alone decides between two ways to make an item.
    """
    agenda = [(0, 0, "", state, None) for state in FINAL]  # cost, rows covered, first edit, state before it, item after it
    final: dict[tuple[int, str], tuple[int, str, tuple[int, str] | None]] = {}
    goal = (len(rows), "start")
    while goal not in final:
        cost, covered, edit, state, rest = heapq.heappop(agenda)
        item = (covered, state)
        if item in final:
            continue
        final[item] = (cost, edit, rest)
        for before, follows in NEXT.items():
            if any(role in ROLES and after == state for role, after in follows.items()):
                heapq.heappush(agenda, (cost + COST[INSERT], covered, INSERT, before, item))
        if covered < len(rows):
            for edit, before, price in _edits(rows[-covered - 1], state):
                heapq.heappush(agenda, (cost + price, covered + 1, edit, before, item))
    audit, roles, item = [], [], goal
    while True:
        _, edit, rest = final[item]
        if rest is None:
            return final[goal][0], "".join(audit), "".join(roles)
        audit.append(edit)
        roles.append("-" if edit == DELETE else next(r for r, after in NEXT[item[1]].items() if after == rest[1]))
        item = rest


#: Most conversations are short and have one of few patterns of roles and faults.
_known_repair = lru_cache(maxsize=10_000)(cheapest_repair)


def _fault(text: str, repeated: bool) -> str:
    shown = text.rstrip(SPACE)
    if not shown:
        return "blank"
    if repeated:
        return "duplicate"
    return "" if shown[-1] in ENDS else "truncated"


def repair(turns: list[dict]) -> dict:
    """Faults, cost, edits and repaired turns of one conversation, given as ``turn``, ``role`` and ``text`` in order."""
    seen, rows = set(), []
    for t in turns:
        said = (t["role"], t["text"])
        rows.append((t["role"][:1], _fault(t["text"], said in seen)))
        seen.add(said)
    faults, initials = [f for _, f in rows], [i for i, _ in rows]
    numbers = {t["turn"] for t in turns if t["turn"] is not None}
    cost, audit, roles = (_known_repair if len(rows) <= 32 else cheapest_repair)(tuple(rows))
    repaired, left = [], iter(turns)
    for edit, role in zip(audit, roles):
        row = None if edit == INSERT else next(left)
        if edit != DELETE:
            repaired.append({"role": row["role"] if edit == KEEP else ROLES[role], "text": row["text"] if row else ""})
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])),
        "cost": cost, "audit": audit, "repaired": repaired,
    }


@F.arrow_udf(_REPAIR)
def _repairs(conversations: pa.Array) -> pa.Array:
    kinds = {"audit": pa.string(), "repaired": pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))}
    return pa.array([repair(c.as_py()) for c in conversations], pa.struct([(n, kinds.get(n, pa.int64())) for n in _REPAIR.names]))


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its faults, and its cheapest repair: ``cost``, ``audit`` and ``repaired``.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left
    out. Rows follow each other by turn, nulls first, then by role and text. ``gaps`` counts
    missing turn numbers. A row is ``blank``, a ``duplicate`` of an earlier one, or
    ``truncated`` if it lacks a final mark; only its first fault counts. ``illegal`` counts
    neighbours whose roles can't follow each other. ``audit`` has a letter per edit: K keeps a
    row, R changes its role to user or assistant, D deletes it, I inserts an empty turn. A null
    role or text counts as one space, a null id is one conversation. An empty table gives no
    rows. A conversation is repaired in one task, since its result is one value.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return whole.select("conv_id", _repairs("turns").alias("found")).select("conv_id", "found.*")
