"""Repair conversations so that user and assistant take turns, with the fewest edits.

Each turn is kept, given another role, or deleted, and empty turns may be
inserted.  The result is nothing, or an optional system turn and then pairs of a
user and an assistant turn.  Among the cheapest repairs the one counts whose
audit, the edits' initials in order, comes first in ASCII order.

The repair is found by depth-first branch-and-bound.  An explicit stack holds
partial repairs; edits are tried in the order of their initials, so that of two
equally dear ways to one place the better audit comes first.  A partial repair is
dropped if

* it can't end cheaper than the incumbent: its cost plus a lower bound for the
  turns left, which ignores how the part before them ended, or
* another one reached the same place (turns used, last role) at no greater cost.

When the stack is empty, the incumbent is proved to be the best.  Until there is
an incumbent, its place is taken by the least cost not yet ruled out.  The bound
is a few edits off at most, so the work grows with the length of a conversation.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.arrow import add_columns
from linemill.llm.columns import by_position, with_names

BLANKS = " \t\n\v\f\r"
#: What an edit costs.  Deleting is the only way to treat blank and repeated turns.
REROLE, DELETE, INSERT, LEFT_TRUNCATED = 2, 3, 2, 1

#: Last role of a partial repair.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that an added turn has after each of them.
NEXT = (USER, USER, ASSISTANT, USER)
#: Cost of ending there: what is missing is inserted; only an open system or user turn needs it.
ENDING = (0, 2 * INSERT, INSERT, 0)
NAMES = {USER: "user", ASSISTANT: "assistant"}

@dataclass
class Turn:
    role: str
    text: str
    fault: str | None  #: blank, duplicate, truncated or None

    @property
    def must_go(self) -> bool:
        return self.fault in ("blank", "duplicate")


def with_faults(turns: list[tuple[str | None, str | None]]) -> list[Turn]:
    """Turns with the first fault of each; null roles and texts are empty."""
    seen, found = set(), []
    for role, text in turns:
        role, text = role or "", text or ""
        said = text.rstrip(BLANKS)
        fault = ("blank" if not said else "duplicate" if (role, text) in seen
                 else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
        found.append(Turn(role, text, fault))
    return found


def edits(turn: Turn | None, last: int) -> list[tuple[str, int, int]]:
    """Ways on from a last role: (initial, turns used, cost, new last role) in the order of initials.

    Without a turn left only an insertion remains.
    """
    ways = [("I", 0, INSERT, NEXT[last])]
    if turn is None:
        return ways
    ways.insert(0, ("D", 1, DELETE, last))
    if not turn.must_go:
        left = LEFT_TRUNCATED if turn.fault else 0
        initial = turn.role[:1]
        if initial == "s" and last == START:
            ways.append(("K", 1, left, SYSTEM))
        if initial == NAMES[NEXT[last]][0]:
            ways.append(("K", 1, left, NEXT[last]))
        ways.append(("R", 1, REROLE + left, NEXT[last]))
    return ways


def least_endings(turns: list[Turn]) -> list[int]:
    """For each turn on, a lower bound of what it costs to deal with it and all later ones.

    It holds whatever role came before: the cheapest end over all of them.
    """
    after = list(ENDING)
    bounds = [min(after)]
    for turn in reversed(turns):
        now = [min(cost + after[then] for _, used, cost, then in edits(turn, last) if used) for last in range(4)]
        for _ in range(2):  # more than two insertions in a row lead back to the same role
            now = [min(now[last], INSERT + now[NEXT[last]]) for last in range(4)]
        after = now
        bounds.append(min(after))
    return bounds[::-1]


def search(turns: list[Turn], bounds: list[int], limit: int) -> tuple[int, str] | None:
    """Cost and audit of the best repair that costs ``limit`` at most."""
    incumbent = None
    least: dict[tuple[int, int], int] = {}  # by place: turns used and last role
    path: list[str] = []
    stack = [(0, START, 0, 0, "")]
    while stack:
        at, last, cost, depth, initial = stack.pop()
        if cost + bounds[at] > limit or least.get((at, last), cost + 1) <= cost:
            continue
        least[at, last] = cost
        path[max(depth - 1, 0):] = [initial]
        if at == len(turns) and last in (START, ASSISTANT):
            incumbent = cost, "".join(path)
            limit = cost - 1  # an equally dear one found later has a greater audit
            continue
        turn = turns[at] if at < len(turns) else None
        stack += [(at + used, then, cost + price, depth + 1, name)
                  for name, used, price, then in reversed(edits(turn, last))]
    return incumbent


def cheapest_repair(turns: list[Turn]) -> tuple[int, str]:
    """Cost and audit of the best repair."""
    bounds = least_endings(turns)
    limit = bounds[0]
    while (found := search(turns, bounds, limit)) is None:
        limit += 1
    return found


def apply_audit(turns: list[Turn], audit: str) -> list[tuple[str, str]]:
    """The repaired turns that an audit stands for."""
    last, at, repaired = START, 0, []
    of_pairs = len(audit.replace("D", "")) % 2 == 0
    for name in audit:
        turn = None if name == "I" else turns[at]
        at += name != "I"
        if name == "D":
            continue
        last = SYSTEM if last == START and not of_pairs else NEXT[last]
        role = turn.role if name == "K" else NAMES[last]
        repaired.append((role, turn.text if turn else ""))
    return repaired


#: What is reported of a conversation beside its repaired turns.
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def report(turns: list[dict] | None) -> dict:
    """Faults and best repair of one conversation's turns."""
    turns = sorted(filter(None, turns or ()), key=lambda t: (
        t["turn"] is not None, t["turn"] or 0, t["role"] or "", t["text"] or ""))
    numbers = {t["turn"] for t in turns if t["turn"] is not None}
    found = with_faults([(t["role"], t["text"]) for t in turns])
    faults = [t.fault for t in found]
    initials = [t.role[:1] for t in found]
    cost, audit = cheapest_repair(found)
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "blank": faults.count("blank"), "duplicate": faults.count("duplicate"), "truncated": faults.count("truncated"),
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost, "audit": audit,
        "repaired": [{"role": role, "text": text} for role, text in apply_audit(found, audit)]}


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation with the faults of its ``turns`` and their cheapest repair.

    ``turns`` is an array of (turn, role, text) in any order; turns without a
    number come first, equal numbers are ordered by role and text.  Added are
    ``gaps`` in the turn numbers, the turns that are ``blank``, a ``duplicate`` of
    an earlier one or ``truncated`` (no end of a sentence), the ``illegal``
    neighbours, the repair's ``cost`` and ``audit``, and the ``repaired`` turns as
    (role, text).  A conversation without turns, or a null array, has no faults
    and no repair.  Other columns are kept, but for those of the added names.

    A conversation is one training example, so it must fit in a row.
    """
    frame, at = by_position(conversations, "turns")
    reports = "struct<{}, audit: string, repaired: array<struct<role: string, text: string>>>".format(
        ", ".join(f"{name}: bigint" for name in COUNTS))

    def of_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        kind = pa.struct([(name, pa.int64()) for name in COUNTS] + [("audit", pa.string()), ("repaired", pa.list_(turn))])
        return [pa.array([report(turns) for turns in batch.column(at["turns"]).to_pylist()], kind)]

    made = add_columns(frame, f"made {reports}", of_batch)
    return with_names(made, conversations.columns, **{
        name: F.col("made")[name] for name in (*COUNTS, "audit", "repaired")})


def gather_turns(rows: DataFrame) -> DataFrame:
    """Rows of (conv_id, turn, role, text) as one row per conversation: ``conv_id, turns``."""
    return rows.groupBy("conv_id").agg(F.collect_list(F.struct("turn", "role", "text")).alias("turns"))
