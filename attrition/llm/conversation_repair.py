"""Repairs the turn order of damaged conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant
turn. Turns can be kept, given another role, deleted, or inserted. The cheapest edits are found as a
lightest derivation (Knuth's generalisation of the shortest path):

- An item says that the turns up to some place are repaired and what role came last.
- An edit deduces one item from another. It adds its cost, and its letter to the list of edits made.
- An agenda holds the items deduced so far. The lightest one is final when it is taken, as no deduction
  gives a lighter item than it started from. The search ends with the first whole repair taken.

Items weigh as much as their cost, and of equal costs the list of edits that sorts first is lighter. Two
lists that lead to one item at equal cost never begin with each other, so more edits don't change their order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

# Initials of the roles that may follow the last one; "" stands for the start.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
NEW_ROLES = {"u": "user", "a": "assistant"}

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"

# Turns repaired together, so that lists of edits stay short while they are compared.
BLOCK_TURNS = 256

REPAIR = ("struct<blank: long, duplicate: long, truncated: long, illegal: long, cost: long, audit: string, "
          "repaired: array<struct<role: string, text: string>>>")

Turn = tuple[str, str | None]


def faults(turns: Sequence[tuple[str, str]]) -> list[str | None]:
    """The first fault of each (role, text): blank, duplicate of an earlier turn, truncated, or none."""
    found, seen = [], set()
    for turn in turns:
        text = turn[1].rstrip(WHITE_SPACE)
        found.append("blank" if not text else "duplicate" if turn in seen else "truncated" if text[-1] not in SENTENCE_ENDS else None)
        seen.add(turn)
    return found


def edits_of(turn: Turn, last: str) -> Iterator[tuple[str, int, str]]:
    """The edits of a turn (role initial, fault) after the role `last`: letter, cost, and the role that is then last."""
    initial, fault = turn
    yield DELETE, DELETE_COST, last
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault else 0
        for role in NEXT[last]:
            if role == initial:
                yield KEEP, extra, role
            elif role in NEW_ROLES:
                yield REROLE, REROLE_COST + extra, role


def extend_repairs(turns: Sequence[Turn], repairs: dict[str, tuple[int, str]], at_end: bool) -> dict[str, tuple[int, str]]:
    """The lightest repairs up to the end of a block of turns, from those up to its start, by last role.

    A repair is its cost and its edits. At the conversation's end only the lightest whole one is returned.
    """
    before = sorted((audit, cost, last) for last, (cost, audit) in repairs.items())
    # Cost, turns done, rank of the earlier edits, edits in this block, last role.
    agenda = [(cost, 0, rank, "", last) for rank, (_, cost, last) in enumerate(before)]
    heapify(agenda)
    final, ends = set(), {}
    while agenda:
        cost, done, rank, audit, last = heappop(agenda)
        if (done, last) in final:
            continue
        final.add((done, last))
        if done == len(turns):
            if not at_end:
                ends[last] = cost, before[rank][0] + audit
                continue
            if last in COMPLETE:
                return {last: (cost, before[rank][0] + audit)}
        else:
            for letter, added, role in edits_of(turns[done], last):
                heappush(agenda, (cost + added, done + 1, rank, audit + letter, role))
        for role in NEXT[last]:
            if role in NEW_ROLES:
                heappush(agenda, (cost + INSERT_COST, done, rank, audit + INSERT, role))
    return ends


def lightest_repair(turns: Sequence[Turn], block: int = BLOCK_TURNS) -> tuple[int, str]:
    """Cost and edits of the cheapest repair; of equally cheap ones, the edits that sort first."""
    repairs = {"": (0, "")}
    for start in range(0, max(1, len(turns)), block):
        repairs = extend_repairs(turns[start : start + block], repairs, at_end=start + block >= len(turns))
    return next(iter(repairs.values()))


def apply_edits(turns: Sequence[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """Role and text of the turns after the edits."""
    repaired, last, rest = [], "", iter(turns)
    for letter in audit:
        role, text = ("", "") if letter == INSERT else next(rest)
        if letter == DELETE:
            continue
        if letter != KEEP:
            role = next(NEW_ROLES[r] for r in NEXT[last] if r in NEW_ROLES)
        repaired.append((role, text))
        last = role[:1]
    return repaired


def repair(turns: Sequence[tuple[str, str]], block: int = BLOCK_TURNS) -> dict:
    """Faults of a conversation's (role, text) turns, and its cheapest repair."""
    found = faults(turns)
    initials = [role[:1] for role, _ in turns]
    cost, audit = lightest_repair(list(zip(initials, found, strict=True)), block)
    return {
        **{fault: found.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
        "cost": cost, "audit": audit,
        "repaired": [{"role": role, "text": text} for role, text in apply_edits(turns, audit)]}


def repair_all(conversations: pa.Array) -> pa.Array:
    text = pa.struct([("role", pa.string()), ("text", pa.string())])
    kind = pa.struct([*[(name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "cost")],
                      ("audit", pa.string()), ("repaired", pa.list_(text))])
    return pa.array([repair([(turn["role"].as_py(), turn["text"].as_py()) for turn in turns.values]) for turns in conversations], kind)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, its cheapest repair and the repaired turns.

    `turns` has conv_id, turn, role and text; other columns are ignored. Rows are taken by turn number,
    null first; rows that share a number are ordered by role and text. The result has conv_id and

    - `gaps`: turn numbers missing between the smallest and the largest,
    - `blank`, `duplicate`, `truncated`: turns by their first fault (no text, role and text of an earlier
      turn, no sentence end); repeated rows are duplicates,
    - `illegal`: neighbours whose roles don't follow each other,
    - `cost` and `audit`: the cheapest repair and its edits in order (K keep, R new role, D delete, I insert),
    - `repaired`: array of role and text.

    Blank and duplicate turns are always deleted. A null text is blank. A null role counts as one space, so the
    turn needs another role. A null conv_id is a conversation of its own. A conversation is one row of the
    result, whatever its length.
    """
    ordered = F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long")
    found = turns.groupBy("conv_id").agg(gaps.alias("gaps"), ordered.alias("turns"))
    return found.select("conv_id", "gaps", F.arrow_udf(repair_all, REPAIR)("turns").alias("r")).select("conv_id", "gaps", "r.*")
