"""Cheapest repairs against a search of all edits."""

import random
import re

import pytest

from attrition.llm.conversation_repair import faults, repair, repair_conversations


def all_repairs(turns):
    """Cost and edits of every repair with up to two insertions at a place."""
    found = faults(turns)

    def extend(i, roles, cost, audit):
        for inserted in ("", "u", "a", "ua", "au"):
            now = roles + inserted, cost + 3 * len(inserted), audit + "I" * len(inserted)
            if i == len(turns):
                if re.fullmatch("(s?(ua)+)?", now[0]):
                    yield now[1], now[2]
                continue
            yield from extend(i + 1, now[0], now[1] + 4, now[2] + "D")
            if found[i] in (None, "truncated"):
                extra = 3 if found[i] else 0
                yield from extend(i + 1, now[0] + turns[i][0][:1], now[1] + extra, now[2] + "K")
                for role in "ua":
                    yield from extend(i + 1, now[0] + role, now[1] + 3 + extra, now[2] + "R")

    return extend(0, "", 0, "")


def made_up(draw, size):
    """Made-up turns, damaged on purpose."""
    return [(draw.choice(["user", "assistant", "user", "assistant", "system", "tool"]), draw.choice(["Yes.", "No!", "and so", " \n", "Why? "]))
            for _ in range(size)]


def test_cheapest_of_all_edits():
    draw = random.Random(8)
    for _ in range(50):
        turns = made_up(draw, draw.randint(0, 4))
        found = repair(turns)
        assert (found["cost"], found["audit"]) == min(all_repairs(turns))
        assert re.fullmatch("(s?(ua)+)?", "".join(t["role"][0] for t in found["repaired"]))


@pytest.mark.parametrize("size", [7, 50, 600])
def test_blocks_change_nothing(size):
    draw = random.Random(size)
    turns = [(role, f"{i} {text}") for i, (role, text) in enumerate(made_up(draw, size))]
    whole = repair(turns, block=10**9)
    for block in (1, 3, 64):
        assert repair(turns, block) == whole


def test_table(spark):
    """Made-up turns with ties, repeated rows, nulls, one very long conversation and a column too many."""
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 4, "assistant", "Hello."),
            (2, 5, "user", "One."), (2, 5, "user", "One."), (2, None, "assistant", "Before."),
            (3, None, None, None), (None, 1, "user", "Lost."), (None, 2, "assistant", "Found.")]
    rows += [(4, i, "ua"[i % 2] + "x", f"{i}.") for i in range(6000)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, cost int")
    found = {r.conv_id: r for r in repair_conversations(df.repartition(7)).collect()}
    assert (found[1].gaps, found[1].cost, found[1].audit, found[1].illegal) == (2, 0, "KKK", 0)
    assert (found[2].duplicate, found[2].illegal, found[2].audit) == (1, 1, "IKKDI")
    assert [tuple(t) for t in found[2].repaired] == [("user", ""), ("assistant", "Before."), ("user", "One."), ("assistant", "")]
    assert (found[3].gaps, found[3].blank, found[3].cost, found[3].audit, found[3].repaired) == (0, 1, 4, "D", [])
    assert found[None].audit == "KK"
    assert found[4].audit == "K" * 6000 and len(found[4].repaired) == 6000
    assert repair_conversations(df.limit(0)).count() == 0
