"""Chat texts against a direct comparison of all turn lists."""

import random

from attrition.llm import conversations
from attrition.llm.conversations import render_conversations


def test_equals_direct_comparison(spark, monkeypatch):
    """Made-up chats: snapshots after each turn, copies, forks, repeated rows and null columns."""
    monkeypatch.setattr(conversations, "PART_TURNS", 3)
    draw = random.Random(4)
    chats = [[(draw.choice(["user", "assistant"]), draw.choice("abc")) for _ in range(draw.randint(1, 9))] for _ in range(40)]
    chats += [chat[:n] for chat in chats[:15] for n in range(1, len(chat) + 1)]
    rows = [(c, t, role, text, "x") for c, chat in enumerate(chats) for t, (role, text) in enumerate(chat)]
    rows += [*rows[:9], (None, 0, "user", "lost", "x"), (900, 0, None, None, "x"), (901, None, None, "", None)]
    chats_by_id = dict(enumerate(chats)) | {900: [("unknown", "")], 901: [("unknown", "")]}
    expected = {}
    for c, chat in chats_by_id.items():
        others = [o for i, o in chats_by_id.items() if len(o) > len(chat) or i < c and len(o) == len(chat)]
        if not any(o[: len(chat)] == chat for o in others):
            expected[c] = "".join(f"<|{role}|>\n{text}<|end|>\n" for role, text in chat)
    df = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, part string")
    found = render_conversations(df).collect()
    assert len(found) == len(expected) and {r.conv_id: r.text for r in found} == expected
    assert render_conversations(df.limit(0)).count() == 0


def test_long_conversation_is_one_text(spark):
    df = spark.range(1500).selectExpr("1 AS conv_id", "id AS turn", "'user' AS role", "string(id) AS text")
    rows = render_conversations(df).collect()
    assert [(r.conv_id, r.n_turns) for r in rows] == [(1, 1500)]
    assert rows[0].text == "".join(f"<|user|>\n{i}<|end|>\n" for i in range(1500))
