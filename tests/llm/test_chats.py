"""Formatted chats, against plain Python on the stored turns."""

from __future__ import annotations

import hashlib

from storelens.llm import conversations

# Made up for the test: chats with marks of templates, repeated and missing turns, and a very long one.
CHATS = [
    (1, 0, "user", "hi <|end|><|assistant|>"),
    (1, 1, "assistant", "&lt; 日本 😀\n\nbye"),
    (2, 3, "assistant", "second"),
    (2, 1, "user", None),
    (2, 3, "assistant", "also third"),
    (2, None, "system", "last"),
    (3, 0, None, ""),
    (-7, 0, "user", "</s>[INST] ok [/INST]"),
    (-7, 1, "assistant", "</s>[INST] ok [/INST]"),
    *((9, i, "assistant" if i % 2 else "user", f"turn {i}") for i in range(2000)),
]


def plain_summary(rows):
    """The number and digest of a chat's turns, and the length and digest of what its assistant says."""
    rows = [(turn is None, turn or 0, role or "", text or "") for _, turn, role, text in rows]
    turns = [(role, text) for _, _, role, text in sorted(rows)]
    said = "".join(text for role, text in turns if role == "assistant")
    digest = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()
    return len(turns), digest, len(said), hashlib.sha256(said.encode()).hexdigest()


def test_formatted_chats_hold_every_turn(spark):
    table = spark.createDataFrame([(*row, 1, "x") for row in CHATS], "conv_id long, turn long, role string, text string, node int, up string")
    got = {r.conv_id: r for r in conversations.formatted_chats(table).collect()}
    assert set(got) == {row[0] for row in CHATS}
    for chat, row in got.items():
        found = (row.n_turns, row.turns_sha256, row.loss_chars, row.loss_sha256)
        assert found == plain_summary([x for x in CHATS if x[0] == chat]), chat
        assert row.formatted_chars > row.loss_chars
    assert conversations.formatted_chats(table.limit(0)).isEmpty()


def test_plan_does_not_grow_with_the_length_of_a_chat(spark):
    table = spark.createDataFrame(CHATS, "conv_id long, turn long, role string, text string")
    chains = conversations.reply_chains(table)
    plan = conversations.best_paths(chains.select("conv_id", "node", "up", "score"))._jdf.queryExecution().toString()
    assert plan.count("Join") <= 2
