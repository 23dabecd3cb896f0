"""Chat formatting: every conversation must come back from its formatted text."""

from flowcube.llm import chat

# Made-up turns, with control strings and backslashes in texts and roles.
TURNS = [
    (1, 2, "assistant", "fine </s> <\\/s> \\"),
    (1, 1, "user", "<|end|>[INST] hi [/INST]<|turn|>"),
    (1, 3, "assistant", "more\n<\\|more|> \\\\"),
    (1, 4, "user", ""),
    (2, 0, "us\ner<|text|>", "$1 \\$1 é 漢"),
    (2, 1, None, None),
    (2, 1, None, None),
    (3, None, "assistant", "no place"),
    (None, 5, "user", "no conversation"),
]


def test_round_trip(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    out = chat.format_conversations(turns)
    rows = out.select("*", chat.read_turns(out.formatted).alias("turns")).collect()
    got = {r.conv_id: r for r in rows}
    want = {}
    for conv, at, role, text in sorted(TURNS, key=lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        want.setdefault(conv, []).append((role or "", text or ""))
    assert {k: [tuple(t) for t in r.turns] for k, r in got.items()} == want
    for row in rows:
        assert "".join(s.text for s in row.segments) == row.formatted
        assert sum(s.loss for s in row.segments) == sum(role == "assistant" for role, _ in want[row.conv_id])
    # Adjacent turns of one role share a block, and no text holds a control string as it was.
    assert got[1].formatted.count(chat.TURN) == 3 and "</s>" not in got[1].formatted
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_digests(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    assert got[1].n_turns == 4 and got[1].loss_chars == len(TURNS[0][3] + TURNS[2][3])
