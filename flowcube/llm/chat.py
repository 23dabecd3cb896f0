"""Chat formatting: conversations, stored as one row per turn, become marked training text.

A conversation is written as blocks::

    <|turn|>user<|text|>first text<|more|>second text<|end|>

Adjacent turns of one role share a block.  Strings in a role or text that a
tokenizer could take for a control string get a backslash after their first
character, and backslashes are doubled, so the original comes back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, MORE, END = "<|turn|>", "<|text|>", "<|more|>", "<|end|>"
# What follows the first character of a control string: ours, and those of other common templates.
_CONTROL_REST = r"(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Break every control string inside a text, reversibly."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, r"([<\[])" + _CONTROL_REST, r"$1\\")


def unescape(text: Column) -> Column:
    """The text that `escape` was given."""
    whole = F.regexp_replace(text, r"([<\[])\\" + _CONTROL_REST, "$1")
    return F.replace(whole, F.lit("\\\\"), F.lit("\\"))


def format_conversations(
    turns: DataFrame,
    id_column: str = "conv_id",
    order_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    trained_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: the id, `formatted`, and `segments` with the loss mask.

    `segments` lists (text, loss): its texts, joined, are `formatted`, and loss
    is true for just the texts of `trained_role`.  Turns come in order of
    `order_column`, null first; equal ones by role, then text.  Repeated rows
    are turns of their own.  Null role and null text are empty.  Rows without
    an id are one conversation.  Other columns aren't read, and an empty table
    gives an empty result.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_column, text_column))
    turn = F.struct(F.col(order_column).alias("at"), role.alias("role"), text.alias("text"))
    ordered = turns.groupBy(id_column).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(turn: Column, i: Column) -> Column:
        before = F.get(F.col("turns"), i - 1)["role"]
        opening = F.concat(F.lit(TURN), escape(turn["role"]), F.lit(TEXT))
        mark = (
            F.when(i == 0, opening)
            .when(before == turn["role"], F.lit(MORE))
            .otherwise(F.concat(F.lit(END), opening))
        )
        return F.array(
            F.struct(mark.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(turn["text"]).alias("text"), (turn["role"] == trained_role).alias("loss")),
        )

    last = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    whole = F.concat(F.flatten(F.transform("turns", segments)), last)
    return ordered.select(id_column, whole.alias("segments")).select(
        id_column, F.array_join("segments.text", "").alias("formatted"), "segments"
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds."""

    def block_turns(block: Column) -> Column:
        role = unescape(F.substring_index(block, TEXT, 1))
        texts = F.split(F.regexp_replace(block, r"(?s)^.*?<\|text\|>", ""), r"<\|more\|>", -1)
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    closed = F.replace(formatted, F.lit(END), F.lit(""))
    blocks = F.split(closed, r"<\|turn\|>", -1)
    return F.flatten(F.transform(F.slice(blocks, F.lit(2), F.size(blocks)), block_turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and read back from the output what it says and what is trained on."""
    said = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return (
        format_conversations(turns)
        .select("conv_id", "formatted", said.alias("said"), F.array_join(trained, "").alias("trained"))
        .select(
            "conv_id",
            F.size("said").cast("long").alias("n_turns"),
            F.sha2(F.array_join("said", "").cast("binary"), 256).alias("turns_sha256"),
            F.length("trained").cast("long").alias("loss_chars"),
            F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
