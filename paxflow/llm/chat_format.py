"""Rebuild conversations from their event logs and render them as training texts.

A chat service logs what happened, not what was finally said: streamed pieces of
an answer, edits of a message, answers thrown away and generated again.  The log
is dealt out by message, so that a very long conversation spreads over many
tasks, each message's events are folded in sequence, and the final messages are
put together by conversation and rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# What common chat templates treat as control strings, each after its first character.
CONTROL = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Breaks up control strings by a backslash after their first character."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Takes back :func:`escape`."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def final_messages(events: DataFrame) -> DataFrame:
    """``conv_id, message, role, text`` from events ``conv_id, message, role, seq, kind, text``.

    In order of ``seq``, a ``delta`` appends its text to the message, an ``edit``
    replaces all of it, and a ``regenerate`` discards it.  ``message`` orders the
    messages of a conversation.  A NULL text counts as empty, and an event logged
    several times in full counts once.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))
    by_message = events.groupBy("conv_id", "message", "role").agg(F.sort_array(F.collect_list(event)).alias("events"))
    once = F.filter("events", lambda e, i: (i == 0) | ~e.eqNullSafe(F.get("events", i - 1)))
    # Everything before the last edit or regeneration is void.
    resets = F.transform("events", lambda e, i: F.when(e["kind"] != "delta", i).otherwise(F.lit(0)))
    said = F.transform(
        F.slice("events", F.col("reset") + 1, F.size("events")),
        lambda e: F.when(e["kind"] == "regenerate", F.lit("")).otherwise(e["text"]),
    )
    return (
        by_message.withColumn("events", once)
        .withColumn("reset", F.array_max(resets))
        .select("conv_id", "message", "role", F.array_join(said, "").alias("text"))
    )


def rendered(messages: DataFrame) -> DataFrame:
    """``conv_id, n_turns, formatted, loss_mask``: one training text per conversation.

    Each message becomes ``<|im_start|>role<|im_sep|>text<|im_end|>`` with control
    strings inside role and text escaped.  ``loss_mask`` has an entry per message:
    its length, and where in it the text to learn from starts and how long that
    is, in characters.  Only text of the assistant is learnt from.
    """
    turn = F.struct(
        "message",
        F.coalesce("role", F.lit("")).alias("role"),
        escape(F.coalesce("role", F.lit(""))).alias("head"),
        escape(F.coalesce("text", F.lit(""))).alias("body"),
    )
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    text = lambda t: F.concat(F.lit(START), t["head"], F.lit(SEP), t["body"], F.lit(END))
    learnt = lambda t: F.when(t["role"] == "assistant", F.length(t["body"])).otherwise(F.lit(0))
    return turns.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.array_join(F.transform("turns", text), "").alias("formatted"),
        F.transform(
            "turns",
            lambda t: F.struct(
                F.length(text(t)).alias("chars"),
                (F.length(t["head"]) + len(START) + len(SEP)).alias("start"),
                learnt(t).alias("learnt"),
            ),
        ).alias("loss_mask"),
    )


def formatted_conversations(events: DataFrame) -> DataFrame:
    """Every conversation of an event log as one training text; see :func:`rendered`."""
    return rendered(final_messages(events))


def read_back(formatted: DataFrame) -> DataFrame:
    """Reads the turns and the learnt text back out of rendered conversations.

    ``turns`` has role and text of each turn; ``learnt`` is all text under the
    loss mask, put together without anything between.
    """
    pieces = F.split("formatted", r"<\|im_end\|>")
    spoken = F.slice("pieces", F.lit(1), F.size("pieces") - 1)
    head = lambda p: F.substring_index(p, SEP, 1)
    turn = lambda p: F.struct(
        unescape(F.substr(head(p), F.lit(len(START) + 1))).alias("role"),
        unescape(F.substr(p, F.length(head(p)) + len(SEP) + 1)).alias("text"),
    )
    learnt = lambda p, m: unescape(F.substr(p, m["start"] + 1, m["learnt"]))
    return (
        formatted.withColumn("pieces", pieces)
        .withColumn("pieces", spoken)
        .withColumn("turns", F.transform("pieces", turn))
        .withColumn("learnt", F.array_join(F.zip_with("pieces", "loss_mask", learnt), ""))
        .drop("pieces")
    )


def conversation_digests(events: DataFrame) -> DataFrame:
    """Per conversation: number and digest of its turns, and size and digest of what is learnt from it.

    All of it is read back from the rendered texts, so a digest that equals that
    of the log's final messages proves the template lost nothing.
    """
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    return read_back(formatted_conversations(events)).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        digest(F.array_join(F.transform("turns", line), "")).alias("turns_sha256"),
        F.length("learnt").cast("bigint").alias("loss_chars"),
        digest(F.col("learnt")).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
