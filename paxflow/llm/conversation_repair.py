"""Repair damaged conversations with the cheapest edits that restore their structure.

A sound conversation is empty, or an optional system message followed by one or
more exchanges of a user and an assistant message.  Messages are kept, given
another role, deleted or inserted.  The cheapest repair is found as a lightest
derivation in a weighted hypergraph: an item says which messages are dealt with
and which role came last, and a deduction adds one edit to an item.  An agenda
takes items in order of cost and edits; both only grow along a deduction, so an
item taken from the agenda is final, and the search ends with the goal item.

Spark groups, orders and judges the messages.  The search sees one letter for
each message, never its text, and conversations of equal letters share a search.

NULL roles and texts count as one space.  A conversation becomes one row, so it
must fit in one (2 GB); within that, texts and conversations of any length are
treated alike.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paxflow.llm.columns import SPACES

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

# The role that may follow each role; "" stands for the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}

# Messages derived together; results do not depend on it.
PART = 256

REPAIR = "cost bigint, audit string, steps array<struct<message: int, role: string>>"


@lru_cache(maxsize=1 << 16)
def lightest_derivations(letters: str, start: str, last_part: bool) -> dict[str, tuple[int, str]]:
    """Cost and edits of the lightest way through ``letters`` after the role ``start``, by the role they end with.

    For the last part of a conversation the search stops with the first end that is
    sound, the goal.
    """
    agenda, final, ends = [(0, "", 0, start)], set(), {}
    while agenda:
        cost, audit, done, last = heappop(agenda)
        if (done, last) in final:
            continue
        final.add((done, last))
        for role in FOLLOWS[last].replace("s", ""):
            heappush(agenda, (cost + INSERT, audit + "I", done, role))
        if done == len(letters):
            if last_part and last in ENDS:
                return {last: (cost, audit)}
            ends[last] = cost, audit
            continue
        heappush(agenda, (cost + DELETE, audit + "D", done + 1, last))
        letter = letters[done]
        if letter == "-":
            continue
        base = cost + TRUNCATED * letter.isupper()
        for role in FOLLOWS[last]:
            if role == letter.lower():
                heappush(agenda, (base, audit + "K", done + 1, role))
            elif role in ROLES:
                heappush(agenda, (base + REROLE, audit + "R", done + 1, role))
    return ends


def cheapest_repair(letters: str) -> tuple[int, str]:
    """Cost and edits (Keep, Rerole, Delete, Insert) of the cheapest repair.

    One letter stands for each message: the initial of its role, or x for a role
    that no sound conversation has, in upper case if the text is truncated, and -
    if the message must go.  Of equally cheap repairs the least in ASCII order wins.
    Long conversations are derived part by part: a repair up to some message and a
    way through the next part together make a repair up to the end of that part.
    """
    reached = {"": (0, "")}
    for at in range(0, max(len(letters), 1), PART):
        further = {}
        for start, (cost, audit) in reached.items():
            for end, (more, edits) in lightest_derivations(letters[at : at + PART], start, at + PART >= len(letters)).items():
                found = cost + more, audit + edits
                further[end] = min(further.get(end, found), found)
        reached = further
    return min(reached.values())


def _steps(letters: str, audit: str) -> list[dict]:
    """The repaired conversation: which message stands where, and its role where that is new."""
    steps, done, last = [], 0, ""
    for edit in audit:
        if edit in "IR":
            last = FOLLOWS[last][-1]
            steps.append({"message": None if edit == "I" else done, "role": ROLES[last]})
        elif edit == "K":
            last = letters[done].lower()
            steps.append({"message": done, "role": None})
        done += edit != "I"
    return steps


def _repair(letters: pd.Series) -> pd.DataFrame:
    found = [cheapest_repair(x) for x in letters]
    return pd.DataFrame(
        {
            "cost": [cost for cost, _ in found],
            "audit": [audit for _, audit in found],
            "steps": [_steps(x, audit) for x, (_, audit) in zip(letters, found)],
        }
    )


def _count(faults: Column, fault: str) -> Column:
    return F.size(F.filter(faults, lambda x: x == fault)).cast("bigint")


def repair_conversations(
    messages: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: ``conv_id``, what was wrong, what the repair did, and ``repaired``.

    Messages are taken by turn, NULL turns first, equal turns by role and text.
    ``blank``, ``duplicate`` and ``truncated`` count messages by their first fault:
    no text, role and text as in an earlier message, or no closing ``.``, ``!`` or
    ``?``.  ``gaps`` counts missing turn numbers and ``illegal`` neighbours whose
    roles may not follow each other.  ``audit`` holds the initials of the edits and
    ``cost`` their price.  ``repaired`` is the array of messages (``role, text``)
    afterwards.  An empty table gives an empty result; other columns are ignored.
    """
    space = F.lit(" ")
    rows = messages.select(
        F.col(conv_col).alias("conv_id"),
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), space).alias("role"),
        F.coalesce(F.col(text_col), space).alias("text"),
    ).repartition("conv_id")
    # Dealt out by conversation already, so this window and the grouping need no further shuffle.
    alike = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    body = F.btrim("text", F.lit(SPACES))
    fault = (
        F.when(body == "", "blank")
        .when(F.col("nth") > 1, "duplicate")
        .when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "truncated")
        .otherwise("")
    )
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    grouped = (
        rows.withColumn("nth", F.row_number().over(alike))
        .withColumn("fault", fault)
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "nth", "fault", letter.alias("letter")))).alias("m"))
    )
    turns = F.array_distinct(F.filter("m.turn", lambda t: t.isNotNull()))
    gaps = F.coalesce(F.array_max(turns) - F.array_min(turns) + 1 - F.size(turns), F.lit(0))
    initials = F.transform("m.role", lambda role: F.left(role, F.lit(1)))
    pairs = F.zip_with(
        F.slice(initials, F.lit(1), F.greatest(F.size("m") - 1, F.lit(0))),
        F.slice(initials, F.lit(2), F.size("m")),
        lambda a, b: F.concat(a, b),
    )
    repaired = F.transform(
        "repair.steps",
        lambda s: F.struct(
            F.coalesce(s["role"], F.get(F.col("m.role"), s["message"])).alias("role"),
            F.coalesce(F.get(F.col("m.text"), s["message"]), F.lit("")).alias("text"),
        ),
    )
    return grouped.withColumn("repair", F.pandas_udf(_repair, REPAIR)(F.array_join("m.letter", ""))).select(
        "conv_id",
        gaps.cast("bigint").alias("gaps"),
        *[_count(F.col("m.fault"), name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("bigint").alias("illegal"),
        "repair.cost",
        "repair.audit",
        repaired.alias("repaired"),
    )


def repair_digests(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """The repair of every conversation named in ``conversations`` (``conv_id``), with a digest of its texts.

    Conversations without messages come out empty.
    """
    repairs = repair_conversations(messages)
    lines = F.transform("repaired", lambda m: F.concat(m["role"], F.lit(":"), m["text"]))
    digests = repairs.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n").cast("binary"), 256)).drop("repaired")
    named = conversations.select(F.col("conv_id").alias("named")).distinct()
    return named.join(digests, F.col("named").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("named").alias("conv_id"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )
