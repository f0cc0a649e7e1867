"""Chat formatting that survives a round trip.

A turn is rendered as ``<|im_start|>role``, a line break, its text and
``<|im_end|>`` with a line break.  Every rendered turn is parsed again; where
the parser does not give back the same role and text, the turn's content is
escaped.  Escaping puts a backslash between ``<`` and ``|`` (one more where
there are some already) and the parser takes one away, so ordinary text stays
as it is and text that imitates control strings cannot be taken for one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
_START_PATTERN = r"<\|im_start\|>"


def escape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """Roles stand on one line: backslash, bar and line break become \\s, \\p and \\n."""
    return F.replace(F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")), F.lit("|"), F.lit("\\p")), F.lit("\n"), F.lit("\\n"))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("\\n"), F.lit("\n")), F.lit("\\p"), F.lit("|")), F.lit("\\s"), F.lit("\\"))


def parse(formatted: Column) -> Column:
    """Turns of a formatted conversation, each up to its first end mark: array of (role, text)."""
    parts = F.filter(F.split(formatted, _START_PATTERN), lambda p: p != "")

    def turn(part: Column) -> Column:
        own = F.substring_index(part, END, 1)
        head = F.substring_index(own, "\n", 1)
        body = F.substring(own, F.length(head) + 2, F.length(own))
        return F.struct(unescape_role(head).alias("role"), unescape_text(body).alias("text"))

    return F.transform(parts, turn)


def format_turns(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: (conversation, segments).

    The texts of ``segments``, joined, are the formatted conversation;
    ``trained`` marks those under the loss mask, the assistant's texts without
    their marks.  Turns are in order of ``turn``, nulls first, ties by role and
    text; repeated rows stay.  Null roles and texts become empty; rows with a
    null conversation form one.
    """
    said, who = F.coalesce(F.col(text), F.lit("")), F.coalesce(F.col(role), F.lit(""))
    rows = turns.select(F.col(conversation).alias("id"), F.col(turn).alias("turn"), who.alias("role"), said.alias("text"))
    plain = F.concat(F.lit(START), "role", F.lit("\n"), "text", F.lit(END + "\n"))
    same = parse(plain) == F.array(F.struct("role", "text"))
    rows = rows.withColumn("same", same).select(
        "id", "turn", "role", "text",
        F.when(F.col("same"), F.col("role")).otherwise(escape_role(F.col("role"))).alias("shown_role"),
        F.when(F.col("same"), F.col("text")).otherwise(escape_text(F.col("text"))).alias("shown"),
    )
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text", "shown_role", "shown")))
    return rows.groupBy("id").agg(ordered.alias("turns")).select(
        F.col("id").alias(conversation),
        F.flatten(
            F.transform(
                "turns",
                lambda t: F.array(
                    F.struct(F.concat(F.lit(START), t.shown_role, F.lit("\n")).alias("text"), F.lit(False).alias("trained")),
                    F.struct(t.shown.alias("text"), (t.role == TRAINED_ROLE).alias("trained")),
                    F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("trained")),
                ),
            )
        ).alias("segments"),
    )


def read_back(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Digests of what a reader recovers from formatted conversations.

    ``turns_sha256`` covers role, line break, text and line break of each turn;
    ``loss_sha256`` the unescaped text under the loss mask, nothing between.
    """
    whole = formatted.select(
        conversation,
        F.array_join(F.transform("segments", lambda s: s.text), "").alias("formatted"),
        F.array_join(
            F.transform(F.filter("segments", lambda s: s.trained), lambda s: unescape_text(s.text)), ""
        ).alias("loss"),
    ).withColumn("turns", parse(F.col("formatted")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return whole.select(
        conversation,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
