"""Conversations as training text, checked by reading them back.

Each turn is ``<|im_start|>role\\ntext<|im_end|>\\n``. What was rendered is parsed
again; a turn that does not come back as it was has its conflicting text
escaped with backslashes, which the parser takes off.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: What could be taken for a control string, with the backslashes that escape it.
CONTROL = re.compile(r"<(\\*)\|")
ESCAPED = re.compile(r"<\\(\\*)\|")
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n((?:[^<]++|<(?!\|))*+)<\|im_end\|>\n")
LOSS_ROLE = "assistant"
Turn = tuple[str, str]


def escape(text: str) -> str:
    return CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


def parse(rendered: str) -> list[Turn] | None:
    """The turns of a rendered text; None if it is not made of turns only."""
    turns, at = [], 0
    while at < len(rendered):
        match = TURN.match(rendered, at)
        if not match:
            return None
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(match[1]))
        turns.append((role, unescape(match[2])))
        at = match.end()
    return turns


def render_turn(role: str, text: str) -> str:
    """One turn as text that parses back to just this turn."""
    name = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
    plain = f"{START}{name}\n{text}{END}\n"
    return plain if parse(plain) == [(role, text)] else f"{START}{name}\n{escape(text)}{END}\n"


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, formatted)`` from rows (conv_id, turn, role, text).

    Turns are rendered row by row, then put together by turn number; equal
    numbers are ordered by role and text, null numbers come first, and repeated
    rows stay repeated. A null role or text is empty. Rows without conv_id form
    one conversation; an empty table gives none; other columns are ignored.
    """
    @F.pandas_udf("string")
    def render(roles: pd.Series, texts: pd.Series) -> pd.Series:
        return pd.Series([render_turn(r, t) for r, t in zip(roles, texts)], dtype=object)

    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    lines = rows.select("conv_id", F.struct("turn", "role", render("role", "text").alias("line")).alias("t"))
    return lines.groupBy("conv_id").agg(F.array_join(F.transform(F.sort_array(F.collect_list("t")), lambda t: t["line"]), "").alias("formatted"))


def read_back(conversations: DataFrame) -> DataFrame:
    """Add ``turns``: role, text and whether the loss covers the text, parsed from ``formatted``."""
    @F.pandas_udf("array<struct<role:string,text:string,loss:boolean>>")
    def turns(texts: pd.Series) -> pd.Series:
        return pd.Series([[(r, t, r == LOSS_ROLE) for r, t in parse(x)] for x in texts], dtype=object)

    return conversations.withColumn("turns", turns("formatted"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation: turns and loss text as read back from the formatted text."""
    read = read_back(format_conversations(turns))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("turns", lambda t: t["loss"]), lambda t: t["text"]), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
