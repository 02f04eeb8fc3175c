"""Training records from preferred and rejected conversations.

The longest common run of turns at the start of both conversations becomes the
prompt, rendered once. What follows is rendered as two completions, cut into
segments that say whether a model learns from them: only assistant turns do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def collect_turns(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: (id, turns), an array of (role, text) in turn order.

    Exact copies of a turn count once; different texts under one turn number
    follow each other by role and text. Turns of no conversation (null id) are
    left out.
    """
    rows = turns.where(F.col(id_col).isNotNull()).select(id_col, "turn", "role", "text").distinct()
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    return rows.groupBy(id_col).agg(F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _plain(text: Column) -> Column:
    """Text that cannot be taken for a turn marker."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def _opening(turn: Column) -> Column:
    return F.concat(F.lit(START), _plain(F.coalesce(turn["role"], F.lit("unknown"))), F.lit("\n"))


def _body(turn: Column) -> Column:
    return F.concat(_plain(turn["text"]), F.lit(END + "\n"))


def _segments(turns: Column) -> Column:
    """Two segments for each turn: its opening, never trained on, and its text."""
    return F.flatten(
        F.transform(
            turns,
            lambda t: F.array(
                F.struct(_opening(t).alias("text"), F.lit(False).alias("train")),
                F.struct(_body(t).alias("text"), F.coalesce(t["role"] == TRAINED_ROLE, F.lit(False)).alias("train")),
            ),
        )
    )


def format_preferences(pairs: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Records of ``pairs(id, chosen, rejected)``: (id, n_prompt_turns, prompt, chosen, rejected).

    ``chosen`` and ``rejected`` come as arrays of (role, text) and leave as
    arrays of (text, train); their texts joined are what follows the prompt. A
    null conversation counts as empty, a null role as ``unknown``. Turn markers
    inside a text are broken up. If both conversations are equal, all turns are
    prompt and both completions are empty.
    """
    empty = F.array().cast("array<struct<role:string,text:string>>")
    rows = pairs.select(
        id_col,
        F.coalesce(F.col("chosen").cast("array<struct<role:string,text:string>>"), empty).alias("chosen"),
        F.coalesce(F.col("rejected").cast("array<struct<role:string,text:string>>"), empty).alias("rejected"),
    )
    # The shorter side is filled with nulls, which equal no turn.
    same = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    first_other = F.array_position(same, F.lit(False))
    common = F.when(first_other > 0, first_other - 1).otherwise(F.size("chosen")).cast("int")
    rest = lambda name: F.slice(F.col(name), F.col("n_prompt_turns") + 1, F.size(name) + 1)
    return rows.withColumn("n_prompt_turns", common).select(
        id_col,
        "n_prompt_turns",
        F.array_join(
            F.transform(F.slice("chosen", F.lit(1), F.col("n_prompt_turns")), lambda t: F.concat(_opening(t), _body(t))), ""
        ).alias("prompt"),
        _segments(rest("chosen")).alias("chosen"),
        _segments(rest("rejected")).alias("rejected"),
    )
