"""Preference pairs for training on chat: one prompt, a chosen and a rejected completion.

The turns that both conversations of a pair begin with are rendered once, as
the prompt.  What follows is rendered for each side, with a mask of the parts
the assistant wrote: only those are to be learnt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|{role}|>\n", "\n<|end|>\n"


def _turns(side: str) -> Column:
    """The turns of one side in order; a repeated row counts once."""
    turn = F.when(F.col("side") == side, F.struct("turn", "role", "text"))
    return F.array_sort(F.collect_set(turn))


def _head(turn: Column) -> Column:
    before, after = TURN_START.split("{role}")
    return F.concat(F.lit(before), turn["role"], F.lit(after))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), t["text"], F.lit(TURN_END))), "")


def _mask(turns: Column, learnt: str) -> Column:
    """``start`` and ``end`` of the characters written by ``learnt`` in the rendered turns, each with its end mark."""
    size = lambda t: F.length(_head(t)) + F.length(t["text"]) + len(TURN_END)
    span = lambda start, end: F.struct(start.alias("start"), end.alias("end"))
    none = F.array().cast("array<struct<start: int, end: int>>")
    walked = F.aggregate(
        turns, F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda s, t: F.struct(
            (s["at"] + size(t)).alias("at"),
            F.when(t["role"] == learnt, F.concat(s["spans"], F.array(span(s["at"] + F.length(_head(t)), s["at"] + size(t)))))
            .otherwise(s["spans"]).alias("spans")))
    return walked["spans"]


def format_preferences(chosen: DataFrame, rejected: DataFrame, learnt: str = "assistant") -> DataFrame:
    """``conv_id, n_shared, prompt, chosen, chosen_mask, rejected, rejected_mask``, a row per pair.

    Both inputs have ``conv_id, turn, role, text``; rows with one ``conv_id``
    form a pair.  ``prompt`` holds the longest run of first turns with equal
    roles and texts, ``n_shared`` their number.  A mask lists the character
    spans, from 0 and without the end, that ``learnt`` wrote in a completion.

    Turns are put in order, repeated rows count once, and a null role or text
    counts as empty.  A pair needs both sides: conversations that only one
    input has, and rows without a ``conv_id``, are left out.  Where one side
    continues the other, the shorter completion is empty.
    """
    sides = [df.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                       F.coalesce("text", F.lit("")).alias("text"), F.lit(name).alias("side"))
             for name, df in (("chosen", chosen), ("rejected", rejected))]
    pairs = (sides[0].unionByName(sides[1]).where("conv_id is not null").groupBy("conv_id")
             .agg(_turns("chosen").alias("c"), _turns("rejected").alias("r"))
             .where((F.size("c") > 0) & (F.size("r") > 0)))
    same = F.zip_with("c", "r", lambda a, b: F.coalesce((a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    split = (pairs.withColumn("first_other", F.array_position(same, False).cast("int"))
             .withColumn("n_shared", F.when(F.col("first_other") == 0, F.size("c")).otherwise(F.col("first_other") - 1)))
    rest = lambda side: F.slice(side, F.col("n_shared") + 1, F.greatest(F.size(side) - F.col("n_shared"), F.lit(0)))
    parts = split.select("conv_id", "n_shared", F.slice("c", F.lit(1), F.col("n_shared")).alias("p"),
                         rest("c").alias("c"), rest("r").alias("r"))
    return parts.select("conv_id", "n_shared", _rendered(F.col("p")).alias("prompt"),
                        _rendered(F.col("c")).alias("chosen"), _mask(F.col("c"), learnt).alias("chosen_mask"),
                        _rendered(F.col("r")).alias("rejected"), _mask(F.col("r"), learnt).alias("rejected_mask"))
