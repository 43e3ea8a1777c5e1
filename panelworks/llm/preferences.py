"""Preference examples: a shared prompt with a chosen and a rejected completion and their training masks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def _plain(text: Column) -> Column:
    """Text that cannot open or close a turn: ``<|`` becomes ``< |``."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def _segments(turns: Column) -> Column:
    """Two segments per turn: its header, and its text with the end mark. Only an assistant's text is trained on."""
    pairs = F.transform(turns, lambda t: F.array(
        F.struct(F.concat(F.lit(START), _plain(t["role"]), F.lit("\n")).alias("text"), F.lit(False).alias("train")),
        F.struct(F.concat(_plain(t["text"]), F.lit(f"{END}\n")).alias("text"),
                 F.coalesce(t["role"] == "assistant", F.lit(False)).alias("train"))))
    return F.flatten(pairs)


def segments_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def format_preferences(chosen: DataFrame, rejected: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """One row per conversation id: ``conv_id``, ``prompt``, ``shared_turns``, ``chosen`` and ``rejected``.

    Both inputs hold turns with the columns ``conv_id``, ``turn``, ``role`` and ``text``; others are left out.
    The turns that both conversations begin with are rendered once as the prompt. What follows in each is
    a list of segments ``(text, train)``: joined they give the completion, and ``train`` is its mask. Turns are
    ordered by number, a NULL number first, and repeated numbers by role and text. A conversation that only one
    side has, or that is equal on both, gets an empty list where nothing follows. NULL texts are empty.
    """
    def side(turns: DataFrame, is_chosen: bool) -> DataFrame:
        return turns.select(F.col(conv_id).alias("conv_id"), F.lit(is_chosen).alias("good"),
                            F.struct("turn", "role", "text").alias("t"))

    def sorted_turns(good: bool) -> Column:
        return F.sort_array(F.collect_list(F.when(F.col("good") == good, F.col("t"))))

    both = (side(chosen, True).unionByName(side(rejected, False)).groupBy("conv_id")
            .agg(sorted_turns(True).alias("c"), sorted_turns(False).alias("r")))
    differs = ("filter(sequence(0, least(size(c), size(r))), i -> i >= least(size(c), size(r)) "
               "OR NOT (c[i].role <=> r[i].role AND c[i].text <=> r[i].text))[0]")
    rest = lambda turns: F.expr(f"slice({turns}, shared_turns + 1, greatest(size({turns}) - shared_turns, 0))")
    return (both.withColumn("shared_turns", F.expr(differs))
            .select("conv_id", segments_text(_segments(F.expr("slice(c, 1, shared_turns)"))).alias("prompt"),
                    "shared_turns", _segments(rest("c")).alias("chosen"), _segments(rest("r")).alias("rejected")))
