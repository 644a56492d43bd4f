"""Format preference pairs of conversations for training: one prompt, two completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, END = "<|", "|>", "<|end|>"


def _turns(side: str) -> Column:
    """The distinct turns of one side in order."""
    turn = F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    return F.array_sort(F.collect_set(F.when(F.col("side") == side, turn)))


def _rendered(turn: Column) -> Column:
    """One turn in the chat template; markers inside a text or role are broken up."""
    def plain(value: Column) -> Column:
        return F.replace(value, F.lit(OPEN), F.lit("< |"))

    return F.concat(F.lit(OPEN), plain(turn["role"]), F.lit(CLOSE + "\n"), plain(turn["text"]),
                    F.lit(END + "\n"))


def _joined(turns: Column) -> Column:
    return F.array_join(F.transform(turns, _rendered), "")


def _trained_spans(turns: Column) -> Column:
    """Code-point spans of a completion that count in the loss: the assistant's text and its end
    marker, not the role header and not other roles' turns."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>")
                     .alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        text = _rendered(turn)
        head = F.length(turn["role"]) + len(OPEN) + len(CLOSE) + 1
        end = state["at"] + F.length(text)
        span = F.array(F.struct((state["at"] + head).alias("start"), (end - 1).alias("end")))
        return F.struct(end.alias("at"), F.when(
            turn["role"] == "assistant", F.concat(state["spans"], span))
            .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, start, add)["spans"]


def format_preferences(turns: DataFrame) -> DataFrame:
    """Render chosen and rejected conversations as a shared prompt and two masked completions.

    ``turns`` has one row per turn: pair_id, side (``chosen`` or ``rejected``), turn, role and
    text. The prompt is the longest common beginning of the two conversations in whole turns,
    rendered once; each completion is the rest of its side, with the code-point spans on which a
    model trains. Repeated rows count once; turns with equal numbers are ordered by role and
    text, those without a number come first; a null role is ``unknown``, a null text empty.
    ``usable`` is false where a side has nothing left to train on. One row per pair: pair_id,
    prompt_turns, prompt, chosen, chosen_spans, rejected, rejected_spans, usable.
    """
    sides = turns.groupBy("pair_id").agg(_turns("chosen").alias("a"),
                                         _turns("rejected").alias("b"))
    same = F.transform(F.arrays_zip("a", "b"), lambda x: x["a"].eqNullSafe(x["b"]))
    first_change = F.array_position(same, False)
    common = F.when(first_change > 0, first_change - 1).otherwise(F.size("a")).cast("int")
    split = sides.withColumn("prompt_turns", common)

    def rest(side: str) -> Column:
        return F.slice(side, F.col("prompt_turns") + 1, F.greatest(F.size(side), F.lit(1)))

    out = split.select(
        "pair_id", "prompt_turns",
        _joined(F.slice("a", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
        _joined(rest("a")).alias("chosen"), _trained_spans(rest("a")).alias("chosen_spans"),
        _joined(rest("b")).alias("rejected"), _trained_spans(rest("b")).alias("rejected_spans"))
    return out.withColumn("usable", (F.size("chosen_spans") > 0) & (F.size("rejected_spans") > 0))
