"""Preference examples from pairs of conversations.

The turns that a chosen and a rejected conversation share at their start become
the prompt, rendered once; what follows on each side is its completion.  Only
what the assistant says in a completion is to be learnt, so each comes with
its turns and a mask.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
_MARK = r"<(\\*)\|(im_start|im_end)\|>"


def _as_text(said: Column) -> Column:
    """What was said, with a backslash in each of the markup's marks, so that no text can end its turn.
    A mark that has backslashes gets one more; taking one off gives the text back."""
    return F.regexp_replace(said, _MARK, r"<$1\\|$2|>")


def render_turn(role: Column, text: Column) -> Column:
    """One turn in the chat markup, whose marks are escaped in role and text."""
    return F.concat(F.lit(TURN_START), _as_text(role), F.lit("\n"), _as_text(text), F.lit(TURN_END))


def _turns(side: str) -> Column:
    said = F.struct("turn", "role", "text")
    return F.array_sort(F.collect_set(F.when(F.col("side") == side, said)))


def _rendered(turns: Column) -> Column:
    return F.transform(turns, lambda x: render_turn(x["role"], x["text"]))


def preference_examples(turns: DataFrame) -> DataFrame:
    """One row per pair from ``pair_id``, ``side`` (chosen or rejected), ``turn``, ``role`` and ``text``.

    Returns ``pair_id``, ``n_shared`` (turns in the prompt), ``prompt``, and for
    both sides the rendered turns after it (``chosen``, ``rejected``) and, for
    each of those, whether it is learnt (``chosen_mask``, ``rejected_mask``).

    Turns are the same when role and text are; their numbers only order them.
    A repeated row counts once, a null role is ``unknown``, a null text empty.
    A side without turns has an empty completion, as has one that the other
    continues.  Rows without a pair id make one pair, other columns are ignored.
    """
    said = turns.select(
        "pair_id",
        "side",
        "turn",
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    pairs = said.groupBy("pair_id").agg(_turns("chosen").alias("left"), _turns("rejected").alias("right"))
    same = F.zip_with(
        "left", "right", lambda a, b: F.coalesce((a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False))
    )
    # The first difference ends the prompt; without one, all turns are shared.
    pairs = pairs.withColumn("same", same).withColumn(
        "n_shared",
        F.when(F.array_contains("same", False), F.array_position("same", False) - 1).otherwise(F.size("same")).cast("int"),
    )

    def after(side: str) -> Column:
        return F.slice(F.col(side), F.col("n_shared") + 1, F.greatest(F.size(side) - F.col("n_shared"), F.lit(0)))

    def mask(side: str) -> Column:
        return F.transform(after(side), lambda x: x["role"] == "assistant")

    return pairs.select(
        "pair_id",
        "n_shared",
        F.array_join(_rendered(F.slice("left", F.lit(1), F.col("n_shared"))), "").alias("prompt"),
        _rendered(after("left")).alias("chosen"),
        mask("left").alias("chosen_mask"),
        _rendered(after("right")).alias("rejected"),
        mask("right").alias("rejected_mask"),
    )
