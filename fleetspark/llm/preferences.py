"""Format pairs of conversations, one chosen and one rejected, for preference training.

Both sides usually share their first turns. The longest common prefix of
turns is rendered once as the prompt. What follows on each side is its
completion, in segments that say which text is to be learned: the
assistant's, and not that of other roles.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def rendered(turn: Column) -> Column:
    """A turn as text: its role on a line of its own, then what was said, then an end mark."""
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("unknown")), F.lit("|>\n"),
                    F.coalesce(turn["text"], F.lit("")), F.lit("<|end|>\n"))


def preference_pairs(chosen: DataFrame, rejected: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row for each conv_id that occurs on either side.

    Both tables have conv_id, turn, role and text, one row per turn. Turns
    are ordered by turn, then role, then text, with nulls first; rows that
    repeat a turn count once. Returns conv_id, n_prompt_turns, prompt, and
    for each side its completion as text and as segments of (text, learned).
    A conversation that is missing on one side has an empty completion
    there; if both sides are the same, both completions are empty. Rows
    whose conv_id is null belong to no conversation and are left out.
    """
    def side(turns: DataFrame, is_chosen: bool) -> DataFrame:
        return turns.where(F.col("conv_id").isNotNull()).select(
            "conv_id", F.struct("turn", "role", "text").alias("said"), F.lit(is_chosen).alias("is_chosen"))

    def turns_where(condition: Column) -> Column:
        return F.array_sort(F.collect_set(F.when(condition, F.col("said"))))

    both = (side(chosen, True).unionByName(side(rejected, False)).groupBy("conv_id")
            .agg(turns_where(F.col("is_chosen")).alias("chosen"), turns_where(~F.col("is_chosen")).alias("rejected")))
    shared = F.expr("""
        coalesce(
          array_min(filter(sequence(0, greatest(size(chosen), size(rejected))),
                           k -> NOT (get(chosen, k) <=> get(rejected, k)))),
          size(chosen))""")
    both = both.withColumn("n_prompt_turns", shared)

    def completion(name: str) -> Column:
        rest = F.slice(name, F.col("n_prompt_turns") + 1, F.size(name))
        return F.transform(rest, lambda turn: F.struct(
            rendered(turn).alias("text"), F.coalesce(turn["role"] == learned_role, F.lit(False)).alias("learned")))

    both = both.select(
        "conv_id", "n_prompt_turns",
        F.array_join(F.transform(F.slice("chosen", 1, F.col("n_prompt_turns")), rendered), "").alias("prompt"),
        completion("chosen").alias("chosen_segments"), completion("rejected").alias("rejected_segments"))
    return both.select(
        "conv_id", "n_prompt_turns", "prompt",
        F.array_join("chosen_segments.text", "").alias("chosen"), "chosen_segments",
        F.array_join("rejected_segments.text", "").alias("rejected"), "rejected_segments")
