"""Format pairs of a chosen and a rejected conversation for preference training.

The longest run of turns that both conversations begin with is rendered once
as the prompt.  What follows in each is a completion, with a mask over its
segments: assistant turns are trained on, everything else is context.  A
common beginning may not swallow a whole side: the last assistant turn always
stays in the completion.  Built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


OPEN, CLOSE = "<|{role}|>\n", "\n<|end|>\n"
TRAINED = "assistant"


def _turns(prefix: str) -> Column:
    """One side's turns in order, without those of the other side."""
    own = F.collect_list(F.when(F.col("_side") == prefix, F.struct("_turn", "_role", "_text")))
    return F.transform(F.sort_array(own), lambda t: F.struct(t["_role"].alias("role"), t["_text"].alias("text")))


def _rendered(turn: Column) -> Column:
    head, tail = OPEN.split("{role}")
    return F.concat(F.lit(head), turn["role"], F.lit(tail), turn["text"], F.lit(CLOSE))


def _segments(turns: Column) -> Column:
    """Text and mask of each turn; the role line of an assistant turn is masked too."""
    head, tail = OPEN.split("{role}")
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(F.concat(F.lit(head), t["role"], F.lit(tail)).alias("text"), F.lit(False).alias("trained")),
        F.struct(F.concat(t["text"], F.lit(CLOSE)).alias("text"), (t["role"] == TRAINED).alias("trained")))))


def preference_pairs(chosen: DataFrame, rejected: DataFrame, pair_column: str = "pair_id",
                     turn_column: str = "turn", role_column: str = "role",
                     text_column: str = "text") -> DataFrame:
    """One row per pair id: ``pair_id, common_turns, prompt, chosen, rejected``.

    ``chosen`` and ``rejected`` hold a row per turn.  The completions are
    arrays of ``{text, trained}`` segments.  Turns are equal when role and
    text are; their numbers need not match.  Null roles and texts count as
    empty, repeated rows of a turn stay repeated, and turns with a null
    number come first.  A pair with one side only has an empty completion on
    the other; turns without a pair id belong to no pair and are left out.
    """
    def side(turns: DataFrame, name: str) -> DataFrame:
        return turns.select(F.col(pair_column).alias("pair_id"), F.lit(name).alias("_side"),
                            F.col(turn_column).alias("_turn"),
                            F.coalesce(F.col(role_column), F.lit("")).alias("_role"),
                            F.coalesce(F.col(text_column), F.lit("")).alias("_text")).where("pair_id is not null")

    pairs = (side(chosen, "chosen").unionByName(side(rejected, "rejected")).groupBy("pair_id")
             .agg(_turns("chosen").alias("a"), _turns("rejected").alias("b")))
    differs = F.array_position(F.transform(F.arrays_zip("a", "b"), lambda t: ~t["a"].eqNullSafe(t["b"])), True)
    alike = F.when(differs > 0, differs - 1).otherwise(F.size("a"))

    def last_answer(turns: str) -> Column:
        """Turns before the last assistant turn, or all turns if there is none."""
        place = F.array_position(F.reverse(F.col(f"{turns}.role")), TRAINED)
        return F.when(place > 0, F.size(turns) - place).otherwise(F.size(turns))

    shared = F.least(alike, last_answer("a"), last_answer("b")).cast("int")
    return (pairs.withColumn("common_turns", F.greatest(shared, F.lit(0)))
            .select("pair_id", "common_turns",
                    F.array_join(F.transform(F.slice("a", F.lit(1), F.col("common_turns")), _rendered), "")
                    .alias("prompt"),
                    *(_segments(F.slice(turns, F.col("common_turns") + 1, F.size(turns))).alias(name)
                      for turns, name in (("a", "chosen"), ("b", "rejected")))))
