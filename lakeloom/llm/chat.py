"""Chat formatting by perspective rotation, with Spark's own functions.

Every participant of a dialogue gets a rendering in which that speaker is the
assistant and the others are named users. The loss mask covers what the
assistant says, and nothing else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def plain(text: Column) -> Column:
    """A text in which turn markers are ordinary text: a space parts their first two characters."""
    return F.replace(text, F.lit("<|im_"), F.lit("< |im_"))


def rotated_dialogues(
    turns: DataFrame, dialogue_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role",
    text_col: str = "text", system: Sequence[str] = ("system",), turns_per_part: int = 1000,
) -> DataFrame:
    """One row per dialogue part and participant: dialogue, part, participant, n_turns, text, mask.

    ``mask`` lists runs of characters of ``text``: how many, and whether they are trained on. Speakers in ``system``
    keep the system role and get no rendering of their own. A dialogue longer than ``turns_per_part`` turn numbers
    is rendered in parts, every part for every participant of the dialogue, so that one participant's parts in order
    are the whole dialogue. Turns with equal numbers go by speaker, then text; repeated turns stay. A null text is
    empty, a null speaker is an unnamed user, a null turn number comes last, in the dialogue's last part.
    """
    speaker = F.col(speaker_col).cast("string")
    said = turns.select(
        F.col(dialogue_col).alias("dialogue"),
        F.floor(F.col(turn_col) / turns_per_part).alias("part"),
        F.when(~speaker.isin(*system), speaker).alias("participant"),
        F.struct(
            F.col(turn_col).isNull().alias("late"), F.col(turn_col).alias("turn"),
            speaker.alias("speaker"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        ).alias("said"),
    )
    # What each part needs from the rest of its dialogue travels as one more row; only that and the turns are shuffled.
    about = said.groupBy("dialogue").agg(
        F.collect_set("participant").alias("participants"), F.collect_set("part").alias("parts"),
        F.coalesce(F.max("part"), F.lit(0)).alias("last"),
        F.collect_list(F.when(F.col("part").isNull(), F.col("said"))).alias("unnumbered"),
    )
    parts = F.transform(F.array_union("parts", F.array("last")), lambda p: F.struct(
        p.alias("part"), F.when(p == F.col("last"), F.col("unnumbered")).alias("unnumbered")
    ))
    shared = about.select("dialogue", "participants", F.inline(parts))
    numbered = said.where(F.col("part").isNotNull()).select("dialogue", "part", "said")
    whole = numbered.unionByName(shared, allowMissingColumns=True).groupBy("dialogue", "part").agg(
        F.sort_array(F.concat(F.collect_list("said"), F.flatten(F.collect_list("unnumbered")))).alias("turns"),
        F.flatten(F.collect_list("participants")).alias("participants"),
    )
    each = whole.select("dialogue", "part", "turns", F.explode("participants").alias("participant"))

    def segment(t: Column) -> Column:
        own = F.coalesce(t["speaker"] == F.col("participant"), F.lit(False))
        role = F.when(own, F.lit("assistant")).when(t["speaker"].isin(*system), t["speaker"])
        named = F.when(t["speaker"].isNull(), F.lit("user")).otherwise(F.concat(F.lit("user name="), plain(F.regexp_replace(t["speaker"], r"\s+", "_"))))
        return F.struct(
            F.concat(F.lit(OPEN), F.coalesce(role, named), F.lit("\n")).alias("head"),
            F.concat(plain(t["text"]), F.lit(CLOSE), F.lit("\n")).alias("body"), own.alias("own"),
        )

    def run(text: Column, trained: Column) -> Column:
        return F.struct(F.char_length(text).alias("chars"), trained.alias("trained"))

    each = each.withColumn("segments", F.transform("turns", segment))
    return each.select(
        "dialogue", "part", "participant", F.size("turns").alias("n_turns"),
        F.concat_ws("", F.transform("segments", lambda s: F.concat(s["head"], s["body"]))).alias("text"),
        F.flatten(F.transform("segments", lambda s: F.array(run(s["head"], F.lit(False)), run(s["body"], s["own"])))).alias("mask"),
    )
