"""Multi-party dialogues as training text, once from every participant's side.

For each participant of a conversation the whole dialogue is rendered with that
speaker as the assistant and everybody else as named users; only the assistant's own
words and the end mark after them are trained on. System turns stay system turns and
are nobody's perspective.

A rendering is returned as one row per turn, to be read in the order of ``turn`` and
``part``, so a conversation of any length never meets in one task. Mask positions
count code points within the row's segment.

Null texts are empty turns, null speakers are called ``unknown``, turns without a
number come last, repeated turns are rendered each time, and marks inside a text are
broken up so that no turn can pretend to be another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.llm.columns import named

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def rotate_perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role",
                        text: str = "text", system: tuple[str, ...] = ("system",)) -> DataFrame:
    """Rows (conv_id, perspective, turn, part, speaker, segment, mask_start, mask_end);
    the mask is empty (both 0) where nothing is trained on."""
    rows = turns.select(named(conversation).alias("conv_id"), named(turn).alias("turn"),
                        F.coalesce(named(speaker), F.lit("unknown")).alias("speaker"),
                        F.replace(F.coalesce(named(text), F.lit("")), F.lit("<|"), F.lit("< |")).alias("text"))
    rows = rows.withColumn("part", F.xxhash64("speaker", "text"))
    sides = (rows.where(~F.col("speaker").isin(*system)).groupBy("conv_id", "speaker").agg(F.count(F.lit(1)))
                 .select(F.col("conv_id").alias("side_of"), F.col("speaker").alias("perspective")))
    name = F.regexp_replace("speaker", r"[^\p{L}\p{N}_-]", "_")
    own = F.col("speaker") == F.col("perspective")
    head = (F.when(F.col("speaker").isin(*system), F.concat(F.lit(f"{OPEN}system\n")))
             .when(own, F.lit(f"{OPEN}assistant\n"))
             .otherwise(F.concat(F.lit(f"{OPEN}user name="), name, F.lit("\n"))))
    return (rows.join(sides, F.col("conv_id").eqNullSafe(F.col("side_of")))
                .select("conv_id", "perspective", F.col("turn"), "part", "speaker", "text", head.alias("head"), own.alias("own"))
                .select("conv_id", "perspective", "turn", "part", "speaker",
                        F.concat("head", "text", F.lit(f"{CLOSE}\n")).alias("segment"),
                        F.when(F.col("own"), F.length("head")).otherwise(0).alias("mask_start"),
                        F.when(F.col("own"), F.length("head") + F.length("text") + len(CLOSE)).otherwise(0).alias("mask_end")))
