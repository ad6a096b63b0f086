"""Multi-party dialogues as training text, once from every participant's point of view.

For each participant the dialogue is rendered with that speaker as the assistant and
everyone else as a named user; only the assistant's own words count in the loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NOBODY = "unknown"
INSTRUCTIONS = "system"


def rotate_perspectives(conversations: DataFrame) -> DataFrame:
    """One row per conversation, participant (as_assistant) and turn.

    text is the rendered turn; joined in the order of turn, speaker and text, the rows of a
    participant give the whole dialogue.  loss_start and loss_end bound the characters of
    text that count in the loss; they are equal for turns of others.  Instructions belong to
    nobody: they are rendered for all and have no perspective of their own.

    Turns without a speaker are spoken by `unknown`, a null text is empty, and a null turn
    comes first.  Repeated rows are one turn; different rows with the same turn number all
    stay.  A conversation of instructions only gives no row.  No row holds a whole dialogue,
    so a very long one is spread over tasks like any other rows.
    """
    turns = conversations.select(
        F.coalesce("conv_id", F.lit(-1)).alias("conv_id"), "turn",
        F.coalesce(F.nullif(F.trim("role"), F.lit("")), F.lit(NOBODY)).alias("speaker"),
        F.coalesce("text", F.lit("")).alias("said")).distinct()
    people = turns.where(F.col("speaker") != INSTRUCTIONS).select(
        "conv_id", F.col("speaker").alias("as_assistant")).distinct()
    own = F.col("speaker") == F.col("as_assistant")
    head = F.when(own, F.lit("<|assistant|>\n")).when(
        F.col("speaker") == INSTRUCTIONS, F.lit("<|system|>\n")).otherwise(
        F.concat(F.lit("<|user name="), F.to_json(F.struct(F.col("speaker").alias("n"))).substr(
            F.lit(6), F.length(F.to_json(F.struct(F.col("speaker").alias("n")))) - 6), F.lit("|>\n")))
    start = F.length(head)
    return turns.join(people, "conv_id").select(
        F.nullif("conv_id", F.lit(-1)).alias("conv_id"), "as_assistant", "turn", "speaker",
        F.concat(head, F.col("said"), F.lit("<|end|>\n")).alias("text"), start.alias("loss_start"),
        F.when(own, start + F.length("said") + len("<|end|>")).otherwise(start).alias("loss_end"))


def rotated_dialogues(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from every participant's point of view."""
    return rotate_perspectives(spark.read.parquet(f"{folder}/conversations.parquet"))
