"""Chat training examples from every participant's point of view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.tables import read_table, stored

# The marks around a turn. Texts and names must not hold them.
MARKS = r"<\|(im_start|im_end)\|>"


def without_marks(text: Column) -> Column:
    """Marks inside a text lose their bars, so no text can fake another turn."""
    return F.regexp_replace(text, MARKS, "<$1>")


def rotate_perspectives(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text"
) -> DataFrame:
    """Render each dialogue once per participant.

    In a participant's rendering that speaker is the assistant and all others
    are named users. The result has one row per conversation, participant and
    turn, so that a dialogue of any length stays spread over tasks:
    ``conv_id``, ``assistant`` (whose view it is), ``turn``, ``speaker``,
    ``rendered`` (the turn with its header and end mark), ``trained`` (true
    for the assistant's own turns) and ``mask_start`` and ``mask_end``, the
    characters of ``rendered`` that count for the loss (null elsewhere).
    Sorted by turn, the rows of one view are its dialogue. Turn marks inside a
    text or a name lose their bars.

    System turns are instructions for everyone: they appear in each view and
    have none of their own, unless a conversation has no other speaker. A
    null speaker is the participant ``unknown``, a null text is empty. Rows
    without a conversation belong to no dialogue and are left out; repeated
    turns are rendered as often as they occur.
    """
    said = turns.select(
        F.col(conversation).alias("conv_id"),
        F.col(turn).alias("turn"),
        F.coalesce(F.col(speaker).cast("string"), F.lit("unknown")).alias("speaker"),
        without_marks(F.coalesce(F.col(text).cast("string"), F.lit(""))).alias("text"),
    ).where(F.col("conv_id").isNotNull())
    speakers = said.groupBy("conv_id", "speaker").agg(F.count(F.lit(1)).alias("turns"))
    people = speakers.where("speaker != 'system'")
    alone = speakers.join(people.select("conv_id"), "conv_id", "left_anti")
    # Stored, so that both sides of the join have an exchange of their own and
    # a conversation with very many turns can be split.
    views = stored(people.unionByName(alone).select("conv_id", F.col("speaker").alias("assistant")))

    own = F.col("speaker") == F.col("assistant")
    name = F.when(own, F.lit("assistant")).when(F.col("speaker") == "system", F.lit("system"))
    header = F.concat(
        F.lit("<|im_start|>"), F.coalesce(name, F.concat(F.lit("user name="), F.translate(without_marks(F.col("speaker")), "\n", " "))), F.lit("\n")
    )
    return (
        said.join(views, "conv_id")
        .withColumn("header", header)
        .select(
            "conv_id",
            "assistant",
            "turn",
            "speaker",
            F.concat("header", "text", F.lit("<|im_end|>\n")).alias("rendered"),
            own.alias("trained"),
            F.when(own, F.length("header")).alias("mask_start"),
            F.when(own, F.length("header") + F.length("text") + F.length(F.lit("<|im_end|>"))).alias("mask_end"),
        )
    )


def run_rotate_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All conversations from each participant's point of view."""
    return rotate_perspectives(read_table(spark, sf_dir, "conversations"))
