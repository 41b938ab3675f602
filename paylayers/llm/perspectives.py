"""Chat training texts from every participant's point of view.

A dialogue of several speakers gives one sample per speaker: that speaker is the assistant, all
others are named users, and only the assistant's words are marked for training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylayers.llm.ordering import numbered

CONTEXT_SPEAKER = "system"
TURNS_PER_PART = 1024
TURN_MARK = r"<(\\*)\|(im_start|im_end)\|>"


def _harmless(text: Column) -> Column:
    """Text in which no mark begins or ends a turn: each gets one backslash more after its '<'.

    Taking one away again restores the text.
    """
    return F.regexp_replace(text, TURN_MARK, r"<\\$1|$2|>")


def _rendered(turn: Column) -> Column:
    """A turn as struct(head, body, tail, trained), seen by the speaker in column ``speaker``."""
    own = F.coalesce(turn["by"] == F.col("speaker"), F.lit(False))
    name = F.regexp_replace(F.coalesce(turn["by"], F.lit("unknown")), r"[\s<>|]+", "_")
    head = (
        F.when(own, F.lit("assistant"))
        .when(turn["by"] == CONTEXT_SPEAKER, F.lit(CONTEXT_SPEAKER))
        .otherwise(F.concat(F.lit("user name="), name))
    )
    return F.struct(
        F.concat(F.lit("<|im_start|>"), head, F.lit("\n")).alias("head"),
        F.coalesce(_harmless(turn["text"]), F.lit("")).alias("body"),
        F.lit("<|im_end|>\n").alias("tail"),
        own.alias("trained"),
    )


def _trained_spans(turns: Column) -> Column:
    """Character spans [start, end) of the trained bodies, each with the end mark that closes it."""
    nothing = F.struct(
        F.lit(0).cast("long").alias("at"),
        F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans"),
    )

    def add(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(turn["head"])
        end = start + F.length(turn["body"]) + F.length(turn["tail"])
        span = F.array(F.struct(start.cast("long").alias("start"), (end - 1).cast("long").alias("end")))
        return F.struct(
            end.cast("long").alias("at"),
            F.when(turn["trained"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    return F.aggregate(turns, nothing, add, lambda state: state["spans"])


def rotate_perspectives(conversations: DataFrame, turns_per_part: int | None = TURNS_PER_PART) -> DataFrame:
    """One rendered sample per conversation and speaker.

    Reads conv_id, turn, role (the speaker) and text. Output: conv_id, speaker, part, first_turn,
    n_turns, text, trained_spans. Turns are ordered by (turn, role, text), nulls first; repeated
    rows are repeated turns. System turns are context and null roles unknown users; neither gets a
    sample of its own. Dialogues of more than ``turns_per_part`` turns continue in further parts,
    so no task ever holds a whole giant dialogue; with None, every dialogue is one part, whatever its
    length. Null conversation ids form one conversation. Marks of turns inside a text are written
    ``<\\|im_end|>``, so that no text can pass for another speaker's turn.
    """
    part = F.lit(0).cast("long") if turns_per_part is None else F.floor(F.col("at") / turns_per_part)
    turns = numbered(
        conversations.select(F.struct("conv_id").alias("conv"), "turn", F.col("role").alias("by"), "text"),
        ["conv", "turn", "by", "text"],
    )
    first = turns.groupBy("conv").agg(F.min("position").alias("first"))
    # Partial aggregation leaves one row per speaker and partition before anything is shuffled.
    speakers = (
        turns.where(F.col("by").isNotNull() & (F.col("by") != CONTEXT_SPEAKER))
        .select("conv", F.col("by").alias("speaker"))
        .distinct()
    )
    parts = (
        turns.join(first, "conv")
        .withColumn("at", F.col("position") - F.col("first"))
        .groupBy("conv", part.alias("part"))
        .agg(F.sort_array(F.collect_list(F.struct("at", "by", "text"))).alias("turns"))
    )
    rendered = parts.join(speakers, "conv").withColumn("rendered", F.transform("turns", _rendered))
    return rendered.select(
        "conv.conv_id",
        "speaker",
        "part",
        (F.col("part") * (turns_per_part or 0)).alias("first_turn"),
        F.size("turns").alias("n_turns"),
        F.array_join(F.transform("rendered", lambda t: F.concat(t["head"], t["body"], t["tail"])), "").alias("text"),
        _trained_spans(F.col("rendered")).alias("trained_spans"),
    )


def speaker_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation rendered once for each of its speakers."""
    return rotate_perspectives(spark.read.parquet(f"{tables_dir}/conversations.parquet"))
