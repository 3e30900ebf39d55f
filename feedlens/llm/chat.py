"""Logged conversations as training text, without the snapshots that longer ones continue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.tables import read

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """Every turn with its ``place``, the ``prefix`` hash up to it, and whether it is the ``last``.

    The prefix hash is a running sum over hashes of each turn with its place, so equal beginnings
    have equal hashes and a conversation is read once, in order. Two independent 64-bit sums make a
    chance match negligible.
    """
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def total(seed: int) -> Column:
        content = F.struct(F.lit(seed), "place", "role", F.col("role").isNull(), "text", F.col("text").isNull())
        return F.sum(F.xxhash64(content).cast("decimal(20,0)")).over(running).cast("string")

    rows = turns.select("conv_id", "turn", "role", "text").distinct().withColumn("place", F.row_number().over(ordered))
    return rows.select(
        "*", F.concat_ws("/", total(1), total(2)).alias("prefix"), F.lead("place").over(ordered).isNull().alias("last")
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Turns of the conversations that no other continues, with their ``place``.

    Chat services log the whole history at every turn, so a conversation is stored once per length.
    One whose last prefix hash is an inner prefix of another is such a snapshot and goes; of equal
    conversations the smallest id stays.
    """
    rows = turn_prefixes(turns)
    ends = rows.where("last").groupBy("prefix").agg(F.min("conv_id").alias("conv_id"))
    inner = rows.where("not last").select("prefix").distinct()
    kept = ends.join(inner, "prefix", "left_anti").select(F.col("conv_id").alias("kept_id"))
    return rows.join(kept, F.col("conv_id").eqNullSafe(F.col("kept_id")), "left_semi").drop("prefix", "last")


def format_chats(turns: DataFrame) -> DataFrame:
    """Maximal conversations rendered for training.

    One row per conversation: ``conv_id``, ``n_turns``, ``text`` with each turn between markers, and
    ``answers``, the spans of the assistant's words (0-based start and length in characters), which
    are what a model learns to write. Turns go by ``turn``, nulls first; a null role is rendered as
    ``unknown`` and a null text as empty. Repeated rows count once, turns without a ``conv_id`` form
    one conversation, other columns are ignored, and an empty table gives an empty result.
    """
    head = F.concat(F.lit(OPEN), F.coalesce("role", F.lit("unknown")), F.lit("\n"))
    body = F.coalesce("text", F.lit(""))
    rows = maximal_conversations(turns).withColumn("piece", F.concat(head, body, F.lit(CLOSE + "\n")))
    ordered = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.length("piece").cast("long")).over(ordered)
    start = end - F.length("piece") + F.length(head)
    span = F.when(F.col("role") == "assistant", F.struct(start.alias("start"), F.length(body).alias("length")))
    rows = rows.select("conv_id", "place", "piece", span.alias("answer"))
    pieces = F.sort_array(F.collect_list(F.struct("place", "piece", "answer")))
    return rows.groupBy("conv_id").agg(F.count("*").alias("n_turns"), pieces.alias("pieces")).select(
        "conv_id",
        "n_turns",
        F.array_join("pieces.piece", "").alias("text"),
        F.filter("pieces.answer", lambda x: x.isNotNull()).alias("answers"),
    )


def training_chats(spark: SparkSession, folder: str) -> DataFrame:
    """All ``conversations``, collapsed and rendered."""
    return format_chats(read(spark, folder, "conversations"))
