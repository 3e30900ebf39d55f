"""Batch jobs over the message log: decoding, validity, window metrics and the changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.messages import decode_metrics
from feedlens.operators import metrics as m
from feedlens.operators import quality as q
from feedlens.operators import report as r
from feedlens.plans.common import decoded, envelopes, valid_enriched
from feedlens.schemas import ENRICHED_TOPIC, METRICS_TOPIC, RAW_TOPICS, REPORT_TOPICS
from feedlens.sources.topics import Log, Start


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Raw and enriched post records parsed into typed fields, with the record time."""
    return decoded(spark, root, [*RAW_TOPICS, ENRICHED_TOPIC])


def valid_post_filter(spark: SparkSession, root: str) -> DataFrame:
    """Enriched records that have an id and a source."""
    return valid_enriched(spark, root, ["id", "source"]).select("topic_name", "partition", "offset", "id", "source")


def post_preview(spark: SparkSession, root: str) -> DataFrame:
    """The six preview fields of every valid enriched post; text is kept whole."""
    fields = ["id", "source", "topic", "sentiment", "confidence", "text"]
    return valid_enriched(spark, root, fields).select(*fields)


def windowed_sentiment(spark: SparkSession, root: str, log: Log | None = None) -> DataFrame:
    """Posts and mean confidence per 5-minute window of the record time, source and label."""
    return m.windowed_sentiment(valid_enriched(spark, root, ["id", "source", "sentiment", "confidence"], log))


def window_bounds_text(spark: SparkSession, root: str) -> DataFrame:
    """Every 5-minute window that holds a valid enriched record, bounds as UTC text."""
    return m.window_bounds(valid_enriched(spark, root, ["id", "source"]))


def encode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Window metric rows as JSON values with null fields left out."""
    return m.encode_metrics(windowed_sentiment(spark, root))


def entity_mentions_flat(spark: SparkSession, root: str) -> DataFrame:
    """One row per entity mention of a valid enriched post, with its 1-based position."""
    posts = valid_enriched(spark, root, ["id", "source", "entities"])
    return posts.select(
        "topic_name", "partition", "offset", F.posexplode("entities").alias("_pos", "e")
    ).select(
        "topic_name",
        "partition",
        "offset",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("e.text").alias("entity_text"),
        F.col("e.label").alias("label"),
    )


def metrics_changelog_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Final value per window, source and label of the published metric changelog."""
    updates = decode_metrics(envelopes(spark, root, [METRICS_TOPIC]), keep_flag=True).filter("is_object")
    return m.compact_changelog(updates)


def rejected_messages(spark: SparkSession, root: str) -> DataFrame:
    """Log records the enrichment and metric jobs drop, each with its first reason."""
    recs = q.rejection_reason(decoded(spark, root, [*RAW_TOPICS, ENRICHED_TOPIC], keep_flag=True))
    return recs.filter(F.col("reason").isNotNull()).select("topic_name", "partition", "offset", "reason")


def topic_replay_scan(spark: SparkSession, root: str, log: Log | None = None, start: Start | None = None) -> DataFrame:
    """Every record of the report's topics from ``start`` on, exactly as stored."""
    return envelopes(spark, root, REPORT_TOPICS, log, start)


def topic_flow_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each expected topic holds records."""
    return r.topic_flow_check(spark, envelopes(spark, root))


def all_posts_sentiment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Enriched records per (source, label) over the whole log."""
    recs = decoded(spark, root, [ENRICHED_TOPIC], keep_flag=True, fields=["source", "sentiment"]).filter("is_object")
    return r.posts_sentiment_summary(recs)
