"""The sentiment report over the enriched and metric topics of the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import report as r
from feedlens.plans.common import envelopes, log_path
from feedlens.schemas import REPORT_TOPICS
from feedlens.sources.topics import Log, transport


def union_report_feed(spark: SparkSession, root: str) -> DataFrame:
    """Enriched posts and metric updates as one wide feed."""
    return r.union_report_feed(envelopes(spark, root, REPORT_TOPICS))


def recent_buffer(spark: SparkSession, root: str, log: Log | None = None) -> DataFrame:
    """The last 200 messages of the report feed.

    Of a log that says when its segments end, only the newest are read, and more until 200 messages
    are later than everything left out. So the cost follows the buffer, not the log.
    """
    for records, rest in transport(log or log_path(root)).newest_first(spark, REPORT_TOPICS):
        buffer = r.report_buffer(records)
        if rest is None:
            break
        buffer = buffer.checkpoint()
        n, oldest = buffer.agg(F.count("*"), F.min(F.unix_micros("ingest_ts"))).first()
        if n == r.BUFFER_SIZE and oldest > rest:
            break
    return buffer


def latest_events(spark: SparkSession, root: str) -> DataFrame:
    """The last 20 messages of the buffer, oldest first."""
    return r.latest_events(recent_buffer(spark, root))


def event_count(spark: SparkSession, root: str) -> DataFrame:
    return r.event_count(recent_buffer(spark, root))


def distinct_source_count(spark: SparkSession, root: str) -> DataFrame:
    return r.distinct_source_count(recent_buffer(spark, root))


def distinct_sentiment_count(spark: SparkSession, root: str) -> DataFrame:
    return r.distinct_sentiment_count(recent_buffer(spark, root))


def sentiment_distribution(spark: SparkSession, root: str) -> DataFrame:
    return r.sentiment_distribution(recent_buffer(spark, root))


def sentiment_by_source(spark: SparkSession, root: str) -> DataFrame:
    return r.sentiment_by_source(recent_buffer(spark, root))


EMPTY_NOTICE = "The log holds no enriched posts and no metric updates."


def sentiment_dashboard_report(spark: SparkSession, root: str, show: bool = True, log: Log | None = None) -> DataFrame:
    """Whole report job: replay both topics, keep the latest 200, compute every figure.

    The buffer is checkpointed to the shared folder once, so the figures and the latest-events
    view all read the same 200 rows without replaying the log again. With ``show`` the latest
    20 rows are printed, or a notice when the feed is empty.
    """
    buffer = recent_buffer(spark, root, log).checkpoint(eager=True)
    if buffer.isEmpty():
        if show:
            print(EMPTY_NOTICE)
        return r.dashboard_panels(buffer)
    if show:
        r.latest_events(buffer).show(r.LATEST_ROWS, truncate=True)
    return r.dashboard_panels(buffer)
