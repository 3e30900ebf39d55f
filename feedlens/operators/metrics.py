"""Window metrics: post count and mean confidence per time window, source and sentiment label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.messages import encode_json
from feedlens.functions.text import utc_text
from feedlens.schemas import METRIC_FIELDS, METRIC_KEY

WINDOW = "5 minutes"


def aggregate_windows(posts: DataFrame, time_col: str = "ingest_ts", duration: str = WINDOW) -> DataFrame:
    """Group posts into half-open, epoch-aligned tumbling windows of ``time_col``.

    Result columns: window (struct of start and end), source, sentiment, post_count and
    avg_confidence. A null sentiment or source is a group of its own. ``count(*)`` counts
    rows whose confidence is null; the mean skips them. The aggregate is partial before the
    shuffle, so a hot source or label costs one row per map task, not one row per post.
    """
    return posts.groupBy(F.window(time_col, duration).alias("window"), "source", "sentiment").agg(
        F.count(F.lit(1)).alias("post_count"), F.avg("confidence").alias("avg_confidence")
    )


def render_windows(agg: DataFrame) -> DataFrame:
    """Replace the window struct by its bounds as UTC text, giving the six metric columns."""
    return agg.select(
        utc_text(F.col("window.start")).alias("window_start"),
        utc_text(F.col("window.end")).alias("window_end"),
        "source",
        "sentiment",
        "post_count",
        "avg_confidence",
    )


def windowed_sentiment(posts: DataFrame, time_col: str = "ingest_ts", duration: str = WINDOW) -> DataFrame:
    """Metrics per window, source and sentiment, bounds as 'yyyy-MM-dd HH:mm:ss' UTC."""
    return render_windows(aggregate_windows(posts, time_col, duration))


def window_bounds(posts: DataFrame, time_col: str = "ingest_ts", duration: str = WINDOW) -> DataFrame:
    """One row per window holding at least one post, with its bounds as UTC text."""
    w = posts.select(F.window(time_col, duration).alias("window")).distinct()
    return w.select(
        utc_text(F.col("window.start")).alias("window_start"),
        utc_text(F.col("window.end")).alias("window_end"),
    )


def encode_metrics(metrics: DataFrame) -> DataFrame:
    """Key columns plus ``value``: the metric row as JSON with null fields left out."""
    return metrics.select(*METRIC_KEY, encode_json(METRIC_FIELDS, keep_nulls=False).alias("value"))


def compact_changelog(updates: DataFrame) -> DataFrame:
    """Final value per (window_start, source, sentiment) of a running-total changelog.

    ``updates`` are decoded metric records with the record columns. Records that were not one
    JSON object or lack window_start or source are skipped. Running totals never fall, so the
    update with the greatest post_count wins; ties go to the latest record time, then the
    greatest partition, then offset. Re-sent copies therefore never add up. ``max_by`` runs as a
    partial aggregate, so a key updated millions of times is reduced before the shuffle.
    """
    valid = updates.filter(F.col("window_start").isNotNull() & F.col("source").isNotNull())
    order = F.struct("post_count", "ingest_ts", "partition", "offset")
    best = valid.groupBy(*METRIC_KEY).agg(
        F.max_by(F.struct("window_end", "post_count", "avg_confidence"), order).alias("m")
    )
    return best.select(
        "window_start", "m.window_end", "source", "sentiment", "m.post_count", "m.avg_confidence"
    )


def late_record_report(batch_metrics: DataFrame, stream_metrics: DataFrame) -> DataFrame:
    """Per window, source and label: records counted in batch, by the stream, and dropped late.

    A stream with a watermark may only drop records, never add them, so ``dropped`` is never
    negative; keys the stream never emitted lost all their records.
    """
    b = batch_metrics.select(*METRIC_KEY, F.col("post_count").alias("batch_count"))
    s = stream_metrics.select(*METRIC_KEY, F.col("post_count").alias("stream_count"))
    cond = [b[k].eqNullSafe(s[k]) for k in METRIC_KEY]
    joined = b.join(s, cond, "left").select(
        *[b[k] for k in METRIC_KEY], "batch_count", F.coalesce(F.col("stream_count"), F.lit(0)).alias("stream_count")
    )
    return joined.withColumn("dropped", F.col("batch_count") - F.col("stream_count"))
