"""The sentiment report: a bounded buffer of the latest messages and its totals and breakdowns.

The report mixes enriched posts with metric updates and counts each message as one row,
whatever a metric's post_count. The buffer is a top-n by a total order, so it is the same on
every run; Spark computes it as a per-partition top-n merged in one small final step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.messages import decode_fields, is_json_object, value_text
from feedlens.schemas import (
    ENRICHED_FIELDS,
    ENRICHED_POST,
    ENRICHED_TOPIC,
    METRICS_TOPIC,
    RAW_STORY_TOPIC,
    RECORD_COLUMNS,
)

BUFFER_SIZE = 200
LATEST_ROWS = 20
UNKNOWN = "unknown"

METRIC_ONLY = (
    T.StructField("window_start", T.StringType()),
    T.StructField("window_end", T.StringType()),
    T.StructField("post_count", T.LongType()),
    T.StructField("avg_confidence", T.DoubleType()),
)
FEED_SCHEMA = T.StructType(list(ENRICHED_POST.fields) + list(METRIC_ONLY))
FEED_COLUMNS = RECORD_COLUMNS + tuple(f.name for f in FEED_SCHEMA.fields)
BUFFER_ORDER = ("ingest_ts", "topic_name", "partition", "offset")


def report_records(envelopes: DataFrame) -> DataFrame:
    """Records of the enriched and metric topics whose value is one JSON object (not parsed)."""
    return envelopes.filter(F.col("topic").isin(ENRICHED_TOPIC, METRICS_TOPIC)).filter(
        is_json_object(value_text("value"))
    )


def parse_report_records(records: DataFrame) -> DataFrame:
    """The wide feed row of each report record that is one JSON object.

    Each value is parsed once against the union of both record shapes; a post keeps its fourteen
    fields and a metric update its six, the rest null. source and sentiment are in both shapes.
    """
    rows = decode_fields(records, FEED_SCHEMA, keep_flag=True).filter("is_object")
    is_post = F.col("topic_name") == F.lit(ENRICHED_TOPIC)
    metric_names = {f.name for f in METRIC_ONLY}
    own = {f.name: ~is_post if f.name in metric_names else is_post for f in FEED_SCHEMA.fields}
    own |= {"source": F.lit(True), "sentiment": F.lit(True)}
    return rows.select(*RECORD_COLUMNS, *(F.when(there, F.col(name)).alias(name) for name, there in own.items()))


def union_report_feed(envelopes: DataFrame) -> DataFrame:
    """Enriched posts and metric updates as one wide feed, one row per JSON-object record."""
    return parse_report_records(envelopes.filter(F.col("topic").isin(ENRICHED_TOPIC, METRICS_TOPIC)))


def report_buffer(envelopes: DataFrame, n: int = BUFFER_SIZE) -> DataFrame:
    """The last ``n`` messages of the report feed, parsed.

    Spark plans sort and limit as one top-n that keeps ``n`` rows per partition on the envelope
    columns; only the ``n`` rows it returns are parsed into fields, however long the log. No
    global sort or full shuffle takes place.
    """
    ordered = report_records(envelopes).orderBy(
        F.col("timestamp").desc(), F.col("topic").desc(), F.col("partition").desc(), F.col("offset").desc()
    )
    return parse_report_records(ordered.limit(n))


def recent_buffer(feed: DataFrame, n: int = BUFFER_SIZE) -> DataFrame:
    """The ``n`` rows of an already parsed feed last read: greatest by (ingest_ts, topic_name,
    partition, offset)."""
    return feed.orderBy(*[F.col(c).desc() for c in BUFFER_ORDER]).limit(n)


def latest_events(buffer: DataFrame, n: int = LATEST_ROWS) -> DataFrame:
    """The last ``n`` rows of the buffer, oldest first, so the newest row is last."""
    return recent_buffer(buffer, n).orderBy(*[F.col(c).asc() for c in BUFFER_ORDER])


def report_totals(buffer: DataFrame) -> DataFrame:
    """One row: events, distinct non-null sources, distinct non-null sentiment labels."""
    return buffer.agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("source").alias("sources"),
        F.count_distinct("sentiment").alias("labels"),
    )


def event_count(buffer: DataFrame) -> DataFrame:
    return buffer.agg(F.count(F.lit(1)).alias("events"))


def distinct_source_count(buffer: DataFrame) -> DataFrame:
    return buffer.agg(F.count_distinct("source").alias("sources"))


def distinct_sentiment_count(buffer: DataFrame) -> DataFrame:
    return buffer.agg(F.count_distinct("sentiment").alias("labels"))


def sentiment_distribution(buffer: DataFrame) -> DataFrame:
    """Rows per label, null counted as 'unknown', largest first, ties by label."""
    return (
        buffer.groupBy(F.coalesce(F.col("sentiment"), F.lit(UNKNOWN)).alias("sentiment"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("sentiment").asc())
    )


def sentiment_by_source(buffer: DataFrame) -> DataFrame:
    """Rows per (source, label), nulls counted as 'unknown', sorted by key."""
    return (
        buffer.groupBy(
            F.coalesce(F.col("source"), F.lit(UNKNOWN)).alias("source"),
            F.coalesce(F.col("sentiment"), F.lit(UNKNOWN)).alias("sentiment"),
        )
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("source", "sentiment")
    )


def dashboard_panels(buffer: DataFrame) -> DataFrame:
    """All report figures as rows (panel, source, sentiment, value); none for an empty buffer."""
    totals = report_totals(buffer).filter(F.col("events") > 0)
    stacked = totals.select(
        F.explode(
            F.array(
                F.struct(F.lit("events_buffered").alias("panel"), F.col("events").alias("value")),
                F.struct(F.lit("unique_sources").alias("panel"), F.col("sources").alias("value")),
                F.struct(F.lit("sentiment_labels").alias("panel"), F.col("labels").alias("value")),
            )
        ).alias("p")
    ).select(
        F.col("p.panel").alias("panel"),
        F.lit(None).cast("string").alias("source"),
        F.lit(None).cast("string").alias("sentiment"),
        F.col("p.value").alias("value"),
    )
    dist = sentiment_distribution(buffer).select(
        F.lit("sentiment_distribution").alias("panel"),
        F.lit(None).cast("string").alias("source"),
        "sentiment",
        F.col("count").alias("value"),
    )
    by_src = sentiment_by_source(buffer).select(
        F.lit("sentiment_by_source").alias("panel"), "source", "sentiment", F.col("count").alias("value")
    )
    return stacked.unionByName(dist).unionByName(by_src)


def posts_sentiment_summary(enriched: DataFrame) -> DataFrame:
    """Rows per (source, label) over all enriched posts, nulls counted as 'unknown'."""
    return enriched.groupBy(
        F.coalesce(F.col("source"), F.lit(UNKNOWN)).alias("source"),
        F.coalesce(F.col("sentiment"), F.lit(UNKNOWN)).alias("sentiment"),
    ).agg(F.count(F.lit(1)).alias("count"))


def topic_flow_check(
    spark: SparkSession,
    envelopes: DataFrame,
    required: tuple[str, ...] = (RAW_STORY_TOPIC, ENRICHED_TOPIC),
    optional: tuple[str, ...] = (METRICS_TOPIC,),
    require_metrics: bool = False,
) -> DataFrame:
    """Whether each expected topic holds records: 'ok', else 'fail' if required, 'warn' if not.

    Counts every record, parseable or not. The record count per topic is a partial aggregate;
    only the few expected topic names are joined to it.
    """
    if require_metrics:
        required, optional = required + optional, ()
    expected = spark.createDataFrame(
        [(t, True) for t in required] + [(t, False) for t in optional],
        "topic string, required boolean",
    )
    names = list(required + optional)
    counts = envelopes.filter(F.col("topic").isin(names)).groupBy("topic").agg(F.count(F.lit(1)).alias("n"))
    joined = expected.join(counts, "topic", "left").select("topic", F.coalesce("n", F.lit(0)).alias("n"), "required")
    status = F.when(F.col("n") > 0, "ok").when(F.col("required"), "fail").otherwise("warn")
    return joined.select("topic", F.col("n").cast("long").alias("n"), status.alias("status"))


__all__ = [
    "ENRICHED_FIELDS",
    "FEED_COLUMNS",
    "report_records",
    "parse_report_records",
    "union_report_feed",
    "report_buffer",
    "recent_buffer",
    "latest_events",
    "report_totals",
    "event_count",
    "distinct_source_count",
    "distinct_sentiment_count",
    "sentiment_distribution",
    "sentiment_by_source",
    "dashboard_panels",
    "posts_sentiment_summary",
    "topic_flow_check",
]
