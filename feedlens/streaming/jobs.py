"""The streaming jobs themselves, each a function of a source stream and its folders.

``Trigger``: ``available_now=True`` reads what is there and stops (catch-up and tests);
otherwise a processing-time trigger keeps the query running.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.functions.messages import decode_posts, encode_json, is_json_object, value_text
from feedlens.functions.text import utc_text
from feedlens.operators import enrich as en
from feedlens.operators.metrics import WINDOW, aggregate_windows, render_windows
from feedlens.operators.quality import valid_posts
from feedlens.plans.enrichment import enriched_records
from feedlens.schemas import ENRICHED_TOPIC, METRIC_FIELDS, METRIC_KEY, METRICS_TOPIC, POST_FIELDS
from feedlens.sources.topics import Log, transport, writer_name
from feedlens.streaming.sinks import upsert_by_key, write_batch

WATERMARK = "2 minutes"
#: Most state partitions of a window-metric stream. Each writes files of its own in every micro-batch,
#: and holds only sums of open windows, however many posts there are.
METRIC_PARTITIONS = 16


@dataclass(frozen=True)
class Trigger:
    available_now: bool = True
    interval: str = "10 seconds"

    def apply(self, writer):
        return writer.trigger(availableNow=True) if self.available_now else writer.trigger(processingTime=self.interval)


def _start(writer, checkpoint: str, trigger: Trigger, name: str | None = None) -> StreamingQuery:
    w = trigger.apply(writer.option("checkpointLocation", checkpoint))
    if name:
        w = w.queryName(name)
    return w.start()


# ------------------------------------------------------------------ window metrics

@contextmanager
def metric_partitions(spark: SparkSession) -> Iterator[None]:
    """Metric streams first started in this block keep their state in at most ``METRIC_PARTITIONS`` partitions.

    A query copies the session's settings when it starts; one that resumes keeps the number in its checkpoint.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), METRIC_PARTITIONS)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def metric_stream(posts: DataFrame, time_col: str = "ingest_ts", delay: str = WATERMARK, duration: str = WINDOW) -> DataFrame:
    """Window metrics of a post stream with a watermark: late rows of closed windows are dropped.

    Spark drops a row only when its window ended at or before the watermark in force when its
    micro-batch began (the greatest event time of earlier batches minus ``delay``), and evicts
    a window's state once the watermark passes its end.
    """
    return render_windows(aggregate_windows(posts.withWatermark(time_col, delay), time_col, duration))


def enriched_post_stream(envelopes: DataFrame) -> DataFrame:
    """Valid enriched posts decoded from a log stream (only the fields the metrics need)."""
    recs = envelopes.filter(F.col("topic") == F.lit(ENRICHED_TOPIC))
    return valid_posts(decode_posts(recs, fields=["id", "source", "sentiment", "confidence"]))


def dropped_as_late(query: StreamingQuery) -> int:
    """What the watermark dropped, as the progress reports that Spark keeps of ``query`` count it.

    Spark counts rows where it looks up their state. For window metrics these are sums of the rows of a
    micro-batch with the same window, source and label, which count once.
    """
    return sum(op["numRowsDroppedByWatermark"] for progress in query.recentProgress for op in progress["stateOperators"])


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The windows that a metric stream still holds open, from the state under its ``checkpoint``.

    ``window_start``, ``source``, ``sentiment`` and ``post_count`` as of its last complete micro-batch.
    """
    state = spark.read.format("statestore").load(checkpoint)
    # The stored sums go by place: posts, their confidence, and posts with one.
    value = F.col("value").cast("struct<posts:bigint,confidence:double,scored:bigint>")
    return state.select(
        utc_text(F.col("key.window.start")).alias("window_start"),
        "key.source",
        "key.sentiment",
        value["posts"].alias("post_count"),
    )


def metric_records(metrics: DataFrame) -> DataFrame:
    """Changed metric rows as keyless analytics.sentiment records, null fields left out."""
    return metrics.select(F.lit(METRICS_TOPIC).alias("topic"), encode_json(METRIC_FIELDS, keep_nulls=False).alias("value"))


def run_metric_changelog(
    metrics: DataFrame,
    checkpoint: str,
    changes: str,
    log: Log | None = None,
    table: str | None = None,
    trigger: Trigger = Trigger(),
) -> StreamingQuery:
    """Run a metric stream in update mode; each batch's changed rows go to every given sink.

    ``changes``: the changed rows of every batch, by batch id. ``log``: the same rows published
    as keyless JSON records on the metrics topic. ``table``: a table upserted by window, source
    and label. The batch is persisted once and shared by all sinks. ``log`` is a file log or a broker;
    both tell the records of a retried batch.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            write_batch(batch, changes, batch_id)
            if log is not None:
                transport(log).write_batch(metric_records(batch), batch_id, writer_name(checkpoint))
            if table is not None:
                day = F.substring("window_start", 1, 10)
                upsert_by_key(spark, table, batch, batch_id, METRIC_KEY, day, writer_name(checkpoint))
        finally:
            batch.unpersist()

    with metric_partitions(metrics.sparkSession):
        return _start(metrics.writeStream.outputMode("update").foreachBatch(sink), checkpoint, trigger)


# ------------------------------------------------------------------ enrichment

def raw_post_stream(envelopes: DataFrame, topics: Sequence[str]) -> DataFrame:
    return decode_posts(envelopes.filter(F.col("topic").isin(list(topics))))


def run_enrichment(
    raw_posts: DataFrame,
    scorer,
    tagger,
    checkpoint: str,
    output: str,
    log: Log | None = None,
    trigger: Trigger = Trigger(),
) -> StreamingQuery:
    """Enrich a raw post stream; each batch is written under its id and published once."""
    enriched = en.enrich_posts(raw_posts, scorer, tagger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(batch, output, batch_id)
            if log is not None:
                records = enriched_records(batch).withColumnRenamed("ingest_ts", "timestamp")
                transport(log).write_batch(records, batch_id, writer_name(checkpoint))
        finally:
            batch.unpersist()

    return _start(enriched.writeStream.outputMode("append").foreachBatch(sink), checkpoint, trigger)


def fused_metric_stream(raw_posts: DataFrame, scorer, tagger, delay: str = WATERMARK) -> DataFrame:
    """Enrichment and window metrics in one stream, windowed on the raw record time."""
    enriched = valid_posts(en.enrich_posts(raw_posts, scorer, tagger))
    return metric_stream(enriched, "ingest_ts", delay)


# ------------------------------------------------------------------ dedup and follow

def dedup_stream(raw_posts: DataFrame) -> DataFrame:
    """Each (source, id) once over the whole stream; seen pairs live in checkpointed state.

    The state grows with the number of distinct posts; at scale run it on the RocksDB state
    store (spark.sql.streaming.stateStore.providerClass).
    """
    valid = raw_posts.filter(F.col("id").isNotNull() & F.col("source").isNotNull())
    return valid.dropDuplicates(["source", "id"]).select(*POST_FIELDS)


def bounded_dedup_stream(raw_posts: DataFrame, horizon: str = "2 hours") -> DataFrame:
    """Dedup whose state expires ``horizon`` after the record time; an id may then return.

    A pair's state is evicted at the end of the micro-batch in which the watermark passes its
    record time plus ``horizon``; copies arriving from the next micro-batch on are new again.
    """
    valid = raw_posts.filter(F.col("id").isNotNull() & F.col("source").isNotNull())
    return (
        valid.withWatermark("ingest_ts", horizon)
        .dropDuplicatesWithinWatermark(["source", "id"])
        .select(*POST_FIELDS, "ingest_ts")
    )


def run_append(stream: DataFrame, checkpoint: str, output: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Append a stream to a Parquet folder; the file sink's log makes the output exactly once."""
    return _start(stream.writeStream.outputMode("append").format("parquet").option("path", output), checkpoint, trigger)


# ------------------------------------------------------------------ report totals

def report_totals_stream(envelopes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Live totals of the enriched topic: exact records, estimated distinct sources and labels."""
    recs = envelopes.filter(F.col("topic") == F.lit(ENRICHED_TOPIC)).filter(is_json_object(value_text("value")))
    posts = decode_posts(recs, fields=["source", "sentiment"])
    return posts.agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("source", rsd).alias("sources"),
        F.approx_count_distinct("sentiment", rsd).alias("labels"),
    )


def run_totals(totals: DataFrame, checkpoint: str, output: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output, batch_id)

    return _start(totals.writeStream.outputMode("update").foreachBatch(sink), checkpoint, trigger)


# ------------------------------------------------------------------ fan-out and console

def run_fan_out(
    envelopes: DataFrame,
    checkpoint_root: str,
    preview_out: str,
    changes: str,
    log: Log,
    trigger: Trigger = Trigger(),
) -> list[StreamingQuery]:
    """One logical stream of valid enriched posts feeding the preview, the metric view and the
    metric topic. The two metric sinks share one query and one persisted batch."""
    posts = enriched_post_stream(envelopes)
    full = valid_posts(decode_posts(envelopes.filter(F.col("topic") == F.lit(ENRICHED_TOPIC))))
    preview = full.select("id", "source", "topic", "sentiment", "confidence", "text")
    q1 = run_append(preview, f"{checkpoint_root}/preview", preview_out, trigger)
    q2 = run_metric_changelog(metric_stream(posts), f"{checkpoint_root}/metrics", changes, log, None, trigger)
    return [q1, q2]


def stop_all_when_any_stops(queries: list[StreamingQuery], poll_seconds: float = 1.0) -> None:
    """Block until one of ``queries`` ends (stopped or failed), then stop the rest, as one
    service would; re-raise the failure if there was one.

    Waits on these queries only, so queries that ended earlier in the session do not count.
    """
    try:
        while all(q.isActive for q in queries):
            for q in queries:
                if q.awaitTermination(poll_seconds):
                    break
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def drain(queries: list[StreamingQuery]) -> None:
    """Wait until every available-now query has read everything and ended.

    When one fails, the others are stopped and the failure is raised again.
    """
    try:
        while active := [q for q in queries if q.isActive]:
            if any(q.exception() is not None for q in queries):
                break
            active[0].awaitTermination(1)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def print_batch(batch: DataFrame, batch_id: int, truncate: bool) -> None:
    """Print the first 20 rows of a micro-batch; only these reach the driver.

    The whole batch is computed, as a stateful one must be to keep the state of all its rows.
    """
    batch.persist()
    try:
        batch.count()
        line = "-" * 43
        print(f"{line}\nBatch: {batch_id}\n{line}")
        batch.show(20, truncate)
    finally:
        batch.unpersist()


def run_console(envelopes: DataFrame, checkpoint_root: str, trigger: Trigger = Trigger()) -> list[StreamingQuery]:
    """New valid posts (append, truncated) and changed metrics (update, untruncated), 20 rows of each micro-batch."""
    full = valid_posts(decode_posts(envelopes.filter(F.col("topic") == F.lit(ENRICHED_TOPIC))))
    preview = full.select("id", "source", "topic", "sentiment", "confidence", "text")
    q1 = _start(
        preview.writeStream.outputMode("append").foreachBatch(lambda batch, i: print_batch(batch, i, True)),
        f"{checkpoint_root}/posts_console",
        trigger,
    )
    with metric_partitions(envelopes.sparkSession):
        q2 = _start(
            metric_stream(enriched_post_stream(envelopes)).writeStream.outputMode("update").foreachBatch(lambda batch, i: print_batch(batch, i, False)),
            f"{checkpoint_root}/metrics_console",
            trigger,
        )
    return [q1, q2]
