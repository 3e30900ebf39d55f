"""Streaming jobs over the landed message log, run until they have read all of it.

Each job reads the log as a file stream, keeps its checkpoint and outputs in a fresh folder
under ``spark.checkpoint.dir``, and returns its final result as a batch DataFrame read from
what the stream wrote. The same functions run continuously with a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.plans.common import log_path
from feedlens.plans.enrichment import gazetteer, lexicon_scorer
from feedlens.plans.metrics import post_preview
from feedlens.schemas import ENRICHED_TOPIC, METRIC_FIELDS, METRIC_KEY, POST_FIELDS, RAW_TOPICS, WINDOW_METRIC
from feedlens.session import new_run_dir
from feedlens.sources.topics import Log, read_log, stream_log
from feedlens.streaming import jobs, trending
from feedlens.streaming.sinks import last_per_key, read_batches, read_upserted

ENVELOPE_COLUMNS = ("topic", "partition", "offset", "timestamp", "value")


def final_metrics(spark: SparkSession, changes: str) -> DataFrame:
    """The last update of every (window, source, label) of a changelog folder."""
    return last_per_key(read_batches(spark, changes), METRIC_KEY).select(*METRIC_FIELDS)


def _followed(
    spark: SparkSession, log: str | DataFrame, topics: Sequence[str], max_files_per_trigger: int | None = None
) -> DataFrame:
    """The stream ``log`` itself, or one that follows the file log in the folder ``log``."""
    return log if isinstance(log, DataFrame) else stream_log(spark, log, topics, max_files_per_trigger)


def run_windowed_metrics(
    spark: SparkSession,
    log: str | DataFrame,
    folder: str,
    max_files_per_trigger: int | None = None,
    upsert: bool = False,
    out_log: Log | None = None,
) -> DataFrame:
    """Window metrics of the enriched topic of ``log`` as a stream, resumable from ``folder``.

    ``log`` is the folder of a file log or a stream of records, such as ``KafkaTransport.read_stream``
    gives from any starting position. Publishes the changed rows (analytics.sentiment) to the log
    ``out_log``, a file log or a broker, which is ``folder/log`` unless given, keeps them by batch in
    ``folder/changes`` and, with ``upsert``, merges them into the table ``folder/metrics``.
    Running again on the same folder continues from the checkpoint.
    """
    env = _followed(spark, log, [ENRICHED_TOPIC], max_files_per_trigger)
    q = jobs.run_metric_changelog(
        jobs.metric_stream(jobs.enriched_post_stream(env)),
        f"{folder}/checkpoint",
        f"{folder}/changes",
        log=out_log or f"{folder}/log",
        table=f"{folder}/metrics" if upsert else None,
    )
    jobs.drain([q])
    return final_metrics(spark, f"{folder}/changes")


def stream_windowed_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Window metrics over the enriched topic read as a stream with a 2-minute watermark."""
    return run_windowed_metrics(spark, log_path(root), new_run_dir(spark, "stream-metrics"))


def metrics_changelog_sink(spark: SparkSession, root: str) -> DataFrame:
    """The keyless JSON records the metric stream published on analytics.sentiment."""
    folder = new_run_dir(spark, "metrics-changelog")
    run_windowed_metrics(spark, log_path(root), folder)
    return read_log(spark, f"{folder}/log")


def window_metrics_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The stored metrics table after upserting every micro-batch of changed windows."""
    folder = new_run_dir(spark, "metrics-upsert")
    run_windowed_metrics(spark, log_path(root), folder, upsert=True)
    stored = read_upserted(spark, f"{folder}/metrics")
    return spark.createDataFrame([], WINDOW_METRIC) if stored is None else stored.select(*METRIC_FIELDS)


def stream_fused_sentiment_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Enrichment and window metrics fused in one stream over the raw topics."""
    folder = new_run_dir(spark, "fused-metrics")
    raw = jobs.raw_post_stream(stream_log(spark, log_path(root), RAW_TOPICS), RAW_TOPICS)
    metrics = jobs.fused_metric_stream(raw, lexicon_scorer(spark, root), gazetteer(spark, root))
    q = jobs.run_metric_changelog(metrics, f"{folder}/checkpoint", f"{folder}/changes", log=f"{folder}/log")
    jobs.drain([q])
    return final_metrics(spark, f"{folder}/changes")


def stream_enrich_posts(spark: SparkSession, root: str) -> DataFrame:
    """Enrichment over the raw topics as a stream, each post published once to enriched.nlp."""
    folder = new_run_dir(spark, "stream-enrich")
    raw = jobs.raw_post_stream(stream_log(spark, log_path(root), RAW_TOPICS), RAW_TOPICS)
    q = jobs.run_enrichment(
        raw, lexicon_scorer(spark, root), gazetteer(spark, root), f"{folder}/checkpoint", f"{folder}/enriched", f"{folder}/log"
    )
    jobs.drain([q])
    return read_batches(spark, f"{folder}/enriched").drop("batch_id")


def stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Each raw (source, id) once over the raw topics read as a stream."""
    folder = new_run_dir(spark, "stream-dedup")
    raw = jobs.raw_post_stream(stream_log(spark, log_path(root), RAW_TOPICS), RAW_TOPICS)
    jobs.drain([jobs.run_append(jobs.dedup_stream(raw), f"{folder}/checkpoint", f"{folder}/posts")])
    return spark.read.parquet(f"{folder}/posts").select(*POST_FIELDS)


def stream_dedup_bounded_state(spark: SparkSession, root: str) -> DataFrame:
    """Raw posts deduplicated with state that expires two hours after the record time."""
    folder = new_run_dir(spark, "stream-dedup-bounded")
    raw = jobs.raw_post_stream(stream_log(spark, log_path(root), RAW_TOPICS), RAW_TOPICS)
    jobs.drain([jobs.run_append(jobs.bounded_dedup_stream(raw), f"{folder}/checkpoint", f"{folder}/posts")])
    return spark.read.parquet(f"{folder}/posts")


def topic_stream_source(spark: SparkSession, root: str, log: DataFrame | None = None) -> DataFrame:
    """Every record of the three raw topics, followed as a stream from the first record.

    With ``log``, a stream of records, it starts where that stream does.
    """
    folder = new_run_dir(spark, "raw-follow")
    env = _followed(spark, log_path(root) if log is None else log, RAW_TOPICS)
    jobs.drain([jobs.run_append(env, f"{folder}/checkpoint", f"{folder}/records")])
    return spark.read.parquet(f"{folder}/records").select(*ENVELOPE_COLUMNS)


def stream_trending_entities(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The entities named by most posts in each hour, ranked anew every five minutes as posts arrive.

    Running again on the same ``folder`` continues where the last run stopped.
    """
    folder = folder or new_run_dir(spark, "trending")
    jobs.drain([trending.run_trending(stream_log(spark, log_path(root), [ENRICHED_TOPIC]), folder)])
    return trending.read_trending(spark, folder)


def stream_report_totals(spark: SparkSession, root: str) -> DataFrame:
    """The report's three totals kept live over the enriched topic; the final update."""
    folder = new_run_dir(spark, "report-totals")
    env = stream_log(spark, log_path(root), [ENRICHED_TOPIC])
    jobs.drain([jobs.run_totals(jobs.report_totals_stream(env), f"{folder}/checkpoint", f"{folder}/totals")])
    totals = read_batches(spark, f"{folder}/totals")
    last = totals.agg(F.max("batch_id").alias("b"))
    return totals.join(last, totals["batch_id"] == last["b"]).select("events", "sources", "labels")


def stream_fan_out(spark: SparkSession, root: str) -> DataFrame:
    """One enriched stream feeding the preview, the metric view and the metric topic."""
    folder = new_run_dir(spark, "fan-out")
    env = stream_log(spark, log_path(root), [ENRICHED_TOPIC])
    qs = jobs.run_fan_out(env, f"{folder}/checkpoint", f"{folder}/preview", f"{folder}/changes", f"{folder}/log")
    jobs.drain(qs)
    return final_metrics(spark, f"{folder}/changes")


def console_sinks(spark: SparkSession, root: str) -> DataFrame:
    """Print new valid posts and changed metrics as the stream runs; returns the posts shown."""
    folder = new_run_dir(spark, "console")
    jobs.drain(jobs.run_console(stream_log(spark, log_path(root), [ENRICHED_TOPIC]), folder))
    return post_preview(spark, root)


def stream_ingest_posts(spark: SparkSession, root: str) -> DataFrame:
    """The payload tables read as streams; each new post published once per (source, id)."""
    from feedlens.plans.common import table
    from feedlens.sources.landing import stream_table
    from feedlens.streaming.ingest import ingest_available

    folder = new_run_dir(spark, "stream-ingest")
    names = ("story_listings", "story_items", "headline_pages", "video_searches", "comment_pages")
    streams = {n: stream_table(spark, root, n) for n in names}
    return ingest_available(spark, streams, table(spark, root, "seen_posts"), folder)


def serve_metrics(
    spark: SparkSession,
    log: str | DataFrame,
    folder: str,
    trigger: jobs.Trigger = jobs.Trigger(available_now=False),
    out_log: Log | None = None,
) -> None:
    """The window-metric service: follow the enriched topic of ``log`` and keep the post
    preview (console and table), the metric view and the metrics topic current, until any
    of its queries stops; then stop the rest. Restarting on ``folder`` resumes every query. Metrics
    are published to ``out_log``, a file log or a broker, or else to ``folder/log``.
    """
    env = _followed(spark, log, [ENRICHED_TOPIC])
    queries = jobs.run_fan_out(env, f"{folder}/checkpoint", f"{folder}/preview", f"{folder}/changes", out_log or f"{folder}/log", trigger)
    queries += jobs.run_console(env, f"{folder}/console", trigger)
    jobs.stop_all_when_any_stops(queries)
