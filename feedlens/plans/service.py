"""The whole service run day by day: ingest, enrichment, metrics and report over one shared log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.trends import corrected_metrics
from feedlens.plans.common import table
from feedlens.plans.ingest import PAYLOAD_TABLES, ingest_runs
from feedlens.plans.report import sentiment_dashboard_report
from feedlens.plans.trends import enrichment_backfill, restate_window_metrics
from feedlens.schemas import ENRICHED_TOPIC, METRICS_TOPIC
from feedlens.session import new_run_dir
from feedlens.sources.landing import table_path
from feedlens.sources.topics import Log, transport
from feedlens.streaming.jobs import metric_records

COUNTS = "topic string, source string, sentiment string, records long"


def run_connected_stages(
    spark: SparkSession,
    root: str,
    log: Log | None = None,
    history: str | None = None,
    start: dt.date = dt.date(2024, 5, 6),
    days: int = 7,
    position: dt.datetime | None = None,
) -> DataFrame:
    """Records that each day's run appended, by log topic, source and sentiment.

    In each run, ingest publishes the day's new posts, enrichment publishes what the raw topics hold
    beyond the enriched one, and aggregation publishes the windows whose metrics are new or changed.
    So the log and the history are all the progress there is: a run repeated on the same two appends
    nothing. Each run reads the log from its day on, or from the record time ``position`` if that is
    later. The report's figures over the log are written beside the counts.
    """
    folder = new_run_dir(spark, "service")
    log = log or f"{folder}/log"

    def finish(run: int, posts: DataFrame) -> None:
        raw = posts.withColumns({"topic": F.concat(F.lit("raw."), "source"), "sentiment": F.lit(None).cast("string")})
        since = dt.datetime.combine(start + dt.timedelta(days=run - 1), dt.time(), tzinfo=dt.timezone.utc)
        since = max(since, position or since)
        enriched = enrichment_backfill(spark, root, log, since).withColumn("topic", F.lit(ENRICHED_TOPIC))
        metrics = f"{folder}/metrics/run={run}"
        corrected_metrics(restate_window_metrics(spark, root, f"{since:%Y-%m-%d %H:%M:%S}", log)).write.parquet(metrics)
        changed = spark.read.parquet(metrics)
        transport(log).write(metric_records(changed))
        changed = changed.withColumn("topic", F.lit(METRICS_TOPIC))
        keys = ["topic", "source", "sentiment"]
        appended = raw.select(keys).unionByName(enriched.select(keys)).unionByName(changed.select(keys))
        appended.groupBy(keys).agg(F.count("*").alias("records")).write.parquet(f"{folder}/counts/run={run}")

    payloads = {name: table(spark, root, name) for name in PAYLOAD_TABLES}
    seen = table_path(root, "seen_posts")
    ingest_runs(spark, payloads, seen, folder, start, days, log, history or f"{folder}/history", finish)
    sentiment_dashboard_report(spark, root, show=False, log=log).write.parquet(f"{folder}/report")
    counts = spark.read.schema(f"{COUNTS}, run int").parquet(f"{folder}/counts")
    return counts.select("run", "topic", "source", "sentiment", "records")
