"""Streams read as one micro-batch equal their batch forms, on the odd tables (nulls, repeated
rows and keys); the compacted dedup path equals the plain one."""

from __future__ import annotations

import re

from pyspark.sql import functions as F
from feedlens.operators import ingest as ing
from feedlens.plans import ingest as pi
from feedlens.plans import metrics as pm
from feedlens.plans import streams as ps
from feedlens.plans.common import decoded, envelopes
from feedlens.schemas import ENRICHED_TOPIC, POST_FIELDS, RAW_TOPICS

from .oracle import rows_of, same_rows


def test_stream_metrics_equal_batch(spark, odd):
    assert same_rows(rows_of(ps.stream_windowed_sentiment(spark, odd)), rows_of(pm.windowed_sentiment(spark, odd)))
    assert same_rows(rows_of(ps.window_metrics_upsert(spark, odd)), rows_of(pm.windowed_sentiment(spark, odd)))
    assert same_rows(rows_of(ps.stream_fan_out(spark, odd)), rows_of(pm.windowed_sentiment(spark, odd)))


def test_raw_follow_and_totals(spark, odd):
    assert same_rows(rows_of(ps.topic_stream_source(spark, odd)), rows_of(envelopes(spark, odd, RAW_TOPICS)))
    totals = ps.stream_report_totals(spark, odd).first()
    recs = pm.all_posts_sentiment_summary(spark, odd)
    assert totals["events"] == sum(r["count"] for r in recs.collect())
    objects = decoded(spark, odd, [ENRICHED_TOPIC], keep_flag=True, fields=["source", "sentiment"]).filter("is_object")
    assert totals["sources"] == objects.agg(F.count_distinct("source")).first()[0]
    assert totals["labels"] == objects.agg(F.count_distinct("sentiment")).first()[0]


def test_compacted_dedup_equals_plain(spark, odd):
    t = pi._tables(spark, odd)
    for compact_on, plain in (
        (ing.story_candidates(t["story_listings"], t["story_items"]),
         ing.story_candidates(t["story_listings"], t["story_items"], compact=False)),
        (ing.comment_candidates(t["video_searches"], t["comment_pages"]),
         ing.comment_candidates(t["video_searches"], t["comment_pages"], compact=False)),
    ):
        a = ing.first_seen(compact_on).select(*POST_FIELDS, "polled_at")
        b = ing.first_seen(plain).select(*POST_FIELDS, "polled_at")
        assert same_rows(rows_of(a), rows_of(b))


def test_in_order_replay_over_many_batches_equals_batch(spark, medium):
    """The enriched log landed in six time-ordered parts and read one part per micro-batch:
    with in-order input no window closes before its records arrive, so the last update per
    key equals the batch result."""
    import tempfile

    from feedlens.plans.streams import run_windowed_metrics

    landing = tempfile.mkdtemp(prefix="run-")
    folder = tempfile.mkdtemp(prefix="run-")
    env = envelopes(spark, medium, [ENRICHED_TOPIC])
    bounds = env.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")).first()
    span = (bounds["hi"] - bounds["lo"]) / 6
    for i in range(6):
        lo = bounds["lo"] + span * i
        part = env.filter(F.col("timestamp") >= F.lit(lo))
        if i < 5:
            part = part.filter(F.col("timestamp") < F.lit(lo + span))
        part.coalesce(1).write.parquet(f"{landing}/part{i}")
    streamed = run_windowed_metrics(spark, f"{landing}/part*/*.parquet", f"{folder}/m", max_files_per_trigger=1)
    batches = spark.read.parquet(f"{folder}/m/changes").select("batch_id").distinct().count()
    assert batches >= 6
    assert same_rows(rows_of(streamed), rows_of(pm.windowed_sentiment(spark, medium)))


def test_live_totals_continue_after_a_restart(spark, odd):
    import tempfile

    from feedlens.sources.topics import stream_log
    from feedlens.streaming import jobs
    from feedlens.streaming.sinks import read_batches

    landing = tempfile.mkdtemp(prefix="run-")
    folder = tempfile.mkdtemp(prefix="run-")
    env = envelopes(spark, odd, [ENRICHED_TOPIC])
    mid = env.agg(F.percentile_approx("offset", 0.5)).first()[0]
    env.filter(F.col("offset") <= F.lit(mid)).coalesce(1).write.parquet(f"{landing}/part0")
    path = f"{landing}/part*/*.parquet"

    def run():
        totals = jobs.report_totals_stream(stream_log(spark, path, [ENRICHED_TOPIC]))
        jobs.drain([jobs.run_totals(totals, f"{folder}/ckpt", f"{folder}/totals")])

    run()
    env.filter(F.col("offset") > F.lit(mid)).coalesce(1).write.parquet(f"{landing}/part1")
    run()
    batches = read_batches(spark, f"{folder}/totals")
    last = batches.orderBy(F.col("batch_id").desc()).first()
    exact = sum(r["count"] for r in pm.all_posts_sentiment_summary(spark, odd).collect())
    assert last["events"] == exact
