"""Post versions, trends and corrections on small made-up records with written-out results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from feedlens.operators import learned, sketches, trends
from feedlens.plans import ingest, metrics, service
from feedlens.plans import trends as jobs
from feedlens.plans.common import decoded
from feedlens.schemas import ENRICHED_TOPIC, RAW_TOPICS
from feedlens.sources.topics import FileTransport, stream_log
from feedlens.streaming import store
from feedlens.streaming.jobs import drain
from feedlens.streaming.sinks import read_upserted, upsert_by_key

from .helpers import log_frame, utc


def post(id, hour, sentiment="positive", day=6, **more):
    """An enriched record of the given day and hour; all values are made up."""
    value = {"id": id, "source": "s", "sentiment": sentiment, "confidence": 0.5, "text": id, **more}
    return utc(2024, 5, day, hour, 30), value


def log_of(spark, *posts):
    return log_frame(spark, [(ENRICHED_TOPIC, 0, i, ts, value) for i, (ts, value) in enumerate(posts)])


def test_the_store_does_not_depend_on_batches_or_order(spark, tmp_path):
    log, folder = str(tmp_path / "log"), str(tmp_path / "store")
    rounds = [[post("a", 7, "negative"), post("b", 1)], [post("a", 5), post("b", 2, "negative"), post(None, 3)]]
    assert store.read_posts(spark, folder).count() == 0
    for posts in rounds:
        FileTransport(log).write(log_of(spark, *posts).select("topic", "value", "timestamp"))
        drain([store.run_post_store(stream_log(spark, log, [ENRICHED_TOPIC]), folder)])
    found = store.read_posts(spark, folder)
    assert sorted((r.id, r.sentiment, r.ingest_ts.hour) for r in found.collect()) == [("a", "negative", 7), ("b", "negative", 2)]
    assert [r.reason for r in spark.read.parquet(f"{folder}/quarantine").collect()] == ["missing_id"]


def test_a_compacted_store_needs_no_earlier_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "COMPACT_AFTER", 2)
    log, folder = str(tmp_path / "log"), str(tmp_path / "store")
    for hour, id in enumerate("abac", 1):
        FileTransport(log).write(log_of(spark, post(id, hour)).select("topic", "value", "timestamp"))
        drain([store.run_post_store(stream_log(spark, log, [ENRICHED_TOPIC]), folder)])
        if hour == 3:
            for file in (tmp_path / "store" / "posts").glob("batch_id=[01]/*.parquet"):
                file.write_bytes(b"no Parquet file any more")
    assert sorted((r.id, r.ingest_ts.hour) for r in store.read_posts(spark, folder).collect()) == [("a", 3), ("b", 2), ("c", 4)]


def test_lag_counts_first_records_and_never_below_zero(spark):
    raw = [("s", i, utc(2024, 5, 6, 1, i)) for i in range(4)] + [("s", 0, utc(2024, 5, 6, 3)), (None, 9, utc(2024, 5, 6))]
    done = [("s", 0, utc(2024, 5, 6, 1, 1)), ("s", 0, utc(2024, 5, 6, 5)), ("s", 1, utc(2024, 5, 6)), ("s", 2, utc(2024, 5, 6, 1, 4))]
    frames = (spark.createDataFrame(rows, "source string, id int, ingest_ts timestamp") for rows in (raw, done))
    found = [tuple(r)[2:] for r in trends.enrichment_lag(*frames).collect()]
    assert found == [(4, 3, 1, 60.0, 120.0, 120.0)]


def test_comparison_and_correction_of_metrics(spark):
    schema = "window_start string, source string, sentiment string, post_count long, avg_confidence double"
    start = "2024-05-06 00:05:00"
    old = [(start, "a", None, 1, 0.5), (start, "b", "x", 2, 0.5), (start, "c", "x", 2, None), (start, "d", "x", 3, 0.1)]
    new = [(start, "a", None, 1, 0.5000001), (start, "b", "x", 3, 0.5), (start, "c", "x", 2, 0.5), (start, "e", "x", 1, None)]
    compared = trends.compare_metrics(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema))
    assert {r.source: r.status for r in compared.collect()} == {"a": "equal", "b": "changed", "c": "changed", "d": "removed", "e": "added"}
    fixed = {r.source: (r.window_end, r.post_count) for r in trends.corrected_metrics(compared).collect()}
    assert fixed == {s: ("2024-05-06 00:10:00", n) for s, n in {"b": 3, "c": 2, "d": 0, "e": 1}.items()}


def test_a_later_start_only_leaves_out_earlier_windows(spark, small, tmp_path):
    start, stored = "2024-05-09 12:00:00", str(tmp_path / "stored")
    every = {tuple(r) for r in jobs.restate_window_metrics(spark, small).collect()}
    later = {tuple(r) for r in jobs.restate_window_metrics(spark, small, start, stored=stored).collect()}
    assert later == {r for r in every if r[0] >= start} and len(later) < len(every)
    assert read_upserted(spark, stored).count() == sum(r[-1] != "removed" for r in later)
    assert sum(r[5] or 0 for r in every) == metrics.valid_post_filter(spark, small).count()


def test_stored_metrics_become_what_was_recomputed(spark, small, tmp_path):
    stored, start = str(tmp_path / "stored"), "2024-05-09 00:00:00"
    key, day = ["window_start", "source", "sentiment"], F.substring("window_start", 1, 10)
    right = metrics.windowed_sentiment(spark, small)
    # Made-up faults: every count is wrong, one late window has lost its posts, one of them on a day of its own.
    wrong = right.withColumn("post_count", F.col("post_count") + 5)
    gone = [("2024-05-10 00:00:00", "2024-05-10 00:05:00", "none", "x", 3, 0.5), ("2024-06-01 00:00:00", "2024-06-01 00:05:00", "none", "x", 3, 0.5)]
    upsert_by_key(spark, stored, wrong.unionByName(spark.createDataFrame(gone, right.schema)), 0, key, day, "first")
    rows = lambda df: {tuple(r[:5]) for r in df.collect()}
    want = rows(wrong.where(F.col("window_start") < start)) | rows(right.where(F.col("window_start") >= start))
    for _ in range(2):
        jobs.restate_window_metrics(spark, small, start, stored=stored)
        assert rows(read_upserted(spark, stored).select(right.columns)) == want


def test_restating_reads_from_a_time_or_from_offsets(spark, small):
    start = "2024-05-09 12:00:00"
    want = {tuple(r) for r in jobs.restate_window_metrics(spark, small, start).collect()}
    posts = metrics.topic_replay_scan(spark, small).where((F.col("topic") == ENRICHED_TOPIC) & (F.col("timestamp") >= F.to_timestamp(F.lit(f"{start}+00:00"))))
    offsets = {ENRICHED_TOPIC: {r[0]: r[1] for r in posts.groupBy("partition").agg(F.min("offset")).collect()}}
    assert min(offsets[ENRICHED_TOPIC].values()) > 0
    for position in (offsets, utc(2024, 5, 8)):
        assert {tuple(r) for r in jobs.restate_window_metrics(spark, small, start, position=position).collect()} == want
    with pytest.raises(ValueError):
        jobs.restate_window_metrics(spark, small, position=offsets)


def test_authors_of_any_days_come_from_daily_summaries(spark, small, tmp_path):
    posts = decoded(spark, small, RAW_TOPICS).where("id is not null and source is not null and author <> ''")
    names = {}
    for row in posts.select("source", "author", trends.utc_day(F.col("ingest_ts")).alias("day")).collect():
        names.setdefault((row.source, row.day), set()).add(row.author)
    stored = str(tmp_path / "reach")
    for _ in range(2):  # the second run reads the last day again
        found = {(r.source, r.day): r[2:] for r in jobs.author_reach(spark, small, stored=stored).collect()}
        assert found.keys() == names.keys()
        for (source, day), counts in found.items():
            for days, count in zip((1, 7, 30), counts):
                want = len(set().union(*(names.get((source, day - dt.timedelta(days=i)), set()) for i in range(days))))
                assert abs(count - want) <= 0.05 * want
    week = sketches.read_days(spark, f"{stored}/authors", "source string")
    total = sketches.distinct_between(week, [], dt.date(2024, 5, 7), dt.date(2024, 5, 9)).first()[0]
    want = len({a for (_, day), authors in names.items() if dt.date(2024, 5, 7) <= day <= dt.date(2024, 5, 9) for a in authors})
    assert abs(total - want) <= 0.05 * want


def test_a_telling_word_decides_and_a_stored_model_repeats_its_labels(spark, small):
    texts = [(f"word{i} {'good' if i % 2 else 'bad'} thing{i % 7}", "positive" if i % 2 else "negative") for i in range(400)]
    rows = learned.training_rows(spark.createDataFrame(texts, "text string, sentiment string"))
    model = learned.learn_sentiment(rows)
    assert learned.held_out_accuracy(rows, model).first().accuracy > 0.95
    found = learned.label_posts(spark.createDataFrame([("good news",), ("bad news",)], "text string"), model).collect()
    assert [r.sentiment for r in found] == ["positive", "negative"] and all(0.5 < r.confidence <= 1 for r in found)
    assert learned.learn_sentiment(rows.where("label = 1")) is None


def test_connected_stages_repeat_without_appending(spark, small, tmp_path):
    log, seen = str(tmp_path / "log"), str(tmp_path / "seen")
    first = service.run_connected_stages(spark, small, log, seen).groupBy("topic").agg(F.sum("records")).collect()
    counts = dict(map(tuple, first))
    metrics_once = ingest.payloads_to_window_metrics(spark, small)
    assert counts["analytics.sentiment"] == metrics_once.count()
    assert counts[ENRICHED_TOPIC] == metrics_once.agg(F.sum("post_count")).first()[0]
    assert sum(n for topic, n in counts.items() if topic.startswith("raw.")) == ingest.incremental_poll_ingest(spark, small).count()
    again = service.run_connected_stages(spark, small, log, seen, days=2)
    assert again.count() == 0
    assert jobs.enrichment_backfill(spark, small, log=log).count() == 0
