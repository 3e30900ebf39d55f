"""Streaming window metrics: watermark behaviour over several micro-batches and restarts."""

from __future__ import annotations

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from feedlens.plans.streams import final_metrics, run_windowed_metrics
from feedlens.sources.topics import stream_log
from feedlens.streaming import jobs
from feedlens.streaming.sinks import read_batches

from .helpers import log_frame, utc


def _record(offset, ts):
    value = {"id": str(offset), "source": "s", "sentiment": "positive", "confidence": 0.5}
    return ("enriched.nlp", 0, offset, ts, value)


# Row times of each micro-batch on 2024-01-01 UTC; the window is 5 minutes, the watermark 2.
BATCHES = [
    [(0, 1, 0), (0, 4, 59)],
    [(0, 5, 0), (0, 8, 0)],
    [(0, 2, 0)],
    [(0, 3, 0), (0, 5, 30)],
    [(0, 20, 0)],
]
# What each batch emits: window start -> running count.
EMITTED = [
    {"2024-01-01 00:00:00": 2},
    {"2024-01-01 00:05:00": 2},
    {"2024-01-01 00:00:00": 3},
    {"2024-01-01 00:05:00": 3},
    {"2024-01-01 00:20:00": 1},
]


def _land(spark, landing, index, batch, first_offset):
    recs = [_record(first_offset + i, utc(2024, 1, 1, *hms)) for i, hms in enumerate(batch)]
    log_frame(spark, recs).coalesce(1).write.parquet(f"{landing}/part{index:04d}")


def test_watermark_sequence(spark):
    landing = tempfile.mkdtemp(prefix="run-")
    folder = tempfile.mkdtemp(prefix="run-")
    off = 0
    for i, b in enumerate(BATCHES):
        _land(spark, landing, i, b, off)
        off += len(b)
    final = run_windowed_metrics(spark, f"{landing}/part*/*.parquet", f"{folder}/m", max_files_per_trigger=1)
    changes = read_batches(spark, f"{folder}/m/changes").collect()
    by_batch = {}
    for r in changes:
        by_batch.setdefault(r["batch_id"], {})[r["window_start"]] = r["post_count"]
    emitted = [by_batch[b] for b in sorted(by_batch) if by_batch[b]]
    assert emitted == EMITTED
    assert {r["window_start"]: r["post_count"] for r in final.collect()} == {
        "2024-01-01 00:00:00": 3,
        "2024-01-01 00:05:00": 3,
        "2024-01-01 00:20:00": 1,
    }


def test_restart_resumes_state_and_emits_nothing_new(spark):
    landing = tempfile.mkdtemp(prefix="run-")
    folder = tempfile.mkdtemp(prefix="run-")
    _land(spark, landing, 0, BATCHES[0], 0)
    _land(spark, landing, 1, BATCHES[1], 2)
    path = f"{landing}/part*/*.parquet"
    run_windowed_metrics(spark, path, f"{folder}/m")
    _land(spark, landing, 2, BATCHES[3], 10)
    after = {r["window_start"]: r["post_count"] for r in run_windowed_metrics(spark, path, f"{folder}/m").collect()}
    assert after["2024-01-01 00:05:00"] == 3
    assert after["2024-01-01 00:00:00"] == 2
    n_batches = read_batches(spark, f"{folder}/m/changes").select("batch_id").distinct().count()
    run_windowed_metrics(spark, path, f"{folder}/m")
    assert read_batches(spark, f"{folder}/m/changes").select("batch_id").distinct().count() == n_batches


def test_upserted_table_equals_last_updates(spark):
    from feedlens.streaming.sinks import read_upserted

    landing = tempfile.mkdtemp(prefix="run-")
    folder = tempfile.mkdtemp(prefix="run-")
    off = 0
    for i, b in enumerate(BATCHES):
        _land(spark, landing, i, b, off)
        off += len(b)
    final = run_windowed_metrics(spark, f"{landing}/part*/*.parquet", f"{folder}/m", max_files_per_trigger=1, upsert=True)
    table = read_upserted(spark, f"{folder}/m/metrics")
    assert sorted(map(tuple, table.select(*final.columns).collect())) == sorted(map(tuple, final.collect()))


def test_streamed_ingest_equals_batch_ingest(spark, small):
    """Payloads landed one UTC day per file and read one file per micro-batch."""
    import datetime as dt

    from pyspark.sql import functions as F

    from feedlens.plans import ingest as pi
    from feedlens.sources.landing import read_table
    from feedlens.schemas import TABLES
    from feedlens.streaming.ingest import ingest_available

    from .oracle import rows_of, same_rows

    landing = tempfile.mkdtemp(prefix="run-")
    folder = tempfile.mkdtemp(prefix="run-")
    names = ("story_listings", "story_items", "headline_pages", "video_searches", "comment_pages")
    for n in names:
        df = read_table(spark, small, n)
        for d in range(7):
            lo = dt.datetime(2024, 5, 6 + d, tzinfo=dt.timezone.utc)
            hi = lo + dt.timedelta(days=1)
            part = df.filter((F.col("polled_at") >= F.lit(lo)) & (F.col("polled_at") < F.lit(hi)))
            part.coalesce(1).write.parquet(f"{landing}/{n}/part{d}")
    streams = {
        n: spark.readStream.schema(TABLES[n]).option("maxFilesPerTrigger", "1").parquet(f"{landing}/{n}/part*/*.parquet")
        for n in names
    }
    seen = read_table(spark, small, "seen_posts")
    got = rows_of(ingest_available(spark, streams, seen, folder))
    keys = [(r[1], r[0]) for r in got]
    assert len(keys) == len(set(keys))
    assert same_rows(got, rows_of(pi.unseen_posts_anti_join(spark, small)))


def test_follow_survives_files_lost_to_retention(spark):
    import os
    import shutil

    from feedlens.sources.topics import stream_log
    from feedlens.streaming import jobs

    landing = tempfile.mkdtemp(prefix="run-")
    folder = tempfile.mkdtemp(prefix="run-")
    for i, b in enumerate(BATCHES[:2]):
        _land(spark, landing, i, b, 10 * i)
    path = f"{landing}/part*/*.parquet"
    jobs.drain([jobs.run_append(stream_log(spark, path), f"{folder}/ckpt", f"{folder}/out")])
    # the folder removed here is one this test created and the stream has already read
    shutil.rmtree(os.path.join(landing, "part0000"))
    _land(spark, landing, 2, BATCHES[4], 50)
    jobs.drain([jobs.run_append(stream_log(spark, path), f"{folder}/ckpt", f"{folder}/out")])
    offsets = sorted(r["offset"] for r in spark.read.parquet(f"{folder}/out").collect())
    assert offsets == [0, 1, 10, 11, 50]


def test_fan_out_stops_all_when_one_stops(spark):
    import threading

    from feedlens.sources.topics import stream_log
    from feedlens.streaming import jobs

    landing = tempfile.mkdtemp(prefix="run-")
    folder = tempfile.mkdtemp(prefix="run-")
    _land(spark, landing, 0, BATCHES[0], 0)
    env = stream_log(spark, f"{landing}/part*/*.parquet")
    running = jobs.Trigger(available_now=False, interval="1 second")
    qs = jobs.run_fan_out(env, f"{folder}/ckpt", f"{folder}/preview", f"{folder}/changes", f"{folder}/log", running)
    stopper = threading.Timer(5.0, qs[0].stop)
    stopper.start()
    jobs.stop_all_when_any_stops(qs, poll_seconds=0.5)
    stopper.join()
    assert not any(q.isActive for q in qs)


def test_streamed_ingest_survives_a_restart(spark, small):
    """Three days landed, a run, a stop; the other four days landed and the run restarted."""
    import datetime as dt

    from pyspark.sql import functions as F

    from feedlens.plans import ingest as pi
    from feedlens.schemas import TABLES
    from feedlens.sources.landing import read_table
    from feedlens.streaming.ingest import ingest_available

    from .oracle import rows_of, same_rows

    landing = tempfile.mkdtemp(prefix="run-")
    folder = tempfile.mkdtemp(prefix="run-")
    names = ("story_listings", "story_items", "headline_pages", "video_searches", "comment_pages")

    def land(days):
        for n in names:
            df = read_table(spark, small, n)
            for d in days:
                lo = dt.datetime(2024, 5, 6 + d, tzinfo=dt.timezone.utc)
                part = df.filter((F.col("polled_at") >= F.lit(lo)) & (F.col("polled_at") < F.lit(lo + dt.timedelta(days=1))))
                part.coalesce(1).write.parquet(f"{landing}/{n}/part{d}")

    def run():
        streams = {
            n: spark.readStream.schema(TABLES[n]).option("maxFilesPerTrigger", "1").parquet(f"{landing}/{n}/part*/*.parquet")
            for n in names
        }
        return ingest_available(spark, streams, read_table(spark, small, "seen_posts"), folder)

    land(range(3))
    run()
    land(range(3, 7))
    got = rows_of(run())
    keys = [(r[1], r[0]) for r in got]
    assert len(keys) == len(set(keys))
    assert same_rows(got, rows_of(pi.unseen_posts_anti_join(spark, small)))


def test_bounded_dedup_readmits_after_expiry(spark):
    from feedlens.sources.topics import stream_log
    from feedlens.streaming import jobs

    landing = tempfile.mkdtemp(prefix="run-")
    folder = tempfile.mkdtemp(prefix="run-")

    def raw(offset, post_id, hour, minute=0):
        return ("raw.hackernews", 0, offset, utc(2024, 1, 1, hour, minute), {"id": post_id, "source": "hackernews", "text": "t"})

    # a duplicate within two hours is dropped; the state of "a" expires once the watermark
    # passes 02:00 and is evicted at the end of that micro-batch, so "a" returns after it
    batches = [
        [raw(0, "a", 0), raw(1, "b", 0)],
        [raw(2, "a", 0, 30)],
        [raw(3, "c", 5)],
        [raw(4, "d", 5, 5)],
        [raw(5, "a", 5, 10)],
    ]
    for i, b in enumerate(batches):
        log_frame(spark, b).coalesce(1).write.parquet(f"{landing}/part{i}")
    stream = jobs.raw_post_stream(stream_log(spark, f"{landing}/part*/*.parquet", max_files_per_trigger=1), ["raw.hackernews"])
    jobs.drain([jobs.run_append(jobs.bounded_dedup_stream(stream, "2 hours"), f"{folder}/ckpt", f"{folder}/out")])
    ids = sorted(r["id"] for r in spark.read.parquet(f"{folder}/out").collect())
    assert ids == ["a", "a", "b", "c", "d"]


def test_spark_counts_what_the_watermark_drops(spark):
    landing, folder = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    for i, batch in enumerate(BATCHES):
        _land(spark, landing, i, batch, 10 * i)
    posts = jobs.enriched_post_stream(stream_log(spark, f"{landing}/part*/*.parquet", max_files_per_trigger=1))
    query = jobs.run_metric_changelog(jobs.metric_stream(posts), f"{folder}/checkpoint", f"{folder}/changes")
    query.awaitTermination()
    streamed = final_metrics(spark, f"{folder}/changes").agg(F.sum("post_count")).first()[0]
    assert jobs.dropped_as_late(query) == sum(map(len, BATCHES)) - streamed == 1


def test_open_windows_in_the_state_equal_the_published_ones(spark):
    landing, folder = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    for i, batch in enumerate(BATCHES[:4]):
        _land(spark, landing, i, batch, 10 * i)
        # Every run but the first restarts from the checkpoint.
        published = run_windowed_metrics(spark, f"{landing}/part*/*.parquet", folder)
    columns = ["window_start", "source", "sentiment", "post_count"]
    kept = {tuple(r) for r in jobs.open_windows(spark, f"{folder}/checkpoint").select(columns).collect()}
    closed = "2024-01-01 00:00:00"
    assert kept == {tuple(r) for r in published.select(columns).where(F.col("window_start") > closed).collect()} != set()


def test_state_partitions_do_not_grow_with_those_of_batch_jobs(spark):
    landing, folder = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    try:
        for i, (setting, kept) in enumerate([(40, jobs.METRIC_PARTITIONS), (3, 3)]):
            spark.conf.set(key, str(setting))
            _land(spark, f"{landing}/{i}", 0, BATCHES[0], 0)
            metrics = run_windowed_metrics(spark, f"{landing}/{i}/part*/*.parquet", f"{folder}/{i}")
            assert {r["window_start"]: r["post_count"] for r in metrics.collect()} == EMITTED[0]
            assert len([p for p in Path(folder, str(i), "checkpoint/state/0").iterdir() if p.name.isdigit()]) == kept
            assert spark.conf.get(key) == str(setting)
    finally:
        spark.conf.set(key, before)
