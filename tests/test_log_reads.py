"""Reading only what is needed of a log, publishing once, and logs kept by a broker.

No broker runs here: the tests look at the options and records that one would get.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from feedlens.plans import ingest, publish, report
from feedlens.plans.common import log_path, table
from feedlens.plans.streams import run_windowed_metrics
from feedlens.schemas import ENRICHED_TOPIC, METRICS_TOPIC, RAW_TOPICS
from feedlens.sources import topics
from feedlens.sources.landing import stream_table
from feedlens.sources.topics import FileTransport, KafkaTransport
from feedlens.streaming.ingest import ingest_available

from .helpers import utc


def posts(spark, minutes):
    """Enriched records made up for the test, one per minute of ``minutes``."""
    rows = [(ENRICHED_TOPIC, json.dumps({"id": str(i), "source": "s"}), utc(2024, 5, 6, i // 60, i % 60)) for i in minutes]
    return spark.createDataFrame(rows, "topic string, value string, timestamp timestamp").coalesce(1)


def test_the_report_reads_only_the_newest_segments(spark, tmp_path):
    log = FileTransport(str(tmp_path / "log"))
    for i in range(12):
        log.write(posts(spark, range(i * 60, i * 60 + 60)))
    want = sorted(r.id for r in report.recent_buffer(spark, "", log).collect())
    assert want == sorted(str(i) for i in range(520, 720))
    old = sorted((tmp_path / "log").glob("topic=*/writer=*/segment=[0-5]/*.parquet"))
    assert len(old) == 6
    for file in old:
        file.write_bytes(b"no Parquet file any more")
    assert sorted(r.id for r in report.recent_buffer(spark, "", log).collect()) == want
    with pytest.raises(Exception):
        log.read(spark, [ENRICHED_TOPIC]).agg(F.max("value")).collect()


def test_a_read_from_a_time_on_opens_no_older_segment(spark, tmp_path):
    log = FileTransport(str(tmp_path / "log"))
    for i in range(4):
        log.write(posts(spark, range(i * 60, i * 60 + 60)))
    start = dt.datetime(2024, 5, 6, 2, 59, tzinfo=dt.timezone.utc)
    want = sorted(r.value for r in log.read(spark, [ENRICHED_TOPIC], start).collect())
    assert len(want) == 61
    # Damaged on purpose: these segments end before the read begins.
    for file in (tmp_path / "log").glob("topic=*/writer=*/segment=[01]/*.parquet"):
        file.write_bytes(b"no Parquet file any more")
    assert sorted(r.value for r in log.read(spark, [ENRICHED_TOPIC], start).collect()) == want


def test_late_records_in_old_segments_count(spark, tmp_path):
    log = FileTransport(str(tmp_path / "log"))
    log.write(posts(spark, [1000, 5]))
    for i in range(8):
        log.write(posts(spark, range(i * 100, i * 100 + 100)))
    want = sorted(str(i) for i in [1000, *range(601, 800)])
    assert sorted(r.id for r in report.recent_buffer(spark, "", log).collect()) == want


def test_reads_start_at_a_time_or_at_offsets(spark, tmp_path):
    log = FileTransport(str(tmp_path / "log"))
    log.write(posts(spark, range(10)))
    rows = log.read(spark, [ENRICHED_TOPIC]).orderBy("offset").collect()
    later = log.read(spark, [ENRICHED_TOPIC], utc(2024, 5, 6, 0, 7))
    assert later.count() == 3
    offsets = {ENRICHED_TOPIC: {rows[0].partition: rows[4].offset}, "other": {0: 5}}
    assert log.read(spark, [ENRICHED_TOPIC], offsets).count() == 6
    options = KafkaTransport("host:9092").source_options
    assert json.loads(options(["a"], {"a": {0: 7, 1: -2}})["startingOffsets"]) == {"a": {"0": 7, "1": -2}}
    assert options(["a"], dt.datetime(1970, 1, 1, 0, 0, 2, tzinfo=dt.timezone.utc))["startingTimestamp"] == "2000"


def test_a_run_that_stopped_before_its_history_repeats_nothing(spark, small, tmp_path, monkeypatch):
    log, history = str(tmp_path / "log"), str(tmp_path / "history")
    expected = ingest.ingest_headline_posts(spark, small).count()

    def stop(*_):
        raise InterruptedError("stopped between log and history")

    with monkeypatch.context() as patch:
        patch.setattr(publish, "new_history_rows", stop)
        with pytest.raises(InterruptedError):
            ingest.ingest_headline_posts(spark, small, log, history)
    assert FileTransport(log).read(spark, RAW_TOPICS).count() == expected > 0
    assert ingest.ingest_headline_posts(spark, small, log, history).count() == 0
    assert FileTransport(log).read(spark, RAW_TOPICS).count() == expected


def test_retried_batches_are_read_once(spark):
    records = spark.createDataFrame([("t", "a"), ("t", "b")], "topic string, value string")
    sent = topics.in_batch(records, 3, "w").unionByName(topics.in_batch(records.limit(1), 3, "w"))
    sent = sent.unionByName(topics.in_batch(records, 4, "w")).unionByName(records.selectExpr("topic", "cast(value as binary) value", "null headers"))
    place = {"partition": F.lit(0), "offset": F.monotonically_increasing_id(), "timestamp": F.current_timestamp()}
    found = topics.without_retries(sent.withColumns(place)).select(*topics.ENVELOPE_COLUMNS).collect()
    assert sorted(bytes(r.value) for r in found) == [b"a"] * 3 + [b"b"] * 3


@pytest.fixture
def broker(tmp_path, monkeypatch):
    """A transport whose records land in a folder instead of on a broker."""
    folder = str(tmp_path / "sent")
    monkeypatch.setattr(KafkaTransport, "_save", lambda self, records: records.write.mode("append").parquet(folder))
    return KafkaTransport("host:9092"), folder


def test_window_metrics_go_to_a_broker_with_their_batch(spark, small, tmp_path, broker):
    final = run_windowed_metrics(spark, log_path(small), str(tmp_path / "metrics"), out_log=broker[0])
    sent = spark.read.parquet(broker[1])
    assert sent.count() == final.count() > 0 and {r.topic for r in sent.select("topic").distinct().collect()} == {METRICS_TOPIC}
    names = {(h.key, bytes(h.value).decode().rpartition(".")[2]) for r in sent.collect() for h in r.headers}
    assert names == {("batch", "0")}


def test_continuous_ingest_publishes_to_a_broker(spark, small, tmp_path, broker):
    tables = ("story_listings", "story_items", "headline_pages", "video_searches", "comment_pages")
    streams = {name: stream_table(spark, small, name) for name in tables}
    emitted = ingest_available(spark, streams, table(spark, small, "seen_posts"), str(tmp_path / "ingest"), broker[0])
    assert spark.read.parquet(broker[1]).count() == emitted.count() > 0
