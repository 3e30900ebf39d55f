"""Nothing that was written once gets lost: logs with several writers, retried upserts, repeated runs."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedlens.plans import ingest
from feedlens.sources.topics import FileTransport, KafkaTransport
from feedlens.streaming.sinks import read_upserted, upsert_by_key


def _records(spark, *values):
    return spark.createDataFrame([("t", v) for v in values], "topic string, value string")


def _stored(spark, log):
    return sorted(bytes(r.value).decode() for r in FileTransport(log).read(spark, ["t"]).collect())


def test_a_new_stream_adds_to_a_filled_log(spark, tmp_path):
    log = str(tmp_path / "log")
    FileTransport(log).write(_records(spark, "a", "b"))
    _records(spark, "c").write.parquet(str(tmp_path / "in"))
    for checkpoint in ("first", "second"):
        stream = spark.readStream.schema("topic string, value string").parquet(str(tmp_path / "in"))
        FileTransport(log).write_stream(stream, str(tmp_path / checkpoint), available_now=True).awaitTermination()
    FileTransport(log).write(_records(spark, "d"))
    assert _stored(spark, log) == ["a", "b", "c", "c", "d"]
    rows = FileTransport(log).read(spark, ["t"])
    assert rows.select("partition", "offset").distinct().count() == 5


def test_a_retried_upsert_restores_a_lost_partition(spark, tmp_path):
    folder = str(tmp_path / "metrics")
    frame = lambda *rows: spark.createDataFrame(rows, "k string, day string, n int")
    upsert_by_key(spark, folder, frame(("a", "x", 1), ("b", "x", 1), ("c", "y", 1)), 0, ["k"], F.col("day"), "w")
    upsert_by_key(spark, folder, frame(("b", "x", 2)), 1, ["k"], F.col("day"), "w")
    (tmp_path / "metrics" / "table" / "_part=x").rename(tmp_path / "lost")  # as after a crash while replacing it
    upsert_by_key(spark, folder, frame(("b", "x", 2)), 1, ["k"], F.col("day"), "w")
    assert sorted((r.k, r.n) for r in read_upserted(spark, folder).collect()) == [("a", 1), ("b", 2), ("c", 1)]


def test_a_second_run_on_the_same_history_emits_nothing(spark, small, tmp_path):
    folders = {"log": str(tmp_path / "log"), "history": str(tmp_path / "history")}
    for job in (ingest.ingest_story_posts, ingest.ingest_headline_posts):
        assert job(spark, small, **folders).count() > 0
        assert job(spark, small, **folders).count() == 0


def test_login_text_escapes_quotes(spark):
    options = KafkaTransport("host:9092", "me", 'a"b\\c').connection_options()  # made-up password
    assert options["kafka.sasl.jaas.config"].endswith('username="me" password="a\\"b\\\\c";')
