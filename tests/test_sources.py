"""The file log and the Kafka connection options."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from feedlens.sources.topics import KafkaTransport, append_records, read_log


def test_sasl_only_with_both_credentials():
    plain = KafkaTransport("broker:9092", "user", None).connection_options()
    assert "kafka.security.protocol" not in plain
    # made-up credentials for the test
    secure = KafkaTransport("broker:9092", "user", "secret").connection_options()
    assert secure["kafka.security.protocol"] == "SASL_SSL"
    assert secure["kafka.sasl.mechanism"] == "PLAIN"
    assert 'username="user"' in secure["kafka.sasl.jaas.config"]
    src = KafkaTransport("broker:9092").source_options(["a", "b"], "earliest", "latest")
    assert src["subscribe"] == "a,b" and src["failOnDataLoss"] == "false" and src["endingOffsets"] == "latest"


def test_appends_get_unique_growing_offsets(spark):
    log = f"{tempfile.mkdtemp(prefix='run-')}/log"
    first = spark.range(50).select(F.lit("raw.a").alias("topic"), F.col("id").cast("string").alias("value")).repartition(4)
    append_records(spark, first, log)
    before = read_log(spark, log).agg(F.max("offset")).first()[0]
    append_records(spark, first.limit(5), log)
    rows = read_log(spark, log).collect()
    keys = [(r["topic"], r["partition"], r["offset"]) for r in rows]
    assert len(rows) == 55 and len(set(keys)) == 55
    assert min(r["offset"] for r in rows if r["offset"] > before) > before
    assert read_log(spark, log, ["raw.b"]).count() == 0


def test_both_transports_offer_the_same_interface():
    from feedlens.sources.topics import FileTransport

    for name in ("read", "read_stream", "write", "write_stream"):
        assert callable(getattr(FileTransport, name)) and callable(getattr(KafkaTransport, name))


def test_file_transport_round_trip(spark):
    from feedlens.sources.topics import FileTransport
    from feedlens.streaming.jobs import drain

    base = tempfile.mkdtemp(prefix="run-")
    log = FileTransport(f"{base}/log")
    log.write(spark.range(5).select(F.lit("raw.a").alias("topic"), F.col("id").cast("string").alias("value")))
    assert sorted(r["value"] for r in log.read(spark, ["raw.a"]).collect()) == [b"0", b"1", b"2", b"3", b"4"]
    copy = FileTransport(f"{base}/copy")
    drain([copy.write_stream(log.read_stream(spark, ["raw.a"]), f"{base}/ckpt", available_now=True)])
    assert sorted(r["value"] for r in copy.read(spark, ["raw.a"]).collect()) == [b"0", b"1", b"2", b"3", b"4"]
