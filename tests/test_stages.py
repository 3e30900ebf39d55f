"""The stages of the service joined by one message log: ingest, enrichment, metrics, report."""

from __future__ import annotations

from feedlens.plans import ingest, metrics, report
from feedlens.schemas import ENRICHED_TOPIC, METRICS_TOPIC
from feedlens.sources.topics import FileTransport, KafkaTransport


def test_a_log_can_be_any_transport(spark, small, monkeypatch):
    asked = []

    def read(self, spark, topics, start=None):
        asked.append((self.connection_options()["kafka.security.protocol"], list(topics)))
        return FileTransport(f"{small}/topic_messages.parquet").read(spark, topics)

    monkeypatch.setattr(KafkaTransport, "read", read)
    cluster = KafkaTransport("host:9092", "me", "made up for this test")
    got = metrics.topic_replay_scan(spark, small, log=cluster)
    assert got.count() == metrics.topic_replay_scan(spark, small).count() > 0
    assert asked == [("SASL_SSL", [ENRICHED_TOPIC, METRICS_TOPIC])]
