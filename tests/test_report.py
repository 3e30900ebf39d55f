"""The report buffer and its figures on records built here."""

from __future__ import annotations

from feedlens.operators import report as r

from .helpers import log_frame, utc


def _feed(spark):
    recs = [
        ("enriched.nlp", 0, 1, utc(2024, 5, 6, 0, 1), {"id": "1", "source": "a", "sentiment": "positive", "confidence": 0.9}),
        ("enriched.nlp", 0, 2, utc(2024, 5, 6, 0, 2), {"id": "2", "source": "b", "sentiment": "unknown", "confidence": 0.0}),
        ("analytics.sentiment", 0, 1, utc(2024, 5, 6, 0, 3),
         {"window_start": "2024-05-06 00:00:00", "window_end": "2024-05-06 00:05:00", "source": "a", "post_count": 2}),
        ("enriched.nlp", 1, 9, utc(2024, 5, 6, 0, 4), "not json"),
        ("raw.hackernews", 0, 1, utc(2024, 5, 6, 0, 5), {"id": "x", "source": "hackernews"}),
    ]
    return r.union_report_feed(log_frame(spark, recs))


def test_metric_updates_count_once(spark):
    buf = r.recent_buffer(_feed(spark))
    assert r.event_count(buf).first()["events"] == 3
    assert r.distinct_sentiment_count(buf).first()["labels"] == 2
    assert r.distinct_source_count(buf).first()["sources"] == 2
    dist = [tuple(x) for x in r.sentiment_distribution(buf).collect()]
    assert dist == [("unknown", 2), ("positive", 1)]
    by = [tuple(x) for x in r.sentiment_by_source(buf).collect()]
    assert by == [("a", "positive", 1), ("a", "unknown", 1), ("b", "unknown", 1)]


def test_buffer_keeps_the_latest(spark):
    buf = r.recent_buffer(_feed(spark), 2)
    assert sorted(x["offset"] for x in buf.collect()) == [1, 2]
    latest = [x["topic_name"] for x in r.latest_events(_feed(spark), 2).collect()]
    assert latest == ["enriched.nlp", "analytics.sentiment"]


def test_empty_feed_gives_no_panels(spark):
    empty = _feed(spark).limit(0)
    assert r.dashboard_panels(empty).count() == 0
    assert r.event_count(empty).first()["events"] == 0


def test_topic_flow_check(spark):
    recs = [("raw.hackernews", 0, 1, utc(2024, 5, 6), "garbage")]
    got = {x["topic"]: (x["n"], x["status"]) for x in r.topic_flow_check(spark, log_frame(spark, recs)).collect()}
    assert got == {"raw.hackernews": (1, "ok"), "enriched.nlp": (0, "fail"), "analytics.sentiment": (0, "warn")}
    strict = {x["topic"]: x["status"] for x in r.topic_flow_check(spark, log_frame(spark, recs), require_metrics=True).collect()}
    assert strict["analytics.sentiment"] == "fail"
