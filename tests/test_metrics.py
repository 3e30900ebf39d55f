"""Window metrics over the message log, checked against an independent DuckDB statement."""

from __future__ import annotations

from feedlens.plans import metrics as pm
from feedlens.plans.sql import statements

from .oracle import duck, rows_of, same_rows


def test_windowed_sentiment_matches_oracle(spark, medium):
    got = rows_of(pm.windowed_sentiment(spark, medium))
    want = duck(medium, statements()["windowed_sentiment"])
    assert len(got) == len(want) > 0
    assert same_rows(got, want)


def test_windowed_sentiment_counts_sum_to_valid_records(spark, small):
    total = sum(r["post_count"] for r in pm.windowed_sentiment(spark, small).collect())
    assert total == pm.valid_post_filter(spark, small).count()


def test_window_bounds_ignore_session_zone(spark, small):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = pm.window_bounds_text(spark, small).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    starts = {r["window_start"] for r in rows}
    assert all(s.endswith(":00") and int(s[14:16]) % 5 == 0 for s in starts)
    assert starts == {r["window_start"] for r in pm.window_bounds_text(spark, small).collect()}
