"""Ingest jobs checked against independent DuckDB statements and against each other."""

from __future__ import annotations

import pytest

from feedlens.plans import ingest as pi
from feedlens.plans.sql import statements

from .oracle import rows_of, same_rows


def test_feed_jobs_add_up_to_anti_join(spark, small):
    parts = [pi.ingest_story_posts, pi.ingest_headline_posts, pi.ingest_comment_posts]
    got = [r for f in parts for r in rows_of(f(spark, small))]
    assert same_rows(got, rows_of(pi.unseen_posts_anti_join(spark, small)))


def test_incremental_runs_emit_each_post_once(spark, small):
    runs = pi.incremental_poll_ingest(spark, small)
    keys = rows_of(runs.select("source", "id"))
    assert len(keys) == len(set(keys))
    assert same_rows(rows_of(runs.drop("run")), rows_of(pi.unseen_posts_anti_join(spark, small)))


def test_history_merge_keeps_every_pair(spark, small):
    merged = pi.seen_history_merge(spark, small)
    seen = {(r["source"], r["id"]) for r in spark.read.parquet(f"{small}/seen_posts.parquet").collect()}
    got = {(r["source"], r["id"]) for r in merged.collect()}
    assert seen <= got
    assert merged.count() == len(got)


def test_funnel_ends_in_the_new_posts(spark, medium):
    rows = pi.ingest_funnel(spark, medium).collect()
    by = {(r["feed"], r["stage"]): r["n"] for r in rows}
    new = {}
    for r in pi.unseen_posts_anti_join(spark, medium).collect():
        new[r["source"]] = new.get(r["source"], 0) + 1
    for feed in ("hackernews", "newsapi", "youtube"):
        assert by[(feed, "new")] == new.get(feed, 0)
        steps = sorted((r["step"], r["n"]) for r in rows if r["feed"] == feed)
        assert [s for s, _ in steps] == [1, 2, 3, 4, 5, 6]
        assert by[(feed, "first_seen")] <= by[(feed, "usable")] <= by[(feed, "resolved")]
        assert by[(feed, "new")] <= by[(feed, "first_seen")]
