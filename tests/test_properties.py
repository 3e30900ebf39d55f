"""Properties: brute-force equivalents in plain Python, idempotence, and independence from
partitioning and Arrow batch size; plans keep Python to the model step."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlens.functions.text import has_content
from feedlens.operators import enrich as en
from feedlens.operators import ingest as ing
from feedlens.operators.metrics import windowed_sentiment
from feedlens.plans import ingest as pi
from feedlens.plans.common import valid_enriched

from .oracle import rows_of, same_rows

PIECES = ["\t", "\n", "\x0b", "\x0c", "\r", "\x1c", "\x1f", " ", "\x85", "\xa0", " ", " ", " ",
          " ", " ", " ", " ", "　", "​", "x", "É", "\U0001F44D", "good", "bad", "-"]


@settings(max_examples=1, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=8).map("".join), min_size=60, max_size=60))
def test_blank_test_equals_python_strip(spark, texts):
    texts = texts + [" " * 511 + "x", " " * 512 + "x"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"] for r in df.filter(has_content(F.col("t"))).collect()}
    want = {i for i, t in enumerate(texts) if t[:512].strip()}
    assert got == want


def _python_score(text, pos, neg, bad):
    from decimal import ROUND_HALF_UP, Decimal

    tokens = set(re.findall("[a-z]+", text[:512].lower()))
    if tokens & bad:
        return ("unknown", 0.0)
    p, n = len(tokens & pos), len(tokens & neg)
    score = Decimal(max(p, n) + 1) / Decimal(p + n + 2)
    return ("positive" if p >= n else "negative", float(score.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)))


@settings(max_examples=1, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["good", "great", "fine", "bad", "awful", "crash", "Good", "x", " ", "-", "é"]),
                         max_size=12).map(" ".join), min_size=80, max_size=80))
def test_word_list_scorer_equals_python(spark, texts):
    pos, neg, bad = {"good", "great", "fine"}, {"bad", "awful"}, {"crash"}
    texts = [t for t in texts if t.strip()] or ["good"]
    posts = spark.createDataFrame([("t", 0, i, t) for i, t in enumerate(texts)], "topic_name string, partition int, offset bigint, text string")
    scorer = en.LexiconScorer(sorted(pos), sorted(neg), sorted(bad))
    got = {r["offset"]: (r["sentiment"], r["confidence"]) for r in en.score_sentiment(posts, scorer).collect()}
    assert got == {i: _python_score(t, pos, neg, bad) for i, t in enumerate(texts)}


def test_dedup_is_idempotent(spark, medium):
    t = pi._tables(spark, medium)
    once = ing.first_seen(ing.story_candidates(t["story_listings"], t["story_items"]))
    again = ing.first_seen(once.withColumn("_order", F.struct("polled_at")))
    assert same_rows(rows_of(once), rows_of(again.select(*once.columns)))


def test_windows_do_not_depend_on_partitioning(spark, medium):
    posts = valid_enriched(spark, medium)
    base = rows_of(windowed_sentiment(posts))
    assert same_rows(base, rows_of(windowed_sentiment(posts.repartition(13, "offset"))))
    assert same_rows(base, rows_of(windowed_sentiment(posts.coalesce(1))))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_groups_are_reduced_before_the_shuffle(spark, medium):
    """Dedup, window metrics and changelog compaction aggregate partially on the map side."""
    t = pi._tables(spark, medium)
    dedup = _plan(ing.first_seen(ing.comment_candidates(t["video_searches"], t["comment_pages"])))
    assert "partial_min_by" in dedup and "partial_collect_set" in dedup
    assert "partial_count" in _plan(windowed_sentiment(valid_enriched(spark, medium)))
    from feedlens.plans import metrics as pm

    assert "partial_max_by" in _plan(pm.metrics_changelog_compaction(spark, medium))


def test_a_post_holding_a_third_of_all_rows(spark):
    """Made-up candidates where one post id holds a third of the rows: one row, the earliest."""
    import datetime as dt

    rows = []
    for i in range(300):
        hot = i % 3 == 0
        rows.append((f"{'hot' if hot else 'p' + str(i)}", dt.datetime(2024, 5, 6, 0, 0, i % 60, tzinfo=dt.timezone.utc), 300 - i))
    df = spark.createDataFrame(rows, "thread_id string, polled_at timestamp, pos int").select(
        F.col("thread_id").alias("id"),
        F.lit("youtube").alias("source"),
        F.concat(F.lit("text "), F.col("pos").cast("string")).alias("text"),
        F.lit("").alias("author"), F.lit("q").alias("topic"), F.lit(None).cast("string").alias("url"),
        F.lit("v").alias("video_id"), F.lit("").alias("created_at"), F.lit(None).cast("int").alias("score"),
        F.lit(0).alias("like_count"), "polled_at", F.struct("polled_at", "pos").alias("_order"),
    ).repartition(7)
    out = {r["id"]: r for r in ing.first_seen(df, source="youtube").collect()}
    assert len(out) == 201
    hot = [r for r in rows if r[0] == "hot"]
    best = min(hot, key=lambda r: (r[1], r[2]))
    assert out["hot"]["text"] == f"text {best[2]}"
