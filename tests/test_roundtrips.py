"""Jobs without a DuckDB statement, checked against plain-Python versions and round trips."""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq
from feedlens.plans import ingest as pi
from feedlens.plans import metrics as pm
from feedlens.plans import report as pr

STRINGS = ("id", "source", "text", "author", "topic", "url", "video_id", "created_at", "sentiment")
INTS = ("score", "like_count")


def _records(root):
    return pq.read_table(f"{root}/topic_messages.parquet").to_pylist()


def _python_decode(value):
    """The typed fields of one record value, as the decoding rules state them."""
    try:
        obj = json.loads(value.decode("utf-8"))
    except (AttributeError, UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for k in STRINGS:
        v = obj.get(k)
        out[k] = v if isinstance(v, str) or v is None else ("number" if isinstance(v, (int, float)) and not isinstance(v, bool) else "other")
    for k in INTS:
        v = obj.get(k)
        out[k] = v if isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31 else None
    c = obj.get("confidence")
    out["confidence"] = float(c) if isinstance(c, (int, float)) and not isinstance(c, bool) else None
    e = obj.get("enriched")
    out["enriched"] = e if isinstance(e, bool) else None
    return out


def test_decode_matches_python(spark, odd):
    topics = {"raw.hackernews", "raw.newsapi", "raw.youtube", "enriched.nlp"}
    want = {}
    for r in _records(odd):
        if r["topic"] in topics:
            want[(r["topic"], r["partition"], r["offset"])] = _python_decode(r["value"])
    got = {(r["topic_name"], r["partition"], r["offset"]): r for r in pm.decode_messages(spark, odd).collect()}
    assert set(got) == set(want)
    checked = 0
    for key, w in want.items():
        g = got[key]
        if w is None:  # not one JSON object, or not UTF-8: covered below
            continue
        for k in STRINGS:
            if w[k] == "number":
                assert g[k] is not None and re.fullmatch(r"-?[0-9.eE+-]+", g[k])
            elif w[k] != "other":
                assert g[k] == w[k], (key, k)
        for k in INTS + ("confidence", "enriched"):
            assert g[k] == w[k], (key, k)
        checked += 1
    assert checked > 0


def test_unparseable_values_decode_to_nulls(spark, odd):
    bad = set()
    for r in _records(odd):
        try:
            ok = isinstance(json.loads(r["value"].decode("utf-8")), dict)
        except (AttributeError, UnicodeDecodeError, ValueError):
            ok = None
        if ok is False:
            bad.add((r["topic"], r["partition"], r["offset"]))
    rows = pm.decode_messages(spark, odd).collect()
    for r in rows:
        if (r["topic_name"], r["partition"], r["offset"]) in bad:
            assert all(r[k] is None for k in STRINGS + INTS)


def test_metric_json_round_trip(spark, medium):
    for r in pm.encode_messages(spark, medium).collect():
        v = json.loads(r["value"])
        assert v["window_start"] == r["window_start"] and v["source"] == r["source"]
        assert v.get("sentiment") == r["sentiment"]
        assert ("sentiment" in v) == (r["sentiment"] is not None)
        assert isinstance(v["post_count"], int)


def test_post_records_round_trip(spark, small):
    posts = {(r["source"], r["id"]): r for r in pi.unseen_posts_anti_join(spark, small).collect()}
    records = pi.post_topic_sink(spark, small).collect()
    assert len(records) == len(posts)
    for r in records:
        v = json.loads(r["value"])
        assert r["topic"] == "raw." + r["source"]
        assert set(v) == set(posts[(r["source"], r["id"])].asDict())
        assert v == posts[(r["source"], r["id"])].asDict()


def test_buffer_is_the_latest_200_objects(spark, medium):
    recs = []
    for r in _records(medium):
        if r["topic"] in ("enriched.nlp", "analytics.sentiment"):
            try:
                ok = isinstance(json.loads(r["value"].decode("utf-8", errors="replace")), dict)
            except (AttributeError, ValueError):
                ok = False
            if ok:
                recs.append((r["timestamp"], r["topic"], r["partition"], r["offset"]))
    want = {x[1:] for x in sorted(recs, reverse=True)[:200]}
    got = {(r["topic_name"], r["partition"], r["offset"]) for r in pr.recent_buffer(spark, medium).collect()}
    assert got == want
    latest = [(r["topic_name"], r["partition"], r["offset"]) for r in pr.latest_events(spark, medium).collect()]
    assert latest == [x[1:] for x in sorted(recs)[-20:]]


def _utf8_objects(root, topics):
    out = {}
    for r in _records(root):
        if r["topic"] not in topics or r["value"] is None:
            continue
        try:
            obj = json.loads(r["value"].decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            continue
        out[(r["topic"], r["partition"], r["offset"])] = obj if isinstance(obj, dict) else None
    return out


def test_preview_matches_python(spark, medium):
    objs = _utf8_objects(medium, {"enriched.nlp"})
    want = sorted(
        (o.get("id"), o.get("source"), o.get("text"))
        for o in objs.values()
        if o is not None and o.get("id") is not None and o.get("source") is not None
        and isinstance(o.get("id"), str) and isinstance(o.get("source"), str) and isinstance(o.get("text"), (str, type(None)))
    )
    got = sorted(
        (r["id"], r["source"], r["text"])
        for r in pm.post_preview(spark, medium).collect()
        if "�" not in (r["text"] or "")
    )
    assert got == want


def test_replay_scan_is_the_stored_records(spark, medium):
    want = sorted(
        (r["topic"], r["partition"], r["offset"], r["value"])
        for r in _records(medium)
        if r["topic"] in ("enriched.nlp", "analytics.sentiment")
    )
    got = sorted((r["topic"], r["partition"], r["offset"], r["value"]) for r in pm.topic_replay_scan(spark, medium).collect())
    assert got == want


def test_published_changelog_compacts_to_the_final_metrics(spark, small):
    from feedlens.functions.messages import decode_metrics
    from feedlens.operators.metrics import compact_changelog
    from feedlens.plans import streams as ps

    records = ps.metrics_changelog_sink(spark, small)
    compacted = compact_changelog(decode_metrics(records, keep_flag=True).filter("is_object"))
    want = sorted(map(tuple, pm.windowed_sentiment(spark, small).collect()), key=str)
    assert sorted(map(tuple, compacted.collect()), key=str) == want
