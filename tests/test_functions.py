"""Column functions: message decoding, text helpers, prediction normalizing."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedlens.functions.messages import decode_posts, encode_json
from feedlens.functions.text import (
    has_content,
    headline_text,
    model_input_text,
    shortest_double_text,
    url_fingerprint,
    utc_text,
)

from .helpers import log_frame, utc


def test_decode_is_permissive_per_field(spark):
    recs = [
        ("raw.x", 0, 1, utc(2024, 5, 6), {"id": "a", "source": "s", "score": "7", "like_count": 3}),
        ("raw.x", 0, 2, utc(2024, 5, 6), {"id": "b", "source": "s", "score": 1.5}),
        ("raw.x", 0, 3, utc(2024, 5, 6), {"id": "c", "score": 3000000000, "created_at": 1715057693}),
        ("raw.x", 0, 4, utc(2024, 5, 6), '{"id": "d", "source": "s", "text": "trunc'),
        ("raw.x", 0, 5, utc(2024, 5, 6), '[{"id": "e"}]'),
        ("raw.x", 0, 6, utc(2024, 5, 6), ""),
        ("raw.x", 0, 7, utc(2024, 5, 6), None),
        ("raw.x", 0, 8, utc(2024, 5, 6), {"id": "f", "text": "café \U0001F44D", "extra": 1}),
    ]
    rows = {r["offset"]: r for r in decode_posts(log_frame(spark, recs), keep_flag=True).collect()}
    assert rows[1]["score"] is None and rows[1]["like_count"] == 3 and rows[1]["id"] == "a"
    assert rows[2]["score"] is None and rows[2]["source"] == "s"
    assert rows[3]["score"] is None and rows[3]["created_at"] == "1715057693"
    for off in (4, 5, 6, 7):
        assert rows[off]["id"] is None and rows[off]["is_object"] is False
    assert rows[8]["text"] == "café \U0001F44D" and rows[8]["is_object"] is True


def test_blank_test_counts_the_model_view_only(spark):
    texts = ["\t", " ", "\u001c", None, " " * 512 + "x", "   ", "​", " ok "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    kept = [r["t"] for r in df.filter(has_content(F.col("t"))).collect()]
    assert kept == ["​", " ok "]


def test_model_text_counts_code_points(spark):
    text = "\U0001F600" * 300 + "a" * 300
    row = spark.createDataFrame([(text,)], "t string").select(model_input_text(F.col("t")).alias("m")).first()
    assert row["m"] == text[:512]
    assert len(row["m"]) == 512


def test_url_fingerprint_and_headline_text(spark):
    df = spark.createDataFrame(
        [("https://example.com/a", "T", None), (None, "T", "")], "url string, title string, d string"
    )
    rows = df.select(url_fingerprint(F.col("url")).alias("id"), headline_text(F.col("title"), F.col("d")).alias("t")).collect()
    assert rows[0]["id"] == "cd69b81ea00cc2798797293cbc92d643" and rows[0]["t"] == "T "
    assert rows[1]["id"] == "d41d8cd98f00b204e9800998ecf8427e" and rows[1]["t"] == "T "


def test_shortest_double_text(spark):
    vals = [0.9876, 0.5, 0.0, 0.0001, 1.0, 0.6667]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r["s"] for r in df.select(shortest_double_text(F.col("x")).alias("s")).collect()]
    assert got == [repr(v) for v in vals]


def test_utc_text_ignores_session_zone(spark):
    df = spark.createDataFrame([(utc(2024, 5, 6, 0, 5),)], "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = df.select(utc_text(F.col("ts")).alias("s")).first()["s"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == "2024-05-06 00:05:00"


def test_encode_json_nulls(spark):
    df = spark.createDataFrame([("a", None)], "x string, y string")
    kept = df.select(encode_json(["x", "y"], keep_nulls=True).alias("v")).first()["v"]
    dropped = df.select(encode_json(["x", "y"], keep_nulls=False).alias("v")).first()["v"]
    assert kept == '{"x":"a","y":null}' and dropped == '{"x":"a"}'
