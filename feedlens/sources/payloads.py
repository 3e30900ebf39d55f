"""Scans of the landed feed responses: one row per listed element, with its 1-based position.

Each scan optionally keeps only the first ``limit`` elements of every list, the way the feeds
were requested (30 newest stories, 10 headlines per page, 5 videos per search, 20 threads per
page). The limit is a ``slice`` inside the projection, so it costs nothing extra and applies
before any filter or dedup. A null or empty list yields no rows; a null element yields a row
whose fields are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _limited(col: str, limit: int | None) -> Column:
    return F.col(col) if limit is None else F.slice(F.col(col), 1, limit)


def _position() -> Column:
    return (F.col("_pos") + 1).cast("int")


def story_ids(listings: DataFrame, limit: int | None = None) -> DataFrame:
    """Story listings as (polled_at, position, id)."""
    return listings.select("polled_at", F.posexplode(_limited("ids", limit)).alias("_pos", "id")).select(
        "polled_at", _position().alias("position"), "id"
    )


def headline_articles(pages: DataFrame, limit: int | None = None) -> DataFrame:
    """Headline pages as one row per article with poll, category, language and position."""
    exploded = pages.select(
        "polled_at", "category", "language", F.posexplode(_limited("articles", limit)).alias("_pos", "a")
    )
    return exploded.select(
        "polled_at",
        "category",
        "language",
        _position().alias("position"),
        F.col("a.url").alias("url"),
        F.col("a.title").alias("title"),
        F.col("a.description").alias("description"),
        F.col("a.author").alias("author"),
        F.col("a.publishedAt").alias("published_at"),
    )


def search_videos(searches: DataFrame, limit: int | None = None) -> DataFrame:
    """Video searches as (polled_at, query, video_position, video_id)."""
    return searches.select("polled_at", "query", F.posexplode(_limited("items", limit)).alias("_pos", "v")).select(
        "polled_at", "query", _position().alias("video_position"), F.col("v.id.videoId").alias("video_id")
    )


def thread_columns(thread: Column) -> list[Column]:
    """Fields of a comment thread element, null when the element or its comment is null."""
    snippet = thread["snippet"]["topLevelComment"]["snippet"]
    return [
        thread["id"].alias("thread_id"),
        snippet["textDisplay"].alias("text_display"),
        snippet["authorDisplayName"].alias("author_display_name"),
        snippet["likeCount"].alias("like_count"),
        snippet["publishedAt"].alias("published_at"),
        thread["snippet"]["topLevelComment"].isNotNull().alias("has_comment"),
    ]


def comment_threads(pages: DataFrame, limit: int | None = None) -> DataFrame:
    """Comment pages as one row per thread with poll, video and position."""
    exploded = pages.select("polled_at", "video_id", F.posexplode(_limited("items", limit)).alias("_pos", "t"))
    return exploded.select(
        "polled_at", "video_id", _position().alias("position"), *thread_columns(F.col("t"))
    )
