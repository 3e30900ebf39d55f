"""The posts that gained most points or likes each day, and what they say."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.history import POST_KEY
from feedlens.operators.trends import utc_day
from feedlens.schemas import COMMENT_SOURCE, STORY_SOURCE


def rising_posts(periods: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` posts of each source and UTC day whose value rose most, from their ``value_periods``.

    ``gain`` is what the value at the next midnight has over that at the day's start, 0 before the
    first observation. A period that begins at midnight counts for the day it begins.
    """
    days = periods.where(F.col("valid_from").isNotNull()).groupBy(*POST_KEY, utc_day(F.col("valid_from")).alias("day"))
    closing = days.agg(F.max_by("value", "valid_from").alias("value"))
    before = F.lag("value", 1, 0).over(Window.partitionBy(*POST_KEY).orderBy("day"))
    gains = closing.withColumn("gain", F.col("value").cast("long") - before).where("gain > 0")
    place = F.row_number().over(Window.partitionBy("source", "day").orderBy(F.desc("gain"), "id"))
    return gains.withColumn("rank", place).where(F.col("rank") <= top).select("source", "day", "rank", "id", "gain", "value")


def first_texts(items: DataFrame, pages: DataFrame, posts: DataFrame) -> DataFrame:
    """The earliest title or comment text, neither null nor empty, of each of the top ``posts``.

    Of several texts fetched at one time the smallest counts. ``posts`` goes to every task: a ranking by
    source and day, whose size does not follow the number of posts.
    """
    stories = items.select(F.lit(STORY_SOURCE).alias("source"), F.col("id").cast("string"), "polled_at", F.col("title").alias("text"))
    threads = pages.select("polled_at", F.explode("items").alias("t"))
    said = F.col("t.snippet.topLevelComment.snippet.textDisplay").alias("text")
    comments = threads.select(F.lit(COMMENT_SOURCE).alias("source"), F.col("t.id").alias("id"), "polled_at", said)
    texts = stories.unionByName(comments).where("text <> ''")
    wanted = texts.join(F.broadcast(posts.select(*POST_KEY).distinct()), [*POST_KEY], "left_semi")
    return wanted.groupBy(*POST_KEY).agg(F.min(F.struct("polled_at", "text"))["text"].alias("text"))
