"""Times in which a feed's request brought no successful response for unusually long."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.ingest import tracked_headline_pages, tracked_searches
from feedlens.schemas import COMMENT_SOURCE, HEADLINE_SOURCE, STORY_SOURCE

UNUSUAL = 3


def request_polls(listings: DataFrame, pages: DataFrame, searches: DataFrame) -> DataFrame:
    """Every poll of the tracked requests, once, and whether any of its responses held a list."""
    feeds = (
        (STORY_SOURCE, listings, F.lit("newstories"), "ids"),
        (HEADLINE_SOURCE, tracked_headline_pages(pages), F.col("category"), "articles"),
        (COMMENT_SOURCE, tracked_searches(searches), F.col("query"), "items"),
    )
    rows = None
    for source, responses, request, elements in feeds:
        part = responses.select(
            F.lit(source).alias("source"), request.alias("request"), "polled_at", F.col(elements).isNotNull().alias("succeeded")
        )
        rows = part if rows is None else rows.unionByName(part)
    return rows.groupBy("source", "request", "polled_at").agg(F.max("succeeded").alias("succeeded"))


def outages(polls: DataFrame, latest: DataFrame, unusual: float = UNUSUAL) -> DataFrame:
    """Gaps between successful polls of a request that are more than ``unusual`` times its usual gap.

    The usual gap is the smallest that at least half of the request's gaps don't exceed. ``latest`` has
    one row, the time up to which polls are known; a request that has not succeeded since is judged by
    the time until then, with no ``recovered_at``.
    """
    key = ["source", "request"]
    in_order = Window.partitionBy(*key).orderBy("polled_at")
    failures = F.count_if(~F.col("succeeded"))
    ends = polls.groupBy(*key).agg(failures.alias("failures"))
    rows = polls.withColumn("failed_before", failures.over(in_order)).where("succeeded")
    following = F.lead(F.struct("polled_at", "failed_before")).over(in_order)
    rows = rows.withColumn("next", following).join(ends, key)
    # One row; its size needs no check.
    rows = rows.join(F.broadcast(latest.toDF("latest")), F.lit(True))
    gap = F.unix_micros(F.coalesce("next.polled_at", "latest")) - F.unix_micros("polled_at")
    rows = rows.withColumn("gap", gap).withColumn("closed", F.when(F.col("next").isNotNull(), F.col("gap")))
    usual = rows.groupBy(*key).agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY closed)").alias("usual"))
    return rows.join(usual, key).where(F.col("gap") > unusual * F.col("usual")).select(
        *key,
        F.col("polled_at").alias("last_success"),
        F.col("next.polled_at").alias("recovered_at"),
        (F.coalesce("next.failed_before", "failures") - F.col("failed_before")).alias("failed_polls"),
    )
