"""How sentiment, attention and the enrichment itself develop over hours and days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.text import utc_text
from feedlens.operators.enrich import KEPT_ENTITY_LABELS
from feedlens.operators.history import POST_KEY
from feedlens.operators.metrics import WINDOW
from feedlens.operators.quality import valid_posts
from feedlens.operators.quantiles import exact_percentiles
from feedlens.schemas import METRIC_FIELDS, METRIC_KEY

HOUR = 3_600_000_000
#: Averages that differ by no more than this are the same figure.
TOLERANCE = 1e-6


def utc_day(time: Column) -> Column:
    """The UTC date of an instant, whatever the session time zone."""
    return F.to_date(F.substring(utc_text(time), 1, 10))


def hour_number(time: Column) -> Column:
    """Whole hours from the epoch to an instant."""
    micros = F.unix_micros(time)
    return ((micros - F.pmod(micros, F.lit(HOUR))) / HOUR).cast("long")


def hour_start(number: Column) -> Column:
    return F.timestamp_seconds(number * 3600)


def _labelled(label: str) -> Column:
    return F.count_if(F.col("sentiment") == label).alias(label)


def entity_sentiment_daily(posts: DataFrame) -> DataFrame:
    """Posts naming each person, organization or place per day, how they are judged, and the day before.

    ``posts`` holds one row per post. A post counts once for an entity however often it names it.
    """
    kept = F.filter("entities", lambda e: e["text"].isNotNull() & e["label"].isin(*KEPT_ENTITY_LABELS))
    named = posts.select(utc_day(F.col("ingest_ts")).alias("day"), "sentiment", F.explode(F.array_distinct(kept)).alias("e"))
    daily = named.groupBy("day", F.col("e.text").alias("entity"), F.col("e.label").alias("label")).agg(
        F.count("*").alias("posts"), _labelled("positive"), _labelled("negative")
    )
    days = Window.partitionBy("entity", "label").orderBy("day")
    follows = F.lag("day").over(days) == F.date_sub("day", 1)
    return daily.withColumn("previous_posts", F.when(follows, F.lag("posts").over(days)).otherwise(F.lit(0).cast("long")))


def topic_sentiment_rollup(posts: DataFrame) -> DataFrame:
    """Post counts and mean confidence per source, subject and day, with subtotals.

    ``level`` tells what a row is split by: ``day`` (source, topic and day), ``topic`` (source and
    topic), ``source`` or ``all``. The subtotals add up the daily rows, not the posts again.
    """
    daily = posts.groupBy("source", "topic", utc_day(F.col("ingest_ts")).alias("day")).agg(
        F.count("*").alias("n"), _labelled("positive"), _labelled("negative"),
        F.sum("confidence").alias("sum"), F.count("confidence").alias("known"),
    )
    split = [F.col(c) for c in ("source", "topic", "day")]
    sums = daily.groupingSets([split, split[:2], split[:1], []], *split).agg(
        F.grouping_id().alias("missing"),
        F.sum("n").alias("posts"),
        F.sum("positive").alias("positive"),
        F.sum("negative").alias("negative"),
        F.try_divide(F.sum("sum"), F.sum("known")).alias("avg_confidence"),
    )
    level = F.when(F.col("missing") == 0, "day").when(F.col("missing") == 1, "topic").when(F.col("missing") == 3, "source")
    return sums.select(level.otherwise("all").alias("level"), *split, "posts", "positive", "negative", "avg_confidence")


def sentiment_trend(posts: DataFrame) -> DataFrame:
    """Each source's posts per hour and share of negative ones, against the 24 hours before.

    Every source has a row for every hour between the first and the last post of any source, so
    silence shows. Only the hourly counts are kept for this, written to the checkpoint folder.
    """
    hourly = posts.groupBy("source", hour_number(F.col("ingest_ts")).alias("hour")).agg(
        F.count("*").alias("posts"), _labelled("positive"), _labelled("negative")
    )
    hourly = hourly.checkpoint()
    first, last = hourly.agg(F.min("hour"), F.max("hour")).first()
    hours = F.explode(F.sequence(F.lit(first).cast("long"), F.lit(last).cast("long"))).alias("hour")
    grid = hourly.select("source").distinct().select("source", hours).join(hourly, ["source", "hour"], "left").fillna(0)
    before = Window.partitionBy("source").orderBy("hour").rowsBetween(-24, -1)

    def share(total) -> Column:
        return F.try_divide(total("negative"), total("positive") + total("negative"))

    shares = grid.select(
        "source",
        hour_start(F.col("hour")).alias("hour"),
        "posts",
        share(F.col).alias("negative_share"),
        share(lambda name: F.sum(name).over(before)).alias("baseline_share"),
    )
    return shares.withColumn("change", F.col("negative_share") - F.col("baseline_share"))


def enrichment_lag(raw: DataFrame, enriched: DataFrame) -> DataFrame:
    """Posts per source and hour of arrival, how many are enriched or wait, and their delays.

    Both sides hold source, id and ingest_ts of log records; the first record of a post counts on
    either. Delays are in seconds and never negative. Percentiles are exact.
    """
    arrived = valid_posts(raw).groupBy(*POST_KEY).agg(F.min("ingest_ts").alias("arrived"))
    done = valid_posts(enriched).groupBy(*POST_KEY).agg(F.min("ingest_ts").alias("done"))
    delay = F.greatest(F.lit(0), F.unix_micros("done") - F.unix_micros("arrived"))
    posts = arrived.join(done, [*POST_KEY], "left").select(
        "source", hour_number(F.col("arrived")).alias("hour"), F.when(F.col("done").isNotNull(), delay).alias("delay")
    )
    posts = posts.checkpoint()
    counts = posts.groupBy("source", "hour").agg(
        F.count("*").alias("posts"),
        F.count("delay").alias("enriched"),
        F.count_if(F.col("delay").isNull()).alias("waiting"),
        F.max("delay").alias("max_delay"),
    )
    percents = {"median_delay": 50, "p95_delay": 95}
    delays = exact_percentiles(posts.where("delay is not null"), ["source", "hour"], "delay", percents)
    seconds = [(F.col(name) / 1_000_000).alias(name) for name in (*percents, "max_delay")]
    rows = counts.join(delays, ["source", "hour"], "left")
    return rows.select("source", hour_start(F.col("hour")).alias("hour"), "posts", "enriched", "waiting", *seconds)


def compare_metrics(published: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Published and recomputed window metrics side by side, with what became of each row.

    ``status`` is ``added`` (only recomputed), ``removed`` (only published), ``changed`` or
    ``equal``. Both sides have one row per window, source and label; they are laid over each other
    in one grouping, in which a null label is a label like any other.
    """
    def side(metrics: DataFrame, name: str) -> DataFrame:
        return metrics.select(*METRIC_KEY, F.struct("post_count", "avg_confidence").alias(name))

    both = side(published, "old").unionByName(side(recomputed, "new"), allowMissingColumns=True)
    rows = both.groupBy(*METRIC_KEY).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    old, new = F.col("old.avg_confidence"), F.col("new.avg_confidence")
    same = F.when(old.isNull() | new.isNull(), old.isNull() & new.isNull()).otherwise(F.abs(old - new) <= TOLERANCE)
    status = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.col("old.post_count").eqNullSafe(F.col("new.post_count")) & same, "equal")
        .otherwise("changed")
    )
    return rows.select(
        *METRIC_KEY,
        F.col("old.post_count").alias("published_count"),
        old.alias("published_confidence"),
        F.col("new.post_count").alias("post_count"),
        new.alias("avg_confidence"),
        status.alias("status"),
    )


def corrected_metrics(compared: DataFrame) -> DataFrame:
    """Metric rows that put the published ones right; a window that lost all its posts has 0."""
    start = F.try_to_timestamp(F.concat("window_start", F.lit("+00:00")))
    wrong = compared.where("status <> 'equal'").withColumn("window_end", utc_text(start + F.expr(f"INTERVAL {WINDOW}")))
    return wrong.withColumn("post_count", F.coalesce("post_count", F.lit(0))).select(*METRIC_FIELDS)
