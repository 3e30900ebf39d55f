"""Continuous ingest: landed payloads arrive as streams and each new post is published once.

One query per feed. Stories and comments need two payload tables of the same poll, joined
stream to stream on the poll time (and id or video), with a watermark on the poll time so the
join state is dropped once a poll is complete.

The responses of one poll may arrive in several micro-batches, and which of them owns a post
depends on all of them. So the newest poll waits until a later one arrives, or until
``publish_waiting`` ends the run; then its posts are checked against the history and published.
Every step writes under its own number and reads only what earlier steps wrote, so a retried
batch changes nothing and a restart continues from the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.operators import ingest as ing
from feedlens.plans.publish import RunPaths, publish_posts, read_history
from feedlens.schemas import COMMENT_SOURCE, HEADLINE_SOURCE, POST_FIELDS, STORY_SOURCE
from feedlens.sources.files import is_file, names
from feedlens.sources.topics import Log, writer_name
from feedlens.streaming import seen as seen_ids
from feedlens.streaming.jobs import Trigger, _start, drain
from feedlens.streaming.sinks import versions

POLL_DELAY = "1 hour"
#: History deltas of this many steps become one generation of the index of seen ids.
MERGE_DELTAS = 20
SOURCES = (STORY_SOURCE, HEADLINE_SOURCE, COMMENT_SOURCE)


def story_stream(listings: DataFrame, items: DataFrame, delay: str = POLL_DELAY) -> DataFrame:
    return ing.story_candidates(
        listings.withWatermark("polled_at", delay), items.withWatermark("polled_at", delay), compact=False
    )


def headline_stream(pages: DataFrame) -> DataFrame:
    return ing.headline_candidates(pages)


def comment_stream(searches: DataFrame, pages: DataFrame, delay: str = POLL_DELAY) -> DataFrame:
    return ing.comment_candidates(
        searches.withWatermark("polled_at", delay), pages.withWatermark("polled_at", delay), compact=False
    )


def _still_waiting(spark: SparkSession, folder: str, step: int) -> DataFrame | None:
    """Candidates of the newest poll, which the steps before ``step`` left unpublished."""
    earlier = [v for v in versions(spark, folder) if v < step]
    if not earlier:
        return None
    rows = spark.read.parquet(f"{folder}/v={earlier[-1]}")
    newest = rows.agg(F.max("last_poll")).first()[0]
    return rows.where(F.unix_micros("polled_at") == F.lit(newest))


def _recent_history(spark: SparkSession, deltas: str, index: str, step: int) -> DataFrame | None:
    """Pairs that steps before ``step`` added and that are not in the index of seen ids yet.

    Every MERGE_DELTAS steps they become a generation of the index.
    """
    indexed = [v for v in seen_ids.generations(spark, index) if v < step]
    recent = [v for v in versions(spark, deltas) if (indexed[-1] if indexed else 0) <= v < step]
    if not recent:
        return None
    pairs = read_history(spark, *(f"{deltas}/v={v}" for v in recent))
    if len(recent) < MERGE_DELTAS:
        return pairs
    seen_ids.add_generation(pairs, index, recent[-1] + 1)
    return None


def _publish(
    spark: SparkSession, ready: DataFrame, history: DataFrame, folder: str, feed: str, step: int, log: Log | None = None
) -> None:
    """Publish the posts of ``ready`` that neither ``history`` nor an earlier step holds.

    The history is indexed once; after that, a step reads only the parts that may hold its posts.
    """
    deltas = f"{folder}/history/feed={feed}"
    index = f"{folder}/seen/feed={feed}"
    if 0 not in seen_ids.generations(spark, index):
        seen_ids.add_generation(history.where(F.col("source") == feed), index, 0)
    recent = _recent_history(spark, deltas, index, step)
    known = seen_ids.seen_among(ready, index, step + 1).withColumn("source", F.lit(feed))
    if recent is not None:
        known = known.unionByName(recent.select("id", "source"))
    new = ing.unseen_posts(ready.select(*POST_FIELDS, "polled_at"), known, prefilter=True, source=feed)
    paths = RunPaths(f"{folder}/posts/feed={feed}/step={step}", log or f"{folder}/log", f"{deltas}/v={step}")
    publish_posts(spark, new, paths, segment=step, writer=writer_name(folder))


def run_feed(
    candidates: DataFrame,
    seen: DataFrame,
    folder: str,
    feed: str,
    trigger: Trigger = Trigger(),
    log: Log | None = None,
) -> StreamingQuery:
    """Publish the new posts of one feed's candidate stream; state lives under ``folder``.

    They go to ``log``, a file log or a broker, or else to ``folder/log``.

    Micro-batch n is step 2n; step 2n + 1 is left for ending a run after it. An end that an earlier
    run began but did not complete is completed first, or its posts could be published twice.
    """
    waiting = f"{folder}/waiting/feed={feed}"
    spark, end = candidates.sparkSession, _end_step(candidates.sparkSession, folder, feed)
    begun = end is not None and names(spark, f"{folder}/posts/feed={feed}/step={end}")
    if begun and not is_file(spark, f"{folder}/history/feed={feed}/v={end}/_SUCCESS"):
        _publish_waiting(spark, seen, folder, feed, end, log)

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark, step = batch.sparkSession, 2 * batch_id
        rows = batch.withColumn("last_poll", F.unix_micros("polled_at"))
        held = _still_waiting(spark, waiting, step)
        if held is not None:
            rows = rows.unionByName(held)
        first = F.min_by(F.struct(*batch.columns), "_order").alias("first")
        rows = rows.groupBy("id").agg(first, F.max("last_poll").alias("last_poll")).select("first.*", "last_poll")
        rows.write.mode("overwrite").parquet(f"{waiting}/v={step}")
        rows = spark.read.parquet(f"{waiting}/v={step}")
        first_poll = F.unix_micros("polled_at")
        oldest, newest = rows.agg(F.min(first_poll), F.max("last_poll")).first()
        if oldest != newest:
            _publish(spark, rows.where(first_poll < F.lit(newest)), seen, folder, feed, step, log)

    return _start(candidates.writeStream.outputMode("append").foreachBatch(sink), f"{folder}/checkpoint/{feed}", trigger)


def _end_step(spark: SparkSession, folder: str, feed: str) -> int | None:
    """The step that ends a run after the feed's last micro-batch."""
    steps = versions(spark, f"{folder}/waiting/feed={feed}")
    return steps[-1] + 1 if steps else None


def _publish_waiting(
    spark: SparkSession, seen: DataFrame, folder: str, feed: str, step: int, log: Log | None = None
) -> None:
    _publish(spark, _still_waiting(spark, f"{folder}/waiting/feed={feed}", step), seen, folder, feed, step, log)


def publish_waiting(spark: SparkSession, seen: DataFrame, folder: str, log: Log | None = None) -> None:
    """End a run: publish the newest poll of every feed without waiting for a later one.

    Call it when the feed queries have stopped. A later run on the same folder goes on from there.
    """
    for feed in SOURCES:
        step = _end_step(spark, folder, feed)
        if step is not None:
            _publish_waiting(spark, seen, folder, feed, step, log)


def run_ingest_streams(
    spark: SparkSession,
    streams: dict[str, DataFrame],
    seen: DataFrame,
    folder: str,
    trigger: Trigger = Trigger(),
    log: Log | None = None,
) -> list[StreamingQuery]:
    """Start the three feed queries over the payload ``streams`` (keyed by table name)."""
    candidates = (
        story_stream(streams["story_listings"], streams["story_items"]),
        headline_stream(streams["headline_pages"]),
        comment_stream(streams["video_searches"], streams["comment_pages"]),
    )
    return [run_feed(rows, seen, folder, feed, trigger, log) for rows, feed in zip(candidates, SOURCES)]


def ingest_available(
    spark: SparkSession, streams: dict[str, DataFrame], seen: DataFrame, folder: str, log: Log | None = None
) -> DataFrame:
    """Ingest all payloads that have landed, then return every post published under ``folder``."""
    drain(run_ingest_streams(spark, streams, seen, folder, log=log))
    publish_waiting(spark, seen, folder, log)
    return emitted_posts(spark, folder)


def emitted_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Every post the feed queries published so far."""
    return spark.read.parquet(f"{folder}/posts").select(*POST_FIELDS)
