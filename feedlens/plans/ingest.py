"""Ingest jobs: from landed feed responses to new posts, published once per (source, id)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.text import headline_text as headline_text_col
from feedlens.functions.text import url_fingerprint as url_fingerprint_col
from feedlens.operators import ingest as ing
from feedlens.operators.enrich import LexiconScorer, non_blank, score_sentiment
from feedlens.operators.metrics import windowed_sentiment
from feedlens.operators.outages import UNUSUAL, outages, request_polls
from feedlens.plans.common import table
from feedlens.plans.publish import RunPaths, complete_history, history_delta, publish_posts, read_history
from feedlens.schemas import COMMENT_SOURCE, HEADLINE_SOURCE, POST_FIELDS, STORY_SOURCE
from feedlens.session import new_run_dir
from feedlens.sources import payloads
from feedlens.sources.files import names
from feedlens.sources.landing import table_path
from feedlens.sources.topics import Log

PAYLOAD_TABLES = ("story_listings", "story_items", "headline_pages", "video_searches", "comment_pages")


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {n: table(spark, root, n) for n in PAYLOAD_TABLES}


# ---------------------------------------------------------------- scans and single steps

def story_payload_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every listed story id with its poll and 1-based position."""
    return payloads.story_ids(table(spark, root, "story_listings"))


def headline_payload_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every headline article with its poll, category, language and position."""
    return payloads.headline_articles(table(spark, root, "headline_pages"))


def comment_payload_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every comment thread with its poll, video and position."""
    return payloads.comment_threads(table(spark, root, "comment_pages")).drop("has_comment")


def newest_stories(spark: SparkSession, root: str) -> DataFrame:
    """First 30 ids of every listing."""
    return ing.newest_stories(table(spark, root, "story_listings"))


def story_lookup_join(spark: SparkSession, root: str) -> DataFrame:
    """Listed ids (first 30) resolved to the items fetched in the same poll."""
    return ing.story_lookup_join(ing.newest_stories(table(spark, root, "story_listings")), table(spark, root, "story_items"))


def titled_story_filter(spark: SparkSession, root: str) -> DataFrame:
    """Story items with a non-empty title."""
    return ing.titled_story_filter(table(spark, root, "story_items"))


def normalize_stories(spark: SparkSession, root: str) -> DataFrame:
    """Every story item as a post, with its poll time."""
    return ing.normalize_stories(table(spark, root, "story_items"))


def tracked_scope_filter(spark: SparkSession, root: str) -> DataFrame:
    """Headline pages and video searches inside the tracked scope."""
    return ing.tracked_scope_filter(table(spark, root, "headline_pages"), table(spark, root, "video_searches"))


def top_headlines_per_category(spark: SparkSession, root: str) -> DataFrame:
    """First 10 articles of every headline page."""
    return ing.top_headlines_per_category(table(spark, root, "headline_pages"))


def normalize_headlines(spark: SparkSession, root: str) -> DataFrame:
    """Every usable headline article as a post, with poll, language and position."""
    return ing.normalize_headlines(payloads.headline_articles(table(spark, root, "headline_pages")))


def newest_videos_and_comments(spark: SparkSession, root: str) -> DataFrame:
    """First 5 videos of every search and first 20 threads of each of their pages."""
    return ing.newest_videos_and_comments(table(spark, root, "video_searches"), table(spark, root, "comment_pages")).select(
        "polled_at", "query", "video_position", "video_id", "thread_position", "thread_id"
    )


def video_comment_join(spark: SparkSession, root: str) -> DataFrame:
    """Every search video joined to the threads of its same-poll comment pages."""
    return ing.video_comment_join(table(spark, root, "video_searches"), table(spark, root, "comment_pages")).drop("has_comment")


def normalize_comments(spark: SparkSession, root: str) -> DataFrame:
    """Every usable comment thread as a post, with its poll time."""
    return ing.normalize_comments(ing.video_comment_join(table(spark, root, "video_searches"), table(spark, root, "comment_pages")))


def _article_elements(spark: SparkSession, root: str) -> DataFrame:
    pages = table(spark, root, "headline_pages")
    return pages.select(F.explode("articles").alias("a")).filter(F.col("a").isNotNull())


def url_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """The post id of every distinct article URL (null counted as one value)."""
    urls = _article_elements(spark, root).select(F.col("a.url").alias("url")).distinct()
    return urls.select("url", url_fingerprint_col(F.col("url")).alias("id"))


def headline_text(spark: SparkSession, root: str) -> DataFrame:
    """The post text of every distinct (title, description) pair with a title."""
    pairs = (
        _article_elements(spark, root)
        .select(F.col("a.title").alias("title"), F.col("a.description").alias("description"))
        .filter(F.col("title").isNotNull())
        .distinct()
    )
    return pairs.select("title", "description", headline_text_col(F.col("title"), F.col("description")).alias("text"))


def union_raw_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts of the three feeds in one frame, duplicates kept."""
    t = _tables(spark, root)
    return ing.union_raw_posts(
        ing.normalize_stories(t["story_items"]),
        ing.normalize_headlines(payloads.headline_articles(t["headline_pages"])),
        ing.normalize_comments(ing.video_comment_join(t["video_searches"], t["comment_pages"])),
    )


# ---------------------------------------------------------------- dedup and history

FEED_SOURCES = (STORY_SOURCE, HEADLINE_SOURCE, COMMENT_SOURCE)


def _first_seen_feeds(t: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        ing.first_seen(ing.story_candidates(t["story_listings"], t["story_items"]), source=STORY_SOURCE),
        ing.first_seen(ing.headline_candidates(t["headline_pages"]), source=HEADLINE_SOURCE),
        ing.first_seen(ing.comment_candidates(t["video_searches"], t["comment_pages"]), source=COMMENT_SOURCE),
    )


def _first_seen_all(t: dict[str, DataFrame]) -> DataFrame:
    s, h, c = _first_seen_feeds(t)
    return s.unionByName(h).unionByName(c)


def first_seen_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One post per (source, id) of the three feeds, the first in each feed's order."""
    return _first_seen_all(_tables(spark, root)).select(*POST_FIELDS)


def _unseen_with_time(spark: SparkSession, root: str, history: DataFrame | None = None) -> DataFrame:
    hist = history if history is not None else table(spark, root, "seen_posts")
    feeds = [ing.unseen_posts(f, hist, source=s) for f, s in zip(_first_seen_feeds(_tables(spark, root)), FEED_SOURCES)]
    return feeds[0].unionByName(feeds[1]).unionByName(feeds[2])


def unseen_posts_anti_join(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated posts that no earlier run emitted."""
    return _unseen_with_time(spark, root).select(*POST_FIELDS)


def seen_history_merge(spark: SparkSession, root: str) -> DataFrame:
    """The seen history after this run's posts, written as a new table and read back."""
    out = f"{new_run_dir(spark, 'seen-history')}/seen_posts"
    merged = ing.merge_history(table(spark, root, "seen_posts"), _unseen_with_time(spark, root))
    merged.write.parquet(out)
    return read_history(spark, out)


def post_topic_sink(spark: SparkSession, root: str) -> DataFrame:
    """New posts as keyless JSON records for their raw topic, appended to a log and returned."""
    from feedlens.plans.publish import post_records
    from feedlens.sources.topics import append_records

    run = new_run_dir(spark, "post-records")
    post_records(_unseen_with_time(spark, root)).write.parquet(f"{run}/records")
    records = spark.read.parquet(f"{run}/records")
    append_records(spark, records.select("topic", "value"), f"{run}/log")
    return records


# ---------------------------------------------------------------- whole jobs

def _ingest_one_feed(
    spark: SparkSession, root: str, feed: int, name: str, log: Log | None, history: str | None
) -> DataFrame:
    """Emit the feed's new posts to ``log`` and add them to the deltas kept under ``history``.

    Runs that share a ``history`` folder emit a post once between them. Without the two folders, a
    run keeps both among its own outputs.
    """
    t = _tables(spark, root)
    run = new_run_dir(spark, name)
    _first_seen_feeds(t)[feed].write.parquet(f"{run}/first_seen")
    posts = spark.read.parquet(f"{run}/first_seen")
    seen, paths = table(spark, root, "seen_posts"), RunPaths.under(run)
    if history and log:
        complete_history(spark, log, history)
    if history and names(spark, f"{history}/run=*"):
        seen = seen.unionByName(read_history(spark, history).select(seen.columns))
    new = ing.unseen_posts(posts, seen, prefilter=True, source=FEED_SOURCES[feed])
    delta = history_delta(history) if history else paths.history_out
    staged = publish_posts(spark, new, RunPaths(paths.posts, log or paths.log, delta))
    return staged.select(*POST_FIELDS)


def ingest_story_posts(
    spark: SparkSession, root: str, log: Log | None = None, history: str | None = None
) -> DataFrame:
    """Whole story job: new posts from listings and items, published to raw.hackernews."""
    return _ingest_one_feed(spark, root, 0, "ingest-stories", log, history)


def ingest_headline_posts(
    spark: SparkSession, root: str, log: Log | None = None, history: str | None = None
) -> DataFrame:
    """Whole headline job: new posts keyed by URL hash, published to raw.newsapi."""
    return _ingest_one_feed(spark, root, 1, "ingest-headlines", log, history)


def ingest_comment_posts(
    spark: SparkSession, root: str, log: Log | None = None, history: str | None = None
) -> DataFrame:
    """Whole comment job: new posts from tracked searches' comments, published to raw.youtube."""
    return _ingest_one_feed(spark, root, 2, "ingest-comments", log, history)


def ingest_runs(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    history_path: str,
    folder: str,
    start: dt.date,
    days: int,
    log: Log | None = None,
    history_out: str | None = None,
    then: Callable[[int, DataFrame], None] = lambda run, posts: None,
) -> DataFrame:
    """Run the three feeds once per UTC day, each run against the history the runs before wrote.

    One pass over the payloads finds every post's first occurrence within each day (the same
    post the three feed jobs would keep from that day's rows) and stages it partitioned by
    day. The history is read once and cut to the posts of these days. Run ``i`` then reads only its
    day, drops what that cut and the deltas of the runs before it hold, publishes the rest and
    writes its own delta. Returns every emitted post with ``run``, its 1-based day.

    ``log`` and ``history_out`` name a message log and a folder of history deltas that outlast this
    call, else both stay in ``folder``. ``then`` is called after each run with its number and posts.
    """
    lo = dt.datetime.combine(start, dt.time(), tzinfo=dt.timezone.utc)
    hi = lo + dt.timedelta(days=days)
    in_range = {
        n: df.filter((F.col("polled_at") >= F.lit(lo)) & (F.col("polled_at") < F.lit(hi))) for n, df in tables.items()
    }
    day = (F.floor((F.unix_micros("polled_at") - F.lit(int(lo.timestamp()) * 1_000_000)) / F.lit(86_400_000_000)) + 1).cast("int")
    feeds = (
        ing.story_candidates(in_range["story_listings"], in_range["story_items"]),
        ing.headline_candidates(in_range["headline_pages"]),
        ing.comment_candidates(in_range["video_searches"], in_range["comment_pages"]),
    )
    daily = [ing.first_seen(c.withColumn("run", day), ("run",), src) for c, src in zip(feeds, FEED_SOURCES)]
    daily = reduce(DataFrame.unionByName, daily)
    daily.write.partitionBy("run").parquet(f"{folder}/daily")
    # Days without any post leave no file to tell the columns.
    staged = spark.read.schema(daily.schema).parquet(f"{folder}/daily")
    if history_out and log:
        complete_history(spark, log, history_out)
    past = [history_path] + [f"{history_out}/{name}" for name in (names(spark, f"{history_out}/run=*") if history_out else [])]
    known = read_history(spark, *past).join(staged.select("source", "id"), ["source", "id"], "left_semi")
    known.write.parquet(f"{folder}/known")
    history_paths = [f"{folder}/known"]
    for i in range(1, days + 1):
        history = read_history(spark, *history_paths)
        todays = staged.filter(F.col("run") == F.lit(i)).drop("run")
        new = ing.unseen_posts(todays, history, prefilter=True)
        delta = history_delta(history_out) if history_out else f"{folder}/history/run={i}"
        paths = RunPaths(f"{folder}/posts/run={i}", log or f"{folder}/log", delta)
        then(i, publish_posts(spark, new, paths, segment=None if log else i))
        history_paths.append(paths.history_out)
    posts = spark.read.parquet(f"{folder}/posts")
    return posts.select(F.col("run").cast("int").alias("run"), *POST_FIELDS)


def incremental_poll_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The three ingest jobs run day by day over the landed week, extending one history."""
    return ingest_runs(
        spark,
        _tables(spark, root),
        table_path(root, "seen_posts"),
        new_run_dir(spark, "incremental-ingest"),
        dt.date(2024, 5, 6),
        7,
    )


def payloads_to_window_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Landed payloads to new posts, word-list sentiment and 5-minute metrics by poll time."""
    posts = non_blank(_unseen_with_time(spark, root))
    scorer = LexiconScorer.from_table(table(spark, root, "lexicon_terms"))
    scored = score_sentiment(posts, scorer)
    return windowed_sentiment(scored, time_col="polled_at")


def producer_outages(spark: SparkSession, root: str, unusual: float = UNUSUAL) -> DataFrame:
    """Times in which a feed's request had no successful response for over ``unusual`` times as long as usual.

    They show a producer that failed, or one that stopped and has not come back.
    """
    responses = [table(spark, root, name) for name in ("story_listings", "headline_pages", "video_searches")]
    times = reduce(DataFrame.unionByName, (df.select("polled_at") for df in responses))
    return outages(request_polls(*responses), times.agg(F.max("polled_at")), unusual)


def ingest_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Rows per feed after each ingest step: listed, within the request limit, resolved (a
    fetched item or thread; for headlines an article that is present), usable, first seen,
    and new (absent from the seen history).

    Shows where each feed loses rows (dead items, blank titles, repeats, ids already emitted).
    For comments the first two steps count videos and the later ones threads.
    """
    t, seen = _tables(spark, root), table(spark, root, "seen_posts")
    stories = ing.story_lookup_join(ing.newest_stories(t["story_listings"]), t["story_items"])
    pages = ing.tracked_headline_pages(t["headline_pages"])
    searches = ing.tracked_searches(t["video_searches"])
    threads = ing.newest_videos_and_comments(searches, t["comment_pages"])
    feeds = [
        (
            STORY_SOURCE,
            ing.listed_elements(t["story_listings"], "ids", ing.STORIES_PER_LISTING),
            stories.select(F.col("id").cast("string"), F.lit(True).alias("resolved"), ing.has_title().alias("usable")),
        ),
        (
            HEADLINE_SOURCE,
            ing.listed_elements(pages, "articles", ing.HEADLINES_PER_PAGE),
            ing.top_headlines_per_category(pages).select(
                url_fingerprint_col(F.col("url")).alias("id"),
                F.coalesce("url", "title", "description", "author", "published_at").isNotNull().alias("resolved"),
                ing.is_usable_article().alias("usable"),
            ),
        ),
        (
            COMMENT_SOURCE,
            ing.listed_elements(searches, "items", ing.VIDEOS_PER_SEARCH),
            threads.select(F.col("thread_id").alias("id"), F.lit(True).alias("resolved"), ing.is_usable_thread().alias("usable")),
        ),
    ]
    parts = []
    for source, listed, fetched in feeds:
        parts.append(_as_steps(source, 1, listed))
        parts.append(_as_steps(source, 3, ing.post_counts(fetched, seen, source)))
    return reduce(DataFrame.unionByName, parts)


def _as_steps(source: str, first: int, counts: DataFrame) -> DataFrame:
    """The columns of a one-row frame of counts as one row per step, numbered from ``first``."""
    steps = [
        F.struct(F.lit(source).alias("feed"), F.lit(i).alias("step"), F.lit(name).alias("stage"), F.col(name).alias("n"))
        for i, name in enumerate(counts.columns, first)
    ]
    return counts.select(F.inline(F.array(*steps)))
