"""From landed feed responses to new posts: limits, lookups, normalizing, dedup and history.

Every feed ends in the same ten post fields. "First seen wins" dedup is a grouped ``min_by``
over each feed's order, which Spark runs as a partial aggregate before the shuffle: a post
repeated in every poll (a trending video, a long-lived headline) is reduced on the map side,
so no single task receives all of its copies. The seen-history check is an anti join against
the history's deduplicated keys; per feed it runs on id alone, so both sides arrive already
partitioned by their aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.text import headline_text, url_fingerprint
from feedlens.schemas import COMMENT_SOURCE, HEADLINE_SOURCE, POST_FIELDS, STORY_SOURCE
from feedlens.sources.payloads import (
    headline_articles,
    search_videos,
    story_ids,
    thread_columns,
)

# What the feeds track, in priority order: an earlier category or query owns a post that
# two of them return in the same poll.
STORIES_PER_LISTING = 30
HEADLINE_CATEGORIES = ("technology", "business", "science", "health", "general")
HEADLINE_LANGUAGE = "en"
HEADLINES_PER_PAGE = 10
VIDEO_QUERIES = ("artificial intelligence", "technology news", "stock market")
VIDEOS_PER_SEARCH = 5
THREADS_PER_PAGE = 20


def _null_str() -> Column:
    return F.lit(None).cast("string")


def _null_int() -> Column:
    return F.lit(None).cast("int")


# ---------------------------------------------------------------- stories

def newest_stories(listings: DataFrame, n: int = STORIES_PER_LISTING) -> DataFrame:
    """First ``n`` ids of every newest-first listing as (polled_at, position, id)."""
    return story_ids(listings, n)


def story_lookup_join(entries: DataFrame, items: DataFrame) -> DataFrame:
    """Listed ids resolved to the items fetched in the same poll; unresolved ids give no row."""
    return entries.join(items, ["polled_at", "id"], "inner").select(
        "polled_at", "position", "id", "title", "url", "score", "by", "time"
    )


def has_title() -> Column:
    """Whether a story's title has at least one character (white space counts as a character)."""
    return F.col("title").isNotNull() & (F.length("title") > 0)


def titled_story_filter(items: DataFrame) -> DataFrame:
    """Items with a title of at least one character."""
    return items.filter(has_title())


def story_post_columns() -> list[Column]:
    """The ten post fields of a story item, with the feed's defaults for missing values."""
    return [
        F.col("id").cast("string").alias("id"),
        F.lit(STORY_SOURCE).alias("source"),
        F.col("title").alias("text"),
        F.coalesce(F.col("by"), F.lit("")).alias("author"),
        _null_str().alias("topic"),
        F.coalesce(F.col("url"), F.lit("")).alias("url"),
        _null_str().alias("video_id"),
        F.coalesce(F.col("time").cast("string"), F.lit("0")).alias("created_at"),
        F.coalesce(F.col("score"), F.lit(0)).cast("int").alias("score"),
        _null_int().alias("like_count"),
    ]


def normalize_stories(items: DataFrame, keep: Sequence[str] = ("polled_at",)) -> DataFrame:
    """Every story item as a post (repeats kept), plus the ``keep`` columns."""
    return items.select(*keep, *story_post_columns())


def story_candidates(
    listings: DataFrame, items: DataFrame, n: int = STORIES_PER_LISTING, compact: bool = True
) -> DataFrame:
    """Normalized story posts of every titled fetch, with their feed order (polled_at, position).

    With ``compact`` both join sides are first reduced per (polled_at, id): the earliest listed
    position, and the distinct titled item versions. Landed copies then collapse on the map side
    before any shuffle instead of multiplying through the join, and the reduced sides arrive
    already partitioned on the join key. Streams pass ``compact=False`` (no aggregate may precede
    a stream-stream join); dedup afterwards gives the same posts either way.
    """
    entries = newest_stories(listings, n)
    fetched = titled_story_filter(items)
    if compact:
        entries = entries.filter(F.col("id").isNotNull()).groupBy("polled_at", "id").agg(F.min("position").alias("position"))
        versions = fetched.groupBy("polled_at", "id").agg(
            F.collect_set(F.struct("title", "url", "score", "by", "time")).alias("_v")
        )
        fetched = versions.select("polled_at", "id", F.explode("_v").alias("_i")).select("polled_at", "id", "_i.*")
    joined = story_lookup_join(entries, fetched)
    return joined.select("polled_at", "position", *story_post_columns()).withColumn(
        "_order", F.struct("polled_at", "position")
    )


# ---------------------------------------------------------------- headlines

def tracked_headline_pages(
    pages: DataFrame, categories: Sequence[str] = HEADLINE_CATEGORIES, language: str = HEADLINE_LANGUAGE
) -> DataFrame:
    """Headline pages of the tracked language and categories (exact, case-sensitive match)."""
    return pages.filter((F.col("language") == F.lit(language)) & F.col("category").isin(list(categories)))


def tracked_searches(searches: DataFrame, queries: Sequence[str] = VIDEO_QUERIES) -> DataFrame:
    """Video searches of the tracked queries (exact match)."""
    return searches.filter(F.col("query").isin(list(queries)))


def tracked_scope_filter(
    pages: DataFrame,
    searches: DataFrame,
    categories: Sequence[str] = HEADLINE_CATEGORIES,
    language: str = HEADLINE_LANGUAGE,
    queries: Sequence[str] = VIDEO_QUERIES,
) -> DataFrame:
    """Passing pages and searches as (feed, polled_at, scope, n_items)."""
    p = tracked_headline_pages(pages, categories, language).select(
        F.lit(HEADLINE_SOURCE).alias("feed"), "polled_at", F.col("category").alias("scope"),
        F.size("articles").alias("_n"), F.col("articles").isNull().alias("_null"),
    )
    s = tracked_searches(searches, queries).select(
        F.lit(COMMENT_SOURCE).alias("feed"), "polled_at", F.col("query").alias("scope"),
        F.size("items").alias("_n"), F.col("items").isNull().alias("_null"),
    )
    both = p.unionByName(s)
    return both.select("feed", "polled_at", "scope", F.when(~F.col("_null"), F.col("_n")).cast("int").alias("n_items"))


def top_headlines_per_category(pages: DataFrame, n: int = HEADLINES_PER_PAGE) -> DataFrame:
    """First ``n`` elements of every page in response order; null elements keep their place."""
    return headline_articles(pages, n)


def headline_post_columns() -> list[Column]:
    """The ten post fields of an article, with the feed's defaults for missing values."""
    return [
        url_fingerprint(F.col("url")).alias("id"),
        F.lit(HEADLINE_SOURCE).alias("source"),
        headline_text(F.col("title"), F.col("description")).alias("text"),
        F.coalesce(F.col("author"), F.lit("")).alias("author"),
        F.col("category").alias("topic"),
        F.col("url"),
        _null_str().alias("video_id"),
        F.coalesce(F.col("published_at"), F.lit("")).alias("created_at"),
        _null_int().alias("score"),
        _null_int().alias("like_count"),
    ]


def is_usable_article() -> Column:
    """Whether an article has a url and a title (an empty url is still a url)."""
    return F.col("url").isNotNull() & F.col("title").isNotNull()


def usable_articles(articles: DataFrame) -> DataFrame:
    """Non-null articles with a url and a title."""
    return articles.filter(is_usable_article())


def normalize_headlines(articles: DataFrame, keep: Sequence[str] = ("polled_at", "language", "position")) -> DataFrame:
    """Every usable article as a post keyed by its URL hash (repeats kept), plus ``keep``."""
    return usable_articles(articles).select(*keep, *headline_post_columns())


def headline_candidates(
    pages: DataFrame,
    categories: Sequence[str] = HEADLINE_CATEGORIES,
    language: str = HEADLINE_LANGUAGE,
    n: int = HEADLINES_PER_PAGE,
) -> DataFrame:
    """Normalized posts of tracked pages with their feed order (polled_at, category, position)."""
    arts = usable_articles(top_headlines_per_category(tracked_headline_pages(pages, categories, language), n))
    rank = F.array_position(F.array(*[F.lit(c) for c in categories]), F.col("category"))
    return arts.select("polled_at", "position", rank.alias("_rank"), *headline_post_columns()).withColumn(
        "_order", F.struct("polled_at", "_rank", "position")
    )


# ---------------------------------------------------------------- comments

def _page_thread_rows(
    videos: DataFrame, pages: DataFrame, thread_limit: int | None
) -> DataFrame:
    """Join search videos to the comment pages of the same poll, then expand the threads.

    Pages are cut to their first ``thread_limit`` threads before the join so that the shuffle
    carries only what is kept.
    """
    items = F.col("items") if thread_limit is None else F.slice("items", 1, thread_limit)
    cut = pages.select("polled_at", "video_id", items.alias("items"))
    joined = videos.join(cut, ["polled_at", "video_id"], "inner")
    exploded = joined.select(
        "polled_at", "query", "video_position", "video_id", F.posexplode("items").alias("_pos", "t")
    )
    return exploded.select(
        "polled_at", "query", "video_position", "video_id",
        (F.col("_pos") + 1).cast("int").alias("thread_position"),
        *thread_columns(F.col("t")),
    )


def video_comment_join(searches: DataFrame, pages: DataFrame) -> DataFrame:
    """Every search video joined to its same-poll comment pages, one row per thread."""
    return _page_thread_rows(search_videos(searches), pages, None)


def newest_videos_and_comments(
    searches: DataFrame, pages: DataFrame, n_videos: int = VIDEOS_PER_SEARCH, n_threads: int = THREADS_PER_PAGE
) -> DataFrame:
    """First ``n_videos`` of each search, first ``n_threads`` of each of their pages."""
    return _page_thread_rows(search_videos(searches, n_videos), pages, n_threads)


def comment_post_columns() -> list[Column]:
    """The ten post fields of a comment thread, with the feed's defaults for missing values."""
    return [
        F.col("thread_id").alias("id"),
        F.lit(COMMENT_SOURCE).alias("source"),
        F.coalesce(F.col("text_display"), F.lit("")).alias("text"),
        F.coalesce(F.col("author_display_name"), F.lit("")).alias("author"),
        F.col("query").alias("topic"),
        _null_str().alias("url"),
        F.col("video_id"),
        F.coalesce(F.col("published_at"), F.lit("")).alias("created_at"),
        _null_int().alias("score"),
        F.coalesce(F.col("like_count"), F.lit(0)).cast("int").alias("like_count"),
    ]


def is_usable_thread() -> Column:
    """Whether a thread has an id and a top-level comment."""
    return F.col("thread_id").isNotNull() & F.col("has_comment")


def usable_threads(threads: DataFrame) -> DataFrame:
    """Threads with an id and a top-level comment."""
    return threads.filter(is_usable_thread())


def normalize_comments(threads: DataFrame, keep: Sequence[str] = ("polled_at",)) -> DataFrame:
    """Every usable thread as a post; the search query becomes its topic (repeats kept)."""
    return usable_threads(threads).select(*keep, *comment_post_columns())


def comment_candidates(
    searches: DataFrame,
    pages: DataFrame,
    queries: Sequence[str] = VIDEO_QUERIES,
    n_videos: int = VIDEOS_PER_SEARCH,
    n_threads: int = THREADS_PER_PAGE,
    compact: bool = True,
) -> DataFrame:
    """Normalized comment posts with their feed order (polled_at, query, video, thread).

    With ``compact`` both join sides are first reduced per (polled_at, video_id): the search
    hit that ranks first (query order, then position), and the distinct versions of the page's
    first ``n_threads`` threads. A video listed by several searches, or a page landed many
    times, then joins once, and copies collapse on the map side before the shuffle.
    """
    rank = F.array_position(F.array(*[F.lit(q) for q in queries]), F.col("query"))
    if not compact:
        threads = usable_threads(
            newest_videos_and_comments(tracked_searches(searches, queries), pages, n_videos, n_threads)
        )
        return threads.select(
            "polled_at", "video_position", "thread_position", rank.alias("_rank"), *comment_post_columns()
        ).withColumn("_order", F.struct("polled_at", "_rank", "video_position", "thread_position"))
    videos = (
        search_videos(tracked_searches(searches, queries), n_videos)
        .filter(F.col("video_id").isNotNull())
        .groupBy("polled_at", "video_id")
        .agg(F.min(F.struct(rank.alias("_rank"), F.col("video_position"), F.col("query"))).alias("_v"))
        .select("polled_at", "video_id", "_v._rank", "_v.video_position", "_v.query")
    )
    page_versions = (
        pages.select("polled_at", "video_id", F.slice("items", 1, n_threads).alias("items"))
        .filter(F.size("items") > 0)
        .groupBy("polled_at", "video_id")
        .agg(F.collect_set("items").alias("_p"))
        .select("polled_at", "video_id", F.explode("_p").alias("items"))
    )
    joined = videos.join(page_versions, ["polled_at", "video_id"], "inner")
    threads = joined.select(
        "polled_at", "query", "_rank", "video_position", "video_id", F.posexplode("items").alias("_pos", "t")
    ).select(
        "polled_at", "query", "_rank", "video_position", "video_id",
        (F.col("_pos") + 1).cast("int").alias("thread_position"),
        *thread_columns(F.col("t")),
    )
    return usable_threads(threads).select(
        "polled_at", "video_position", "thread_position", "_rank", *comment_post_columns()
    ).withColumn("_order", F.struct("polled_at", "_rank", "video_position", "thread_position"))


# ---------------------------------------------------------------- all feeds

def union_raw_posts(*frames: DataFrame) -> DataFrame:
    """Posts of several feeds aligned by name, duplicates kept; missing fields are null."""
    cols = ("polled_at",) + POST_FIELDS
    out = frames[0].select(*cols)
    for f in frames[1:]:
        out = out.unionByName(f.select(*cols), allowMissingColumns=True)
    return out


def first_seen(candidates: DataFrame, extra_keys: Sequence[str] = (), source: str | None = None) -> DataFrame:
    """One post per (source, id): the first by the ``_order`` column; adds its ``polled_at``.

    ``extra_keys`` split the groups further (for instance one group per day). For the
    candidates of a single feed pass its ``source``: the groups are then keyed by id alone, so
    the result is partitioned the way a later anti join on id needs it. Ties in ``_order``
    between differing rows may keep either.
    """
    payload = F.struct(*[F.col(c) for c in POST_FIELDS if c not in ("source", "id")], F.col("polled_at"))
    keys = ("id", *extra_keys) if source is not None else ("source", "id", *extra_keys)
    best = candidates.groupBy(*keys).agg(F.min_by(payload, F.col("_order")).alias("p"))
    src = F.lit(source).alias("source") if source is not None else F.col("source")
    return best.select(
        *[src if c == "source" else F.col(c) if c == "id" else F.col(f"p.{c}").alias(c) for c in POST_FIELDS],
        F.col("p.polled_at").alias("polled_at"),
        *extra_keys,
    )


def unseen_posts(
    posts: DataFrame, history: DataFrame, prefilter: bool = False, source: str | None = None
) -> DataFrame:
    """Posts whose exact (source, id) is absent from the history; repeats in it change nothing.

    The history's keys are deduplicated first, so copies of one pair collapse map-side before
    the shuffle. For the posts of a single feed pass its ``source``: the join then runs on id
    alone against that source's history, matching how ``first_seen`` partitioned the posts, so
    neither side is shuffled twice.

    The history only grows. With ``prefilter`` it is first semi-joined to the keys of the new
    posts (adaptive execution broadcasts those keys when it measures them small, so the
    history is only scanned, never shuffled whole), and the posts are anti-joined to that
    small overlap. This reads ``posts`` twice, so use it when they are already materialized.
    """
    if source is not None:
        keys = ["id"]
        right = history.filter(F.col("source") == F.lit(source)).select("id")
    else:
        keys = ["source", "id"]
        right = history.select("source", "id")
    if prefilter:
        right = right.join(posts.select(*keys), keys, "left_semi")
    right = right.distinct()
    return posts.join(right, keys, "left_anti").select(
        *POST_FIELDS, *[c for c in posts.columns if c not in POST_FIELDS]
    )


def new_history_rows(emitted: DataFrame) -> DataFrame:
    """The (id, source, first_seen_at) rows that emitted posts add to the seen history."""
    return emitted.select("id", "source", F.col("polled_at").alias("first_seen_at"))


def merge_history(history: DataFrame, emitted: DataFrame) -> DataFrame:
    """History plus the emitted posts: one row per (source, id), earliest first_seen_at.

    ``emitted`` needs source, id and polled_at (the time of the kept occurrence). Merging the
    same posts again gives the same table.
    """
    new = new_history_rows(emitted)
    return (
        history.select("id", "source", "first_seen_at")
        .unionByName(new)
        .groupBy("source", "id")
        .agg(F.min("first_seen_at").alias("first_seen_at"))
        .select("id", "source", "first_seen_at")
    )


# ---------------------------------------------------------------- counts

def listed_elements(responses: DataFrame, elements: str, limit: int) -> DataFrame:
    """One row: elements ``listed`` in all responses, and those ``within_limit`` of each."""
    size = F.when(F.col(elements).isNotNull(), F.size(elements)).otherwise(0)
    total = lambda n: F.coalesce(F.sum(n), F.lit(0)).cast("long")
    return responses.agg(total(size).alias("listed"), total(F.least(size, F.lit(limit))).alias("within_limit"))


def post_counts(fetched: DataFrame, history: DataFrame, source: str) -> DataFrame:
    """One row: ``resolved`` and ``usable`` elements of a feed, its ``first_seen`` and ``new`` posts.

    ``fetched`` holds each element's post ``id`` and the flags ``resolved`` and ``usable``. All four
    counts come from one pass that first adds up the elements of each post.
    """
    posts = fetched.groupBy("id").agg(F.count_if("resolved").alias("resolved"), F.count_if("usable").alias("usable"))
    seen = history.filter(F.col("source") == F.lit(source)).select("id").distinct().withColumn("seen", F.lit(True))
    first = F.col("usable") > 0
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    return posts.join(seen, "id", "left").agg(
        total("resolved"),
        total("usable"),
        F.count_if(first).alias("first_seen"),
        F.count_if(first & F.col("seen").isNull()).alias("new"),
    )
