"""Ingest steps on small made-up feed responses, with the expected rows written out."""

from __future__ import annotations

from feedlens.operators import ingest as ing
from feedlens.schemas import COMMENT_SOURCE, HEADLINE_SOURCE, STORY_SOURCE, TABLES
from feedlens.sources import payloads
from feedlens.streaming.ingest import headline_stream, ingest_available, publish_waiting, run_feed
from feedlens.streaming.jobs import drain

from .helpers import utc

NOON, LATER = utc(2024, 5, 6, 12), utc(2024, 5, 6, 13)


def _table(spark, name, rows):
    """Rows given as dicts; fields left out are null."""
    names = TABLES[name].names
    return spark.createDataFrame([tuple(row.get(x) for x in names) for row in rows], TABLES[name])


def _article(url, title="t", **more):
    return {"url": url, "title": title, "description": None, "author": None, "publishedAt": None, **more}


def _page(category, *articles, polled_at=NOON, language="en"):
    return {"polled_at": polled_at, "category": category, "language": language, "articles": list(articles)}


def _search(query, *videos, polled_at=NOON):
    return {"polled_at": polled_at, "query": query, "items": [{"id": {"videoId": v}} for v in videos]}


def _thread(thread_id, text, likes=None):
    comment = {"textDisplay": text, "authorDisplayName": "ann", "likeCount": likes, "publishedAt": "p"}
    return {"id": thread_id, "snippet": {"topLevelComment": {"snippet": comment}}}


def _comments(video, *threads, polled_at=NOON):
    return {"polled_at": polled_at, "video_id": video, "items": list(threads)}


def test_a_null_element_keeps_its_position(spark):
    pages = _table(spark, "headline_pages", [_page("science", _article("a"), None, _article("c"))])
    assert [(r.position, r.url) for r in payloads.headline_articles(pages).collect()] == [(1, "a"), (2, None), (3, "c")]
    assert [r.position for r in ing.normalize_headlines(payloads.headline_articles(pages)).collect()] == [1, 3]


def test_the_31st_story_is_left_out(spark):
    listings = _table(spark, "story_listings", [{"polled_at": NOON, "ids": list(range(100, 135))}])
    assert [(r.position, r.id) for r in ing.newest_stories(listings).collect()] == [(i + 1, 100 + i) for i in range(30)]


def test_a_story_untitled_at_first_is_taken_once_it_has_a_title(spark):
    listings = _table(spark, "story_listings", [{"polled_at": t, "ids": [7]} for t in (NOON, LATER)])
    items = [{"polled_at": NOON, "id": 7, "title": ""}, {"polled_at": LATER, "id": 7, "title": "Named", "by": "bo"}]
    posts = ing.first_seen(ing.story_candidates(listings, _table(spark, "story_items", items)), source=STORY_SOURCE)
    want = ("7", "hackernews", "Named", "bo", None, "", None, "0", 0, None)
    assert [tuple(r) for r in posts.drop("polled_at").collect()] == [want]


def test_the_first_tracked_category_owns_an_article(spark):
    pages = [_page("general", _article("u")), _page("technology", _article("x"), _article("u")), _page("sport", _article("u"))]
    posts = ing.first_seen(ing.headline_candidates(_table(spark, "headline_pages", pages)), source=HEADLINE_SOURCE)
    assert sorted((r.url, r.topic) for r in posts.collect()) == [("u", "technology"), ("x", "technology")]


def test_a_video_found_twice_and_a_comment_without_likes(spark):
    searches = _table(spark, "video_searches", [_search("stock market", "v"), _search("artificial intelligence", "w", "v")])
    pages = _table(spark, "comment_pages", [_comments("v", _thread("c1", "hello"), _thread("c2", None, 3))])
    assert ing.video_comment_join(searches, pages).count() == 4
    posts = ing.first_seen(ing.comment_candidates(searches, pages), source=COMMENT_SOURCE)
    found = sorted((r.id, r.text, r.topic, r.like_count) for r in posts.collect())
    assert found == [("c1", "hello", "artificial intelligence", 0), ("c2", "", "artificial intelligence", 3)]


def test_a_poll_split_over_micro_batches_gives_the_batch_result(spark, tmp_path):
    """The page and the search that own a post arrive after another one of the same poll."""
    landed = {
        "story_listings": [[{"polled_at": NOON, "ids": [1, 2]}], [{"polled_at": LATER, "ids": [3, 1]}]],
        "story_items": [
            [{"polled_at": NOON, "id": 2, "title": "two"}],
            [{"polled_at": NOON, "id": 1, "title": "one"}, {"polled_at": LATER, "id": 3, "title": "three"}],
        ],
        "headline_pages": [
            [_page("general", _article("u"), _article("old"))],
            [_page("technology", _article("u"))],
            [_page("business", _article("u"), _article("n"), polled_at=LATER)],
        ],
        "video_searches": [[_search("stock market", "v")], [_search("technology news", "v")]],
        "comment_pages": [[_comments("v", _thread("c1", "hello"))]],
    }
    for name, parts in landed.items():
        for i, rows in enumerate(parts):
            _table(spark, name, rows).coalesce(1).write.parquet(str(tmp_path / name / f"part{i}"))
    follow = lambda name: (
        spark.readStream.schema(TABLES[name]).option("maxFilesPerTrigger", "1").parquet(f"{tmp_path}/{name}/part*/*.parquet")
    )
    seen = _table(spark, "seen_posts", [{"id": "3", "source": STORY_SOURCE, "first_seen_at": NOON}])
    posts = ingest_available(spark, {name: follow(name) for name in landed}, seen, str(tmp_path / "run"))
    found = sorted((r.source, r.url or r.text, r.topic) for r in posts.collect())
    assert found == [
        ("hackernews", "one", None),
        ("hackernews", "two", None),
        ("newsapi", "n", "business"),
        ("newsapi", "old", "general"),
        ("newsapi", "u", "technology"),
        ("youtube", "hello", "technology news"),
    ]


def test_an_interrupted_end_of_a_run_is_completed_by_the_next(spark, tmp_path):
    landing, folder, seen = tmp_path / "pages", tmp_path / "run", _table(spark, "seen_posts", [])

    def run(name, *pages):
        _table(spark, "headline_pages", pages).coalesce(1).write.parquet(str(landing / name))
        stream = spark.readStream.schema(TABLES["headline_pages"]).parquet(f"{landing}/*/*.parquet")
        drain([run_feed(headline_stream(stream), seen, str(folder), HEADLINE_SOURCE)])
        publish_waiting(spark, seen, str(folder))

    run("a", _page("science", _article("u"), _article("v")))
    delta = folder / "history" / f"feed={HEADLINE_SOURCE}" / "v=1"
    delta.rename(tmp_path / "lost")  # as after a crash before the history was extended
    run("b", _page("science", _article("v"), _article("w"), polled_at=LATER))
    assert delta.exists()
    for stored in (folder / "posts", folder / "log"):
        assert spark.read.parquet(str(stored)).count() == 3
