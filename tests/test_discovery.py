"""Archive, format profile, relabelling, rankings, associations and subjects against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedlens.functions.messages import decode_posts
from feedlens.functions.profile import field_profile
from feedlens.operators import archive as ar
from feedlens.operators import associations, subjects
from feedlens.operators.enrich import Gazetteer, LexiconScorer
from feedlens.operators.quantiles import exact_percentiles
from feedlens.plans import archive, metrics, streams, trends
from feedlens.plans.common import log_path
from feedlens.schemas import ENRICHED_TOPIC
from feedlens.sources.topics import FileTransport, read_log
from feedlens.streaming import store
from feedlens.streaming.archive import read_lost, records_path
from feedlens.streaming.sinks import write_batch

from .helpers import log_frame, utc

KEPT = ("PERSON", "ORG", "GPE")


def parts_of(log, n):
    """The records of a log in ``n`` stretches, by offset within each partition."""
    place = F.ntile(n).over(Window.partitionBy("topic", "partition").orderBy("offset"))
    cut = log.withColumn("part", place).persist()
    return [cut.where(F.col("part") == i + 1).drop("part") for i in range(n)]


def entities_of(row):
    return {(e.text, e.label) for e in row.entities or [] if e and e.text is not None and e.label in KEPT}


# ------------------------------------------------------------------ archive

def test_runs_over_parts_of_the_log_archive_each_record_once(spark, small, tmp_path):
    landing, folder = tmp_path / "landing", str(tmp_path / "archive")
    log, rows = read_log(spark, log_path(small)), lambda df: sorted(map(str, map(tuple, df.collect())))
    for number, part in enumerate(parts_of(log, 3)):
        part.coalesce(1).write.parquet(str(landing / "topic_messages.parquet" / f"part{number}"))
        for file in (landing / "topic_messages.parquet" / f"part{number}").glob("*.parquet"):
            file.rename(landing / "topic_messages.parquet" / f"{number}.parquet")
        held = archive.log_archive(spark, str(landing), folder)
    want = rows(archive.log_archive(spark, small, str(tmp_path / "once")))
    assert rows(held) == want and rows(archive.log_archive(spark, str(landing), folder)) == want
    assert held.agg(F.sum("records")).first()[0] == log.count()
    kept = records_path(folder)
    assert rows(metrics.topic_replay_scan(spark, small, log=kept)) == rows(metrics.topic_replay_scan(spark, small))


def test_missing_offsets_are_found_within_and_between_blocks_and_runs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ar, "BLOCK", 10)
    runs = [[*range(3, 8), *range(9, 25)], [8, *range(50, 60), *range(61, 63)]]
    for run, offsets in enumerate(runs):
        records = spark.createDataFrame([("t", 0, o) for o in offsets] + [("t", 1, run)], "topic string, partition int, offset long")
        write_batch(ar.stretches(records), str(tmp_path / "stretches"), run)
    found = sorted(tuple(r)[1:] for r in read_lost(spark, str(tmp_path)).collect())
    assert found == [(0, 25, 49), (0, 60, 60)]


def test_fields_are_counted_by_type_and_lost_values_are_seen(spark):
    values = ['{"id": "a", "score": 7, "x": 1}', '{"id": 5, "score": "7", "te\\u0078t": "t"}', '{"score": 1.5, "entities": []}']
    values += ['{"score": 3000000000, "text": null, "entities": {}}', '[{"id": "a"}]', '{"id": "a"} x', '{"id": ', "", "{}", None]
    records = [("raw.newsapi", 0, i, utc(2024, 5, 6, i), v) for i, v in enumerate(values)]
    found = {(r.field, r.type): (r.records, r.lost, r.first_seen.hour, r.last_seen.hour) for r in field_profile(log_frame(spark, records)).collect()}
    assert found == {
        ("id", "string"): (1, 0, 0, 0),
        ("id", "number"): (1, 0, 1, 1),
        ("score", "number"): (3, 2, 0, 3),
        ("score", "string"): (1, 1, 1, 1),
        ("x", "number"): (1, 1, 0, 0),
        ("text", "string"): (1, 0, 1, 1),
        ("text", "null"): (1, 0, 3, 3),
        ("entities", "array"): (1, 0, 2, 2),
        ("entities", "object"): (1, 1, 3, 3),
    }


# ------------------------------------------------------------------ relabelling

def test_new_labels_replace_old_ones_in_the_store_and_stay(spark, small, tmp_path):
    folder = str(tmp_path / "store")
    before = {(r.source, r.id): r for r in trends.enriched_post_store(spark, small, folder).collect()}
    first = {(r.source, r.id): r for r in trends.relabel_history(spark, small, folder).collect()}
    after = {(r.source, r.id): r for r in store.read_posts(spark, folder).collect()}
    assert after.keys() == before.keys() and 0 < len(first) < len(before)
    for key, old in before.items():
        new, labels = after[key], ("sentiment", "confidence", "entities")
        assert all(new[name] == old[name] for name in old.asDict() if name not in labels)
        if key in first:
            row = first[key]
            assert (row.old_sentiment, row.old_confidence, row.changed) == (old.sentiment, old.confidence, old.sentiment != new.sentiment)
            assert all(new[name] == row[name] for name in labels)
        else:
            assert not (old.text or "")[:512].strip() and all(new[name] == old[name] for name in labels)
    again = trends.relabel_history(spark, small, folder).collect()
    assert not any(r.changed for r in again)
    assert {(r.source, r.id): r.sentiment for r in again} == {key: r.sentiment for key, r in first.items()}
    # A made-up model that knows no word gives every post the same label.
    other = trends.relabel_history(spark, small, folder, LexiconScorer([], []), Gazetteer([])).collect()
    assert len({r.sentiment for r in other}) == 1 and all(r.entities == [] for r in other)


# ------------------------------------------------------------------ entities

def test_pairs_of_entities_equal_counting_by_hand(spark, odd, small):
    for root in (odd, small):
        posts = trends.current_posts(spark, root, ["sentiment", "entities"]).collect()
        single, pairs, negative = Counter(), Counter(), Counter()
        for post in posts:
            named = sorted(entities_of(post), key=lambda e: (e[0].encode(), e[1]))
            single.update(named)
            pairs.update(combinations(named, 2))
            negative.update(combinations(named, 2) if post.sentiment == "negative" else ())
        found = {((r[0], r[1]), (r[2], r[3])): tuple(r)[4:] for r in trends.entity_associations(spark, root).collect()}
        assert found.keys() == pairs.keys() and found
        for (a, b), (n, bad, lift) in found.items():
            assert (n, bad) == (pairs[a, b], negative[a, b])
            assert lift == pytest.approx(n * len(posts) / (single[a] * single[b]))


def ranked_by_hand(posts):
    windows = defaultdict(lambda: defaultdict(set))
    for post in posts:
        slot = int(post.ingest_ts.timestamp()) // 300
        for entity in entities_of(post):
            for window in range(slot - 11, slot + 1):
                windows[window][entity].add((post.source, post.id))
    for window, named in windows.items():
        order = sorted(named, key=lambda e: (-len(named[e]), e[0].encode(), e[1]))[:10]
        yield from ((window * 300, rank, *e, len(named[e])) for rank, e in enumerate(order, 1))


def test_live_rankings_do_not_depend_on_order_batches_or_restarts(spark, small, tmp_path):
    landing, folder = tmp_path / "landing", str(tmp_path / "trending")
    log = read_log(spark, log_path(small)).where(F.col("topic") == ENRICHED_TOPIC)
    posts = decode_posts(log).where("id is not null and source is not null").collect()
    for part in reversed(parts_of(log, 3)):
        FileTransport(str(landing / "topic_messages.parquet")).write(part.select("topic", "value", "timestamp"))
        found = streams.stream_trending_entities(spark, str(landing), folder)
    rows = [(int(r.window_start.timestamp()), *tuple(r)[1:]) for r in found.collect()]
    assert sorted(rows) == sorted(ranked_by_hand(posts)) and rows


def test_a_post_sent_again_counts_once_an_hour(spark):
    acme = [{"text": "Acme", "label": "ORG"}] * 2
    sent = [("a", 0), ("a", 7), ("a", 7), ("a", 130), ("b", 20)]
    records = [(ENRICHED_TOPIC, 0, i, utc(2024, 5, 6, 1) + dt.timedelta(minutes=m), {"id": id, "source": "s", "entities": acme}) for i, (id, m) in enumerate(sent)]
    posts = decode_posts(log_frame(spark, records))
    found = associations.trending_entities(associations.entity_mentions(posts)).collect()
    assert sorted((r.window * 300, *tuple(r)[1:]) for r in found) == sorted(ranked_by_hand(posts.collect()))


# ------------------------------------------------------------------ rising posts, percentiles, subjects


def test_rising_posts_bring_their_first_text_and_its_label(spark, odd):
    rows = trends.rising_posts(spark, odd).collect()
    titles = defaultdict(list)
    for r in spark.read.parquet(f"{odd}/story_items.parquet").where("title <> '' and id is not null").collect():
        titles[str(r.id)].append((r.polled_at, r.title.encode()))
    stories = [r for r in rows if r.source == "hackernews"]
    assert stories and all((r.text and r.text.encode()) == (min(titles[r.id])[1] if titles[r.id] else None) for r in stories)
    assert all((r.sentiment is None) == (not (r.text or "")[:512].strip()) for r in rows)


def test_percentiles_equal_those_of_sorted_values(spark):
    values = {g: [(i * i * 7919) % (g * 40 + 1) for i in range(g * 9 + 1)] for g in range(12)}
    rows = spark.createDataFrame([(g, v) for g, of in values.items() for v in of], "g int, v long")
    found = exact_percentiles(rows, ["g"], "v", {"half": 50, "most": 95}, width=10).collect()
    want = {g: tuple(sorted(of)[-(-len(of) * p // 100) - 1] for p in (50, 95)) for g, of in values.items()}
    assert {r.g: (r.half, r.most) for r in found} == want


def test_a_word_of_one_subject_decides_and_a_stored_model_repeats_it(spark, tmp_path):
    # Made-up headlines: noise words, and for two of three subjects a word that only they use.
    telling = {"science": "quasar", "health": "vaccine", "general": ""}
    texts = [(f"{word} w{i % 13} w{i % 17} w{i * 7 % 29}", topic) for topic, word in telling.items() for i in range(200)]
    rows = subjects.training_rows(spark.createDataFrame([*texts, ("quasar", "sports")], "text string, topic string"))
    model = subjects.learn_subjects(rows)
    assert subjects.held_out_accuracy(rows, model).first().accuracy > 0.95
    posts = spark.createDataFrame([("The Quasar w3 unheard",), ("a vaccine w5 w6",)], "text string")
    named = subjects.name_subjects(posts, model).collect()
    assert [r.subject for r in named] == ["science", "health"] and all(0.5 < r.confidence <= 1 for r in named)
    model.save(str(tmp_path / "model"))
    assert subjects.name_subjects(posts, type(model).load(str(tmp_path / "model"))).collect() == named
    assert subjects.learn_subjects(rows.where("topic = 'health'")) is None
    assert subjects.name_subjects(posts, None).first().subject is None
