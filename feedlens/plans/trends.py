"""Jobs that follow posts, sentiment and the enrichment over time."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.messages import decode_metrics
from feedlens.functions.text import has_content
from feedlens.operators import enrich as en
from feedlens.operators import history as h
from feedlens.operators import associations, learned, rising, sketches, subjects
from feedlens.operators import trends as t
from feedlens.operators.metrics import compact_changelog
from feedlens.operators.metrics import windowed_sentiment as window_metrics
from feedlens.plans.common import decoded, envelopes, log_path, table, valid_enriched
from feedlens.plans.enrichment import enriched_records, gazetteer, lexicon_scorer
from feedlens.schemas import ENRICHED_FIELDS, ENRICHED_TOPIC, METRIC_KEY, METRICS_TOPIC, RAW_HEADLINE_TOPIC, RAW_TOPICS
from feedlens.session import new_run_dir
from feedlens.sources.files import names
from feedlens.sources.topics import Log, Start, stream_log, transport
from feedlens.streaming import jobs, store
from feedlens.streaming.sinks import read_upserted, upsert_by_key


def enriched_post_store(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The current version of every enriched post, kept up to date by a stream over the log.

    Running again on the same ``folder`` continues where the last run stopped.
    """
    folder = folder or new_run_dir(spark, "post-store")
    jobs.drain([store.run_post_store(stream_log(spark, log_path(root), [ENRICHED_TOPIC]), folder)])
    return store.read_posts(spark, folder).select(*ENRICHED_FIELDS, "ingest_ts")


def relabel_history(spark: SparkSession, root: str, folder: str | None = None, scorer=None, tagger=None) -> DataFrame:
    """Enrich all stored posts anew and show which labels change; returns the posts that a model saw.

    ``folder`` is a store that ``enriched_post_store`` keeps; it is brought up to date first and then
    holds the new labels. ``scorer`` and ``tagger`` are the new models, by default the word lists.
    Nothing goes to the log, where the posts would count again. How many posts went from which label to
    which is kept by source in ``folder/label_changes``.
    """
    folder = folder or new_run_dir(spark, "post-store")
    enriched_post_store(spark, root, folder)
    scorer, tagger = scorer or lexicon_scorer(spark, root), tagger or gazetteer(spark, root)
    posts = store.revise_posts(spark, folder, lambda current: en.relabel_posts(current, scorer, tagger)).where("relabelled")
    moves = posts.groupBy("source", "old_sentiment", "sentiment").agg(F.count("*").alias("posts"))
    moves.write.mode("overwrite").parquet(f"{folder}/label_changes")
    changed = ~F.col("old_sentiment").eqNullSafe(F.col("sentiment"))
    return posts.select(
        *h.POST_KEY, "old_sentiment", "sentiment", "old_confidence", "confidence", "entities", changed.alias("changed")
    )


def current_posts(spark: SparkSession, root: str, fields: Sequence[str]) -> DataFrame:
    """The same posts as the store's, read straight from the log, with only ``fields`` decoded."""
    return h.latest_posts(valid_enriched(spark, root, ["id", "source", *fields]))


def entity_sentiment_daily(spark: SparkSession, root: str) -> DataFrame:
    """People, organizations and places per day: posts naming them, judgement, and the day before."""
    return t.entity_sentiment_daily(current_posts(spark, root, ["sentiment", "entities"]))


def entity_associations(spark: SparkSession, root: str) -> DataFrame:
    """Entities named together in posts, how these are judged, and how far that exceeds chance."""
    return associations.entity_associations(current_posts(spark, root, ["sentiment", "entities"]))


def topic_sentiment_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment by source, subject and day with subtotals."""
    return t.topic_sentiment_rollup(current_posts(spark, root, ["topic", "sentiment", "confidence"]))


def sentiment_trend(spark: SparkSession, root: str) -> DataFrame:
    """Hourly posts and negative share of each source against the day before."""
    return t.sentiment_trend(current_posts(spark, root, ["sentiment"]))


def enrichment_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per source and hour: posts that arrived, are enriched or wait, and how long it took."""
    raw = en.non_blank(decoded(spark, root, RAW_TOPICS, fields=["id", "source", "text"]))
    return t.enrichment_lag(raw, decoded(spark, root, [ENRICHED_TOPIC], fields=["id", "source"]))


def enrichment_backfill(
    spark: SparkSession, root: str, log: Log | None = None, start: Start | None = None
) -> DataFrame:
    """Enrich and publish the raw posts that the enriched topic lacks; returns them.

    With ``log``, posts come from there and go there, so that a second run finds nothing to do.
    Only the missing posts reach the models. Both topics are read from ``start`` on, so a post enriched
    before it and sent again after it is enriched again.
    """
    run = new_run_dir(spark, "backfill")
    raw = h.earliest_posts(en.non_blank(decoded(spark, root, RAW_TOPICS, log=log, start=start)))
    known = valid_enriched(spark, root, ["id", "source"], log, start).select(*h.POST_KEY).distinct()
    missing = raw.join(known, [*h.POST_KEY], "left_anti").select(raw.columns)
    en.enrich_posts(missing, lexicon_scorer(spark, root), gazetteer(spark, root)).write.parquet(f"{run}/enriched")
    staged = spark.read.parquet(f"{run}/enriched")
    transport(log or f"{run}/log").write(enriched_records(staged).withColumnRenamed("ingest_ts", "timestamp"))
    return staged


def train_sentiment_model(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Sentiment of every non-blank raw post by a classifier learnt from the enriched posts.

    The classifier is kept in a fresh folder under ``spark.checkpoint.dir``, beside its accuracy on
    held-out posts. With ``stored``, the folder of an earlier one, nothing is learnt anew.
    """
    if stored:
        model = PipelineModel.load(stored)
    else:
        run = new_run_dir(spark, "sentiment-model")
        rows = learned.training_rows(current_posts(spark, root, ["text", "sentiment"])).checkpoint()
        model = learned.learn_sentiment(rows)
        learned.held_out_accuracy(rows, model).write.parquet(f"{run}/accuracy")
        if model is not None:
            model.save(f"{run}/model")
    posts = en.non_blank(decoded(spark, root, RAW_TOPICS, fields=["text"]))
    return learned.label_posts(posts, model).select("topic_name", "partition", "offset", "sentiment", "confidence")


def common_subjects(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """A news subject for every non-blank raw post, by a classifier learnt from the headlines.

    The classifier is kept in a fresh folder under ``spark.checkpoint.dir``, beside its accuracy on
    held-out headlines. With ``stored``, the folder of an earlier one, nothing is learnt anew.
    """
    posts = en.non_blank(decoded(spark, root, RAW_TOPICS, fields=["text", "topic"]))
    if stored:
        model = PipelineModel.load(stored)
    else:
        run = new_run_dir(spark, "subject-model")
        rows = subjects.training_rows(posts.where(F.col("topic_name") == RAW_HEADLINE_TOPIC)).checkpoint()
        model = subjects.learn_subjects(rows)
        subjects.held_out_accuracy(rows, model).write.parquet(f"{run}/accuracy")
        if model is not None:
            model.save(f"{run}/model")
    return subjects.name_subjects(posts, model).select("topic_name", "partition", "offset", "subject", "confidence")


def restate_window_metrics(
    spark: SparkSession,
    root: str,
    start: str = "",
    log: Log | None = None,
    stored: str | None = None,
    position: Start | None = None,
) -> DataFrame:
    """Window metrics recomputed from ``start`` on, beside the published ones.

    ``start`` is a window's beginning as ``yyyy-MM-dd HH:mm:ss`` in UTC; without it all windows count.
    Enriched posts are read from that time on, or from ``position``, a record time or offsets that lie
    before all records of these windows. With ``stored``, the folder of an upserted metrics table, its
    rows from ``start`` on are made what was recomputed, whatever was published; windows that lost all
    their posts are deleted there, and earlier windows stay as they are.
    """
    if position is not None and not start:
        raise ValueError("a position needs the first window to restate: records before it are not read")
    since = F.to_timestamp(F.lit(f"{start}+00:00")) if start else None
    if start and position is None:
        position = dt.datetime.fromisoformat(f"{start}+00:00")
    posts = valid_enriched(spark, root, ["id", "source", "sentiment", "confidence"], log, position)
    recomputed = window_metrics(posts if since is None else posts.where(F.col("ingest_ts") >= since))
    updates = decode_metrics(envelopes(spark, root, [METRICS_TOPIC], log), keep_flag=True).where("is_object")
    published = compact_changelog(updates).where(F.col("window_start") >= start)
    if stored:
        recomputed = recomputed.checkpoint()
        table = read_upserted(spark, stored)
        table = recomputed.limit(0) if table is None else table.where(F.col("window_start") >= start)
        wrong = t.corrected_metrics(t.compare_metrics(table, recomputed))
        day, gone = F.substring("window_start", 1, 10), F.col("post_count") == 0
        upsert_by_key(spark, stored, wrong, 0, METRIC_KEY, day, uuid.uuid4().hex, gone)
    return t.compare_metrics(published, recomputed)


def author_reach(
    spark: SparkSession, root: str, log: Log | None = None, stored: str | None = None
) -> DataFrame:
    """Different authors per source on each day and in the 7 and 30 days ending with it.

    Each day's authors are kept as a sketch in the folder ``stored``. A later run reads posts from the
    last stored day on, which may have been incomplete, and answers everything else from the sketches.
    """
    folder = f"{stored or new_run_dir(spark, 'author-reach')}/authors"
    days = [name.removeprefix("day=") for name in names(spark, f"{folder}/day=*")]
    start = dt.datetime.fromisoformat(f"{max(days)}T00:00+00:00") if days else None
    posts = decoded(spark, root, RAW_TOPICS, fields=["id", "source", "author"], log=log, start=start)
    posts = posts.where("id is not null and source is not null and author <> ''")
    posts = posts.select("source", "author", t.utc_day(F.col("ingest_ts")).alias("day"))
    sketches.store_days(sketches.daily_sketches(posts, ["source"], "author"), folder)
    return sketches.trailing_counts(sketches.read_days(spark, folder, "source string"), ["source"], "authors", (1, 7, 30))


def engagement_history(spark: SparkSession, root: str) -> DataFrame:
    """How each story's score and each comment's likes changed over all fetches."""
    return h.value_periods(h.engagement_observations(table(spark, root, "story_items"), table(spark, root, "comment_pages")))


def rising_posts(spark: SparkSession, root: str) -> DataFrame:
    """The ten posts of each source that gained most points or likes each day, with text and sentiment."""
    items, pages = table(spark, root, "story_items"), table(spark, root, "comment_pages")
    top = rising.rising_posts(h.value_periods(h.engagement_observations(items, pages))).checkpoint()
    said = top.join(rising.first_texts(items, pages, top), [*h.POST_KEY], "left")
    # The word lists judge any text; one without content keeps no label.
    judged = en.score_sentiment(said, lexicon_scorer(spark, root))
    label = F.when(has_content(F.col("text")), F.col("sentiment")).alias("sentiment")
    return judged.select("source", "day", "rank", "id", "gain", "value", "text", label)
