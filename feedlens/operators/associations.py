"""Which people, organizations and places are named together, and which are named most lately."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.enrich import KEPT_ENTITY_LABELS
from feedlens.operators.history import POST_KEY

ENTITY = ("entity", "label")
#: Live rankings begin every SLOT and look at HOUR_SLOTS of them: one hour.
SLOT, HOUR_SLOTS = 300, 12


def named_entities(entities: Column) -> Column:
    """The different people, organizations and places in ``entities``, by text and label."""
    kept = F.filter(entities, lambda e: e["text"].isNotNull() & e["label"].isin(*KEPT_ENTITY_LABELS))
    return F.array_sort(F.array_distinct(kept))


def entity_associations(posts: DataFrame) -> DataFrame:
    """Pairs of entities named in one post, how many such posts there are, and their lift.

    ``posts`` has one row per post with ``sentiment`` and ``entities``. Lift compares the posts naming
    both with what chance would give if the two were named independently; that is 1. Posts are
    reduced to their entities once; pairs are counted before the counts of either side are joined.
    """
    named = posts.select("sentiment", named_entities(F.col("entities")).alias("all")).checkpoint()
    total = named.count()
    counts = named.select(F.explode("all").alias("e")).groupBy("e").agg(F.count("*").alias("n"))
    firsts = named.select("sentiment", "all", F.posexplode("all").alias("place", "a"))
    later = F.explode(F.expr("slice(all, place + 2, size(all))")).alias("b")
    pairs = firsts.select("sentiment", "a", later).groupBy("a", "b").agg(
        F.count("*").alias("posts"), F.count_if(F.col("sentiment") == "negative").alias("negative")
    )
    for side in "ab":
        pairs = pairs.join(counts.select(F.col("e").alias(side), F.col("n").alias(f"n_{side}")), side)
    lift = F.col("posts").cast("double") * total / (F.col("n_a").cast("double") * F.col("n_b"))
    return pairs.select(
        F.col("a.text").alias("entity_a"), F.col("a.label").alias("label_a"),
        F.col("b.text").alias("entity_b"), F.col("b.label").alias("label_b"),
        "posts", "negative", lift.alias("lift"),
    )


def entity_mentions(posts: DataFrame) -> DataFrame:
    """Each entity that a record of ``posts`` names, with the post and the ``slot`` of its record time."""
    slot = F.floor(F.unix_micros("ingest_ts") / (SLOT * 1_000_000)).alias("slot")
    rows = posts.select(*POST_KEY, slot, F.explode(named_entities(F.col("entities"))).alias("e"))
    return rows.select(*POST_KEY, "slot", F.col("e.text").alias("entity"), F.col("e.label").alias("label")).distinct()


def trending_entities(mentions: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` entities of every hour that starts on a full slot, by the posts naming them.

    ``mentions`` are those of ``entity_mentions``. Returns ``window`` (the number of its first slot),
    rank, entity, label and posts. A post mentioned in several slots counts once per hour: each of its
    slots stands only for the hours that the slot before it doesn't reach. So posts can be counted per
    slot first, and only these counts are spread over the hours.
    """
    of_post = Window.partitionBy(*ENTITY, *POST_KEY).orderBy("slot")
    first = F.greatest(F.col("slot") - (HOUR_SLOTS - 1), F.lag("slot").over(of_post) + 1)
    spans = mentions.select(*POST_KEY, *ENTITY, "slot").distinct().select(*ENTITY, first.alias("first"), "slot")
    spans = spans.groupBy(*ENTITY, "first", "slot").agg(F.count("*").alias("posts"))
    hours = spans.select(*ENTITY, "posts", F.explode(F.sequence("first", "slot")).alias("window"))
    counts = hours.groupBy("window", *ENTITY).agg(F.sum("posts").alias("posts"))
    place = F.row_number().over(Window.partitionBy("window").orderBy(F.desc("posts"), *ENTITY))
    return counts.withColumn("rank", place).where(F.col("rank") <= top).select("window", "rank", *ENTITY, "posts")
