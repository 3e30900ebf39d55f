"""Live rankings of the entities named in the last hour, kept in a stored table.

Each micro-batch stores the mentions that it brings by hour, in files that a retry replaces, and ranks
anew the windows that they fall into. There is no watermark: however late a record is, it corrects the
rankings it belongs to. A batch reads the hours around its own mentions, not the whole past.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.functions.messages import decode_posts
from feedlens.functions.text import utc_text
from feedlens.operators.associations import HOUR_SLOTS, SLOT, entity_mentions, trending_entities
from feedlens.operators.quality import valid_posts
from feedlens.schemas import ENRICHED_TOPIC
from feedlens.streaming.jobs import Trigger
from feedlens.streaming.sinks import read_upserted, upsert_by_key

MENTIONS = "source string, id string, slot long, entity string, label string, hour long, batch long"
RANKING = "window_start timestamp, rank int, entity string, label string, posts long"


def run_trending(envelopes: DataFrame, folder: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Follow the enriched topic into the rankings under ``folder``."""
    records = envelopes.where(F.col("topic") == ENRICHED_TOPIC)
    posts = valid_posts(decode_posts(records, fields=["id", "source", "entities"]))

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark, stored = batch.sparkSession, f"{folder}/mentions"
        hour = F.floor(F.col("slot") / HOUR_SLOTS)
        mentions = entity_mentions(batch).withColumns({"hour": hour, "batch": F.lit(batch_id)})
        writer = mentions.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("hour", "batch").parquet(stored)
        every = spark.read.schema(MENTIONS).parquet(stored)
        touched = {row.hour for row in every.where(F.col("batch") == batch_id).select("hour").distinct().collect()}
        # A window begins in the hour of a mention or in the one before, and ends at most one hour later.
        begins = touched | {hour - 1 for hour in touched}
        near = every.where(F.col("hour").isin(sorted(begins | {hour + 1 for hour in begins})))
        ranked = trending_entities(near).where(F.floor(F.col("window") / HOUR_SLOTS).isin(sorted(begins)))
        ranked = ranked.select(F.timestamp_seconds(F.col("window") * SLOT).alias("window_start"), "rank", "entity", "label", "posts")
        # Counts only grow, so no window ever has fewer ranks than before.
        day = F.substring(utc_text(F.col("window_start")), 1, 10)
        upsert_by_key(spark, folder, ranked, batch_id, ["window_start", "rank"], day, "trending")

    return trigger.apply(posts.writeStream.foreachBatch(sink).option("checkpointLocation", f"{folder}/checkpoint")).start()


def read_trending(spark: SparkSession, folder: str) -> DataFrame:
    """The current ranking of every window."""
    ranked = read_upserted(spark, folder)
    return spark.createDataFrame([], RANKING) if ranked is None else ranked.select("window_start", "rank", "entity", "label", "posts")
