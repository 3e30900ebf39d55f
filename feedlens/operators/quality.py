"""Record validity: which log records the enrichment and metric jobs keep, and why others drop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.text import has_content
from feedlens.schemas import ENRICHED_TOPIC, RAW_TOPICS


def valid_posts(posts: DataFrame) -> DataFrame:
    """Posts with a non-null id and source. Empty strings and unenriched posts pass."""
    return posts.filter(F.col("id").isNotNull() & F.col("source").isNotNull())


def rejection_reason(decoded: DataFrame) -> DataFrame:
    """Add ``reason``: why a record is dropped, first match wins, or null when it is kept.

    ``decoded`` needs the ``is_object`` flag of the decode step. Raw records are dropped for
    blank text (the model's view of it), enriched records for a missing id, then source.
    """
    raw = F.col("topic_name").isin(list(RAW_TOPICS))
    enriched = F.col("topic_name") == F.lit(ENRICHED_TOPIC)
    reason = (
        F.when(~F.col("is_object"), F.lit("unparseable"))
        .when(raw & ~has_content(F.col("text")), F.lit("blank_text"))
        .when(enriched & F.col("id").isNull(), F.lit("missing_id"))
        .when(enriched & F.col("source").isNull(), F.lit("missing_source"))
    )
    return decoded.withColumn("reason", reason)
