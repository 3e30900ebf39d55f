"""Which fields the JSON records of the log really hold, and of which types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.messages import parse_object, value_text
from feedlens.schemas import ENRICHED_FIELDS, ENRICHED_POST


def json_type(value: Column) -> Column:
    """``string``, ``number``, ``boolean``, ``object``, ``array`` or ``null`` for a variant."""
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    named = F.when(kind.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), F.lower(kind)).when(kind == "VOID", "null")
    return named.otherwise("number")


def field_profile(envelopes: DataFrame) -> DataFrame:
    """Records per topic, top-level field and type of its value, and how many of them decoding loses.

    A value is lost if it isn't null but its field is null or absent in the decoded post: a number
    where an integer doesn't fit, text in place of a number, or a field that posts don't have.
    Records that are not one JSON object, and those that name a field twice, count nowhere.
    """
    text = value_text("value")
    # Decoded inside a generator, so that no later step parses the text again.
    post = F.inline(F.array(F.struct(parse_object(text, ENRICHED_POST).alias("post"))))
    posts = envelopes.select(F.col("topic").alias("topic_name"), "timestamp", text.alias("text"), post).where("post is not null")
    kept = F.array_compact(F.array(*[F.when(F.col("post")[name].isNotNull(), F.lit(name)) for name in ENRICHED_FIELDS]))
    fields = F.explode(F.from_json("text", "map<string, variant>")).alias("field", "value")
    rows = posts.select("topic_name", "timestamp", kept.alias("kept"), fields)
    rows = rows.withColumn("type", F.coalesce(json_type(F.col("value")), F.lit("null")))
    lost = (F.col("type") != "null") & ~F.array_contains("kept", F.col("field"))
    return rows.groupBy("topic_name", "field", "type").agg(
        F.count("*").alias("records"),
        F.count_if(lost).alias("lost"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
