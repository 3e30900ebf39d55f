"""Fixed schemas of the landed payloads, the message log and the records that flow through it."""

from __future__ import annotations

from pyspark.sql import types as T

# Names of the log topics the jobs read and write.
RAW_STORY_TOPIC = "raw.hackernews"
RAW_HEADLINE_TOPIC = "raw.newsapi"
RAW_COMMENT_TOPIC = "raw.youtube"
RAW_TOPICS = (RAW_STORY_TOPIC, RAW_HEADLINE_TOPIC, RAW_COMMENT_TOPIC)
ENRICHED_TOPIC = "enriched.nlp"
METRICS_TOPIC = "analytics.sentiment"
REPORT_TOPICS = (ENRICHED_TOPIC, METRICS_TOPIC)

# Source names as posts carry them; the raw topic of a source is "raw." + source.
STORY_SOURCE = "hackernews"
HEADLINE_SOURCE = "newsapi"
COMMENT_SOURCE = "youtube"

ENVELOPE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

ENTITY = T.StructType([T.StructField("text", T.StringType()), T.StructField("label", T.StringType())])
ENTITIES = T.ArrayType(ENTITY)

# The ten fields every feed maps its items to.
RAW_POST = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("video_id", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("like_count", T.IntegerType()),
    ]
)
POST_FIELDS = tuple(f.name for f in RAW_POST.fields)

ENRICHMENT = T.StructType(
    [
        T.StructField("sentiment", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("entities", ENTITIES),
        T.StructField("enriched", T.BooleanType()),
    ]
)
ENRICHED_POST = T.StructType(RAW_POST.fields + ENRICHMENT.fields)
ENRICHED_FIELDS = tuple(f.name for f in ENRICHED_POST.fields)

WINDOW_METRIC = T.StructType(
    [
        T.StructField("window_start", T.StringType()),
        T.StructField("window_end", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("post_count", T.LongType()),
        T.StructField("avg_confidence", T.DoubleType()),
    ]
)
METRIC_FIELDS = tuple(f.name for f in WINDOW_METRIC.fields)
METRIC_KEY = ("window_start", "source", "sentiment")

# Columns every decoded log record carries besides its payload fields.
RECORD_COLUMNS = ("topic_name", "partition", "offset", "ingest_ts")

# Landed payloads of the three feeds.
STORY_LISTINGS = T.StructType(
    [T.StructField("polled_at", T.TimestampType()), T.StructField("ids", T.ArrayType(T.LongType()))]
)
STORY_ITEMS = T.StructType(
    [
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("by", T.StringType()),
        T.StructField("time", T.LongType()),
    ]
)
ARTICLE = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("publishedAt", T.StringType()),
    ]
)
HEADLINE_PAGES = T.StructType(
    [
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("category", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("articles", T.ArrayType(ARTICLE)),
    ]
)
VIDEO_SEARCHES = T.StructType(
    [
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("query", T.StringType()),
        T.StructField(
            "items",
            T.ArrayType(
                T.StructType(
                    [T.StructField("id", T.StructType([T.StructField("videoId", T.StringType())]))]
                )
            ),
        ),
    ]
)
COMMENT_SNIPPET = T.StructType(
    [
        T.StructField("textDisplay", T.StringType()),
        T.StructField("authorDisplayName", T.StringType()),
        T.StructField("likeCount", T.IntegerType()),
        T.StructField("publishedAt", T.StringType()),
    ]
)
COMMENT_THREAD = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField(
            "snippet",
            T.StructType(
                [
                    T.StructField(
                        "topLevelComment",
                        T.StructType([T.StructField("snippet", COMMENT_SNIPPET)]),
                    )
                ]
            ),
        ),
    ]
)
COMMENT_PAGES = T.StructType(
    [
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("video_id", T.StringType()),
        T.StructField("items", T.ArrayType(COMMENT_THREAD)),
    ]
)
SEEN_POSTS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("first_seen_at", T.TimestampType()),
    ]
)
LEXICON_TERMS = T.StructType(
    [T.StructField("term", T.StringType()), T.StructField("polarity", T.StringType())]
)
GAZETTEER_ENTRIES = T.StructType(
    [T.StructField("phrase", T.StringType()), T.StructField("label", T.StringType())]
)

TABLES = {
    "story_listings": STORY_LISTINGS,
    "story_items": STORY_ITEMS,
    "headline_pages": HEADLINE_PAGES,
    "video_searches": VIDEO_SEARCHES,
    "comment_pages": COMMENT_PAGES,
    "topic_messages": ENVELOPE,
    "seen_posts": SEEN_POSTS,
    "lexicon_terms": LEXICON_TERMS,
    "gazetteer_entries": GAZETTEER_ENTRIES,
}
