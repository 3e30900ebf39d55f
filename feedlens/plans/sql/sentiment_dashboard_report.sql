-- Every report figure as (panel, source, sentiment, value).
-- Independent DuckDB statement of the same result, used to check the Spark job.
WITH env AS (
  SELECT topic AS topic_name, "partition", "offset", "timestamp" AS ingest_ts,
         COALESCE(TRY(decode(value)),
                  replace(regexp_replace(replace(CAST(value AS VARCHAR), '\x22', '"'),
                                         '\\x([89A-Fa-f][0-9A-Fa-f]|[01][0-9A-Fa-f]|7[Ff])', '?', 'g'),
                          '\x5C', '\')) AS txt
  FROM topic_messages
  WHERE topic IN ('enriched.nlp', 'analytics.sentiment')
), checked AS (
  SELECT *, CASE WHEN json_valid(txt) THEN txt END AS vtxt FROM env
), rec AS (
  SELECT *, CASE WHEN json_type(vtxt) = 'OBJECT' THEN vtxt END AS j,
         COALESCE(json_type(vtxt) = 'OBJECT', false) AS is_object
  FROM checked
), feed AS (
  SELECT topic_name, "partition", "offset", ingest_ts, json_extract_string(j, '$.source') AS source, json_extract_string(j, '$.sentiment') AS sentiment FROM rec WHERE is_object
), buffer AS (
  SELECT * FROM feed ORDER BY ingest_ts DESC, topic_name DESC, "partition" DESC, "offset" DESC LIMIT 200
), totals AS (
  SELECT COUNT(*) AS events, COUNT(DISTINCT source) AS sources, COUNT(DISTINCT sentiment) AS labels FROM buffer
)
SELECT 'events_buffered' AS panel, CAST(NULL AS VARCHAR) AS source, CAST(NULL AS VARCHAR) AS sentiment, events AS value FROM totals WHERE events > 0
UNION ALL SELECT 'unique_sources', NULL, NULL, sources FROM totals WHERE events > 0
UNION ALL SELECT 'sentiment_labels', NULL, NULL, labels FROM totals WHERE events > 0
UNION ALL SELECT 'sentiment_distribution', NULL, COALESCE(sentiment, 'unknown'), COUNT(*) FROM buffer GROUP BY 3
UNION ALL SELECT 'sentiment_by_source', COALESCE(source, 'unknown'), COALESCE(sentiment, 'unknown'), COUNT(*) FROM buffer GROUP BY 2, 3
