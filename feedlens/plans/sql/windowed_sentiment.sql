-- Posts and mean confidence per 5-minute window, source and sentiment of valid enriched records.
-- Independent DuckDB statement of the same result, used to check the Spark job.
WITH env AS (
  SELECT "timestamp" AS ingest_ts,
         COALESCE(TRY(decode(value)),
                  replace(regexp_replace(replace(CAST(value AS VARCHAR), '\x22', '"'),
                                         '\\x([89A-Fa-f][0-9A-Fa-f]|[01][0-9A-Fa-f]|7[Ff])', '?', 'g'),
                          '\x5C', '\')) AS txt
  FROM topic_messages
  WHERE topic = 'enriched.nlp'
), obj AS (
  SELECT ingest_ts, txt FROM env
  WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
), dec AS (
  SELECT ingest_ts,
         json_extract_string(txt, '$.id') AS id,
         json_extract_string(txt, '$.source') AS source,
         json_extract_string(txt, '$.sentiment') AS sentiment,
         CASE WHEN json_type(txt, '$.confidence') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
              THEN CAST(json_extract(txt, '$.confidence') AS DOUBLE) END AS confidence
  FROM obj
), w AS (
  SELECT (epoch_us(ingest_ts) // 300000000) * 300000000 AS ws, source, sentiment, confidence
  FROM dec
  WHERE id IS NOT NULL AND source IS NOT NULL
)
SELECT strftime(make_timestamp(ws), '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(make_timestamp(ws + 300000000), '%Y-%m-%d %H:%M:%S') AS window_end,
       source, sentiment,
       COUNT(*) AS post_count,
       AVG(confidence) AS avg_confidence
FROM w
GROUP BY ws, source, sentiment
