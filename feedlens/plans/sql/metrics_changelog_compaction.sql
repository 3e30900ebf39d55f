-- Final value per window, source and label of the metric changelog.
-- Independent DuckDB statement of the same result, used to check the Spark job.
WITH env AS (
  SELECT topic AS topic_name, "partition", "offset", "timestamp" AS ingest_ts,
         COALESCE(TRY(decode(value)),
                  replace(regexp_replace(replace(CAST(value AS VARCHAR), '\x22', '"'),
                                         '\\x([89A-Fa-f][0-9A-Fa-f]|[01][0-9A-Fa-f]|7[Ff])', '?', 'g'),
                          '\x5C', '\')) AS txt
  FROM topic_messages
  WHERE topic IN ('analytics.sentiment')
), checked AS (
  SELECT *, CASE WHEN json_valid(txt) THEN txt END AS vtxt FROM env
), rec AS (
  SELECT *, CASE WHEN json_type(vtxt) = 'OBJECT' THEN vtxt END AS j,
         COALESCE(json_type(vtxt) = 'OBJECT', false) AS is_object
  FROM checked
), dec AS (
  SELECT "partition", "offset", ingest_ts, json_extract_string(j, '$.window_start') AS window_start, json_extract_string(j, '$.window_end') AS window_end, json_extract_string(j, '$.source') AS source, json_extract_string(j, '$.sentiment') AS sentiment,
         CASE WHEN json_type(j, '$.post_count') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.post_count') AS BIGINT) END AS post_count, CASE WHEN json_type(j, '$.avg_confidence') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.avg_confidence') AS DOUBLE) END AS avg_confidence
  FROM rec WHERE is_object
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY window_start, source, sentiment
                               ORDER BY post_count DESC NULLS LAST, ingest_ts DESC, "partition" DESC, "offset" DESC) AS rn
  FROM dec WHERE window_start IS NOT NULL AND source IS NOT NULL
)
SELECT window_start, window_end, source, sentiment, post_count, avg_confidence FROM ranked WHERE rn = 1
