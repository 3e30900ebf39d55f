-- Enriched records per source and label over the whole log.
-- Independent DuckDB statement of the same result, used to check the Spark job.
WITH env AS (
  SELECT topic AS topic_name, "partition", "offset", "timestamp" AS ingest_ts,
         COALESCE(TRY(decode(value)),
                  replace(regexp_replace(replace(CAST(value AS VARCHAR), '\x22', '"'),
                                         '\\x([89A-Fa-f][0-9A-Fa-f]|[01][0-9A-Fa-f]|7[Ff])', '?', 'g'),
                          '\x5C', '\')) AS txt
  FROM topic_messages
  WHERE topic IN ('enriched.nlp')
), checked AS (
  SELECT *, CASE WHEN json_valid(txt) THEN txt END AS vtxt FROM env
), rec AS (
  SELECT *, CASE WHEN json_type(vtxt) = 'OBJECT' THEN vtxt END AS j,
         COALESCE(json_type(vtxt) = 'OBJECT', false) AS is_object
  FROM checked
), dec AS (
  SELECT json_extract_string(j, '$.source') AS source, json_extract_string(j, '$.sentiment') AS sentiment FROM rec WHERE is_object
)
SELECT COALESCE(source, 'unknown') AS source, COALESCE(sentiment, 'unknown') AS sentiment, COUNT(*) AS count
FROM dec GROUP BY 1, 2
