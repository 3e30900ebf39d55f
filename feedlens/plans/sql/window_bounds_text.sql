-- Every 5-minute window holding a valid enriched record, bounds as UTC text.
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
  SELECT ingest_ts, json_extract_string(j, '$.id') AS id, json_extract_string(j, '$.source') AS source FROM rec
), w AS (
  SELECT DISTINCT (epoch_us(ingest_ts) // 300000000) * 300000000 AS ws FROM dec
  WHERE id IS NOT NULL AND source IS NOT NULL
)
SELECT strftime(make_timestamp(ws), '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(make_timestamp(ws + 300000000), '%Y-%m-%d %H:%M:%S') AS window_end
FROM w
