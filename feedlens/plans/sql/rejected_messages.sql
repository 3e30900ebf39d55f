-- Log records the enrichment and metric jobs drop, with the first reason.
-- Independent DuckDB statement of the same result, used to check the Spark job.
WITH env AS (
  SELECT topic AS topic_name, "partition", "offset", "timestamp" AS ingest_ts,
         COALESCE(TRY(decode(value)),
                  replace(regexp_replace(replace(CAST(value AS VARCHAR), '\x22', '"'),
                                         '\\x([89A-Fa-f][0-9A-Fa-f]|[01][0-9A-Fa-f]|7[Ff])', '?', 'g'),
                          '\x5C', '\')) AS txt
  FROM topic_messages
  WHERE topic IN ('raw.hackernews', 'raw.newsapi', 'raw.youtube', 'enriched.nlp')
), checked AS (
  SELECT *, CASE WHEN json_valid(txt) THEN txt END AS vtxt FROM env
), rec AS (
  SELECT *, CASE WHEN json_type(vtxt) = 'OBJECT' THEN vtxt END AS j,
         COALESCE(json_type(vtxt) = 'OBJECT', false) AS is_object
  FROM checked
), dec AS (
  SELECT topic_name, "partition", "offset", is_object, json_extract_string(j, '$.id') AS id, json_extract_string(j, '$.source') AS source, json_extract_string(j, '$.text') AS text FROM rec
), why AS (
  SELECT topic_name, "partition", "offset",
         CASE WHEN NOT is_object THEN 'unparseable'
              WHEN topic_name IN ('raw.hackernews', 'raw.newsapi', 'raw.youtube')
                   AND (text IS NULL OR NOT regexp_matches(left(text, 512), '[^\s\p{Z}\x0b\x1c-\x1f\x85]')) THEN 'blank_text'
              WHEN topic_name = 'enriched.nlp' AND id IS NULL THEN 'missing_id'
              WHEN topic_name = 'enriched.nlp' AND source IS NULL THEN 'missing_source'
         END AS reason
  FROM dec
)
SELECT * FROM why WHERE reason IS NOT NULL
