-- One row per entity mention of a valid enriched record, with its position.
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
  SELECT topic_name, "partition", "offset", json_extract_string(j, '$.id') AS id, json_extract_string(j, '$.source') AS source,
         CASE WHEN json_type(j, '$.entities') = 'ARRAY'
              THEN TRY_CAST(json_extract(j, '$.entities') AS STRUCT("text" VARCHAR, label VARCHAR)[]) END AS entities
  FROM rec
), valid AS (
  SELECT * FROM dec WHERE id IS NOT NULL AND source IS NOT NULL AND entities IS NOT NULL AND len(entities) > 0
), flat AS (
  SELECT topic_name, "partition", "offset", generate_subscripts(entities, 1) AS position, unnest(entities) AS e FROM valid
)
SELECT topic_name, "partition", "offset", CAST(position AS INTEGER) AS position, e."text" AS entity_text, e.label AS label FROM flat
