-- Word-list sentiment of every non-blank raw post.
-- Independent DuckDB statement of the same result, used to check the Spark job.
WITH env AS (
  SELECT topic AS topic_name, "partition", "offset", "timestamp" AS ingest_ts,
         COALESCE(TRY(decode(value)),
                  replace(regexp_replace(replace(CAST(value AS VARCHAR), '\x22', '"'),
                                         '\\x([89A-Fa-f][0-9A-Fa-f]|[01][0-9A-Fa-f]|7[Ff])', '?', 'g'),
                          '\x5C', '\')) AS txt
  FROM topic_messages
  WHERE topic IN ('raw.hackernews', 'raw.newsapi', 'raw.youtube')
), checked AS (
  SELECT *, CASE WHEN json_valid(txt) THEN txt END AS vtxt FROM env
), rec AS (
  SELECT *, CASE WHEN json_type(vtxt) = 'OBJECT' THEN vtxt END AS j,
         COALESCE(json_type(vtxt) = 'OBJECT', false) AS is_object
  FROM checked
), dec AS (
  SELECT topic_name, "partition", "offset", json_extract_string(j, '$.text') AS text FROM rec
), kept AS (
  SELECT * FROM dec WHERE text IS NOT NULL AND regexp_matches(left(text, 512), '[^\s\p{Z}\x0b\x1c-\x1f\x85]')
), lex AS (
  SELECT COALESCE(list(term) FILTER (WHERE polarity = 'positive'), []) AS pos,
         COALESCE(list(term) FILTER (WHERE polarity = 'negative'), []) AS neg,
         COALESCE(list(term) FILTER (WHERE polarity = 'fault'), []) AS bad
  FROM lexicon_terms
), counted AS (
  SELECT x.*, len(list_intersect(x.tokens, lex.pos)) AS p, len(list_intersect(x.tokens, lex.neg)) AS n,
         len(list_intersect(x.tokens, lex.bad)) > 0 AS fault
  FROM (SELECT *, list_distinct(regexp_extract_all(lower(left(text, 512)), '[a-z]+')) AS tokens FROM kept) x, lex
), scored AS (
  SELECT *,
         CASE WHEN fault THEN 'unknown' WHEN p >= n THEN 'positive' ELSE 'negative' END AS sentiment,
         CASE WHEN fault THEN 0.0
              ELSE ((20000 * (greatest(p, n) + 1) + (p + n + 2)) // (2 * (p + n + 2))) / 10000.0 END AS confidence
  FROM counted
)
SELECT topic_name, "partition", "offset", sentiment, CAST(confidence AS DOUBLE) AS confidence FROM scored
