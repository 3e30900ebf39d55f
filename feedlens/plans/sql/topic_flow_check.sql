-- Whether each expected topic holds records.
-- Independent DuckDB statement of the same result, used to check the Spark job.
WITH expected(topic, required) AS (
  VALUES ('raw.hackernews', true), ('enriched.nlp', true), ('analytics.sentiment', false)
), n AS (
  SELECT topic, COUNT(*) AS n FROM topic_messages GROUP BY topic
)
SELECT e.topic, COALESCE(n.n, 0) AS n,
       CASE WHEN COALESCE(n.n, 0) > 0 THEN 'ok' WHEN e.required THEN 'fail' ELSE 'warn' END AS status
FROM expected e LEFT JOIN n ON e.topic = n.topic
