-- Every headline article with poll, category, language and position.
-- Independent DuckDB statement of the same result, used to check the Spark job.
WITH arts AS (
  SELECT polled_at, category, language, generate_subscripts(articles, 1) AS position, unnest(articles) AS a FROM headline_pages
)
SELECT CAST(polled_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS polled_at, category, language, CAST(position AS INTEGER) AS position,
       a.url AS url, a.title AS title, a.description AS description, a.author AS author, a.publishedAt AS published_at
FROM arts
