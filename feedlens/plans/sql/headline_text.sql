-- The post text of every distinct (title, description) pair.
-- Independent DuckDB statement of the same result, used to check the Spark job.
WITH arts AS (
  SELECT polled_at, category, language, generate_subscripts(articles, 1) AS position, unnest(articles) AS a FROM headline_pages
), p AS (SELECT DISTINCT a.title AS title, a.description AS description FROM arts WHERE a IS NOT NULL AND a.title IS NOT NULL)
SELECT title, description, title || ' ' || COALESCE(description, '') AS text FROM p
