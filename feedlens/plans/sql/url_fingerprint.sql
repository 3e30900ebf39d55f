-- The post id of every distinct article URL.
-- Independent DuckDB statement of the same result, used to check the Spark job.
WITH arts AS (
  SELECT polled_at, category, language, generate_subscripts(articles, 1) AS position, unnest(articles) AS a FROM headline_pages
), u AS (SELECT DISTINCT a.url AS url FROM arts WHERE a IS NOT NULL)
SELECT url, md5(COALESCE(url, '')) AS id FROM u
