-- Every usable headline article as a post.
-- Independent DuckDB statement of the same result, used to check the Spark job.
WITH arts AS (
  SELECT polled_at, category, language, generate_subscripts(articles, 1) AS position, unnest(articles) AS a FROM headline_pages
)
SELECT CAST(polled_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS polled_at, language, CAST(position AS INTEGER) AS position, md5(a.url) AS id, 'newsapi' AS source,
       a.title || ' ' || COALESCE(a.description, '') AS text, COALESCE(a.author, '') AS author, category AS topic,
       a.url AS url, CAST(NULL AS VARCHAR) AS video_id, COALESCE(a.publishedAt, '') AS created_at,
       CAST(NULL AS INTEGER) AS score, CAST(NULL AS INTEGER) AS like_count
FROM arts WHERE a IS NOT NULL AND a.url IS NOT NULL AND a.title IS NOT NULL
