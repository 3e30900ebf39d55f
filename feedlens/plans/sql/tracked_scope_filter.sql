-- Headline pages and video searches inside the tracked scope.
-- Independent DuckDB statement of the same result, used to check the Spark job.
SELECT 'newsapi' AS feed, CAST(polled_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS polled_at, category AS scope, CAST(len(articles) AS INTEGER) AS n_items
FROM headline_pages WHERE language = 'en' AND category IN ('technology', 'business', 'science', 'health', 'general')
UNION ALL
SELECT 'youtube', CAST(polled_at AT TIME ZONE 'UTC' AS TIMESTAMP), query, CAST(len(items) AS INTEGER)
FROM video_searches WHERE query IN ('artificial intelligence', 'technology news', 'stock market')
