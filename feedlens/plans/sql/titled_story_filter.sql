-- Story items with a non-empty title.
-- Independent DuckDB statement of the same result, used to check the Spark job.
SELECT CAST(polled_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS polled_at, id, title, url, score, "by", "time" FROM story_items
WHERE title IS NOT NULL AND length(title) > 0
