-- Every story item as a post.
-- Independent DuckDB statement of the same result, used to check the Spark job.
SELECT CAST(polled_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS polled_at, CAST(id AS VARCHAR) AS id, 'hackernews' AS source, title AS text,
       COALESCE("by", '') AS author, CAST(NULL AS VARCHAR) AS topic, COALESCE(url, '') AS url,
       CAST(NULL AS VARCHAR) AS video_id, COALESCE(CAST("time" AS VARCHAR), '0') AS created_at,
       COALESCE(score, 0) AS score, CAST(NULL AS INTEGER) AS like_count
FROM story_items
