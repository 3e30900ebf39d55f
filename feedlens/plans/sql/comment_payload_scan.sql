-- Every comment thread with its poll, video and position.
-- Independent DuckDB statement of the same result, used to check the Spark job.
WITH threads AS (
  SELECT polled_at, video_id, generate_subscripts(items, 1) AS thread_position, unnest(items) AS t FROM comment_pages
)
SELECT CAST(polled_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS polled_at, video_id, CAST(thread_position AS INTEGER) AS position, t.id AS thread_id,
       t.snippet.topLevelComment.snippet.textDisplay AS text_display,
       t.snippet.topLevelComment.snippet.authorDisplayName AS author_display_name,
       t.snippet.topLevelComment.snippet.likeCount AS like_count,
       t.snippet.topLevelComment.snippet.publishedAt AS published_at
FROM threads
