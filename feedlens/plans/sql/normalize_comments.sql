-- Every usable comment thread as a post.
-- Independent DuckDB statement of the same result, used to check the Spark job.
WITH vids AS (
  SELECT polled_at, query, generate_subscripts(items, 1) AS video_position, unnest(items) AS v FROM video_searches
), threads AS (
  SELECT polled_at, video_id, generate_subscripts(items, 1) AS thread_position, unnest(items) AS t FROM comment_pages
)
SELECT CAST(vi.polled_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS polled_at, th.t.id AS id, 'youtube' AS source,
       COALESCE(th.t.snippet.topLevelComment.snippet.textDisplay, '') AS text,
       COALESCE(th.t.snippet.topLevelComment.snippet.authorDisplayName, '') AS author,
       vi.query AS topic, CAST(NULL AS VARCHAR) AS url, th.video_id AS video_id,
       COALESCE(th.t.snippet.topLevelComment.snippet.publishedAt, '') AS created_at,
       CAST(NULL AS INTEGER) AS score, COALESCE(th.t.snippet.topLevelComment.snippet.likeCount, 0) AS like_count
FROM vids vi JOIN threads th ON vi.polled_at = th.polled_at AND vi.v.id.videoId = th.video_id
WHERE th.t IS NOT NULL AND th.t.id IS NOT NULL AND th.t.snippet.topLevelComment IS NOT NULL
