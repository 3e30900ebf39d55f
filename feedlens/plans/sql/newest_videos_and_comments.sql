-- First 5 videos of each search, first 20 threads of each page.
-- Independent DuckDB statement of the same result, used to check the Spark job.
WITH vids AS (
  SELECT polled_at, query, generate_subscripts(items, 1) AS video_position, unnest(items) AS v FROM video_searches
), threads AS (
  SELECT polled_at, video_id, generate_subscripts(items, 1) AS thread_position, unnest(items) AS t FROM comment_pages
)
SELECT CAST(vi.polled_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS polled_at, vi.query, CAST(vi.video_position AS INTEGER) AS video_position, th.video_id,
       CAST(th.thread_position AS INTEGER) AS thread_position, th.t.id AS thread_id
FROM vids vi JOIN threads th ON vi.polled_at = th.polled_at AND vi.v.id.videoId = th.video_id
WHERE vi.video_position <= 5 AND th.thread_position <= 20
