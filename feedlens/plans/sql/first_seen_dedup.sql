-- One post per (source, id) of the three feeds, the first occurrence in each feed's order.
-- Independent DuckDB statement using row numbers, used to check the Spark job.
WITH entries AS (
  SELECT polled_at, generate_subscripts(ids, 1) AS position, unnest(ids) AS id FROM story_listings
), stories AS (
  SELECT CAST(i.id AS VARCHAR) AS id, 'hackernews' AS source, i.title AS text, COALESCE(i."by", '') AS author,
         CAST(NULL AS VARCHAR) AS topic, COALESCE(i.url, '') AS url, CAST(NULL AS VARCHAR) AS video_id,
         COALESCE(CAST(i."time" AS VARCHAR), '0') AS created_at, COALESCE(i.score, 0) AS score,
         CAST(NULL AS INTEGER) AS like_count,
         ROW_NUMBER() OVER (PARTITION BY i.id ORDER BY e.polled_at, e.position) AS rn
  FROM entries e JOIN story_items i ON e.polled_at = i.polled_at AND e.id = i.id
  WHERE e.position <= 30 AND i.title IS NOT NULL AND length(i.title) > 0
), arts AS (
  SELECT polled_at, category, generate_subscripts(articles, 1) AS position, unnest(articles) AS a
  FROM headline_pages
  WHERE language = 'en' AND category IN ('technology', 'business', 'science', 'health', 'general')
), heads AS (
  SELECT md5(a.url) AS id, 'newsapi' AS source, a.title || ' ' || COALESCE(a.description, '') AS text,
         COALESCE(a.author, '') AS author, category AS topic, a.url AS url, CAST(NULL AS VARCHAR) AS video_id,
         COALESCE(a.publishedAt, '') AS created_at, CAST(NULL AS INTEGER) AS score, CAST(NULL AS INTEGER) AS like_count,
         ROW_NUMBER() OVER (PARTITION BY md5(a.url)
                            ORDER BY polled_at, list_position(['technology', 'business', 'science', 'health', 'general'], category), position) AS rn
  FROM arts
  WHERE position <= 10 AND a IS NOT NULL AND a.url IS NOT NULL AND a.title IS NOT NULL
), vids AS (
  SELECT polled_at, query, generate_subscripts(items, 1) AS video_position, unnest(items) AS v
  FROM video_searches
  WHERE query IN ('artificial intelligence', 'technology news', 'stock market')
), threads AS (
  SELECT polled_at, video_id, generate_subscripts(items, 1) AS thread_position, unnest(items) AS t FROM comment_pages
), comments AS (
  SELECT th.t.id AS id, 'youtube' AS source,
         COALESCE(th.t.snippet.topLevelComment.snippet.textDisplay, '') AS text,
         COALESCE(th.t.snippet.topLevelComment.snippet.authorDisplayName, '') AS author,
         vi.query AS topic, CAST(NULL AS VARCHAR) AS url, th.video_id AS video_id,
         COALESCE(th.t.snippet.topLevelComment.snippet.publishedAt, '') AS created_at,
         CAST(NULL AS INTEGER) AS score,
         COALESCE(th.t.snippet.topLevelComment.snippet.likeCount, 0) AS like_count,
         ROW_NUMBER() OVER (PARTITION BY th.t.id
                            ORDER BY vi.polled_at, list_position(['artificial intelligence', 'technology news', 'stock market'], vi.query),
                                     vi.video_position, th.thread_position) AS rn
  FROM vids vi JOIN threads th ON vi.polled_at = th.polled_at AND vi.v.id.videoId = th.video_id
  WHERE vi.video_position <= 5 AND th.thread_position <= 20
    AND th.t IS NOT NULL AND th.t.id IS NOT NULL AND th.t.snippet.topLevelComment IS NOT NULL
)
SELECT id, source, text, author, topic, url, video_id, created_at, score, like_count FROM stories WHERE rn = 1
UNION ALL
SELECT id, source, text, author, topic, url, video_id, created_at, score, like_count FROM heads WHERE rn = 1
UNION ALL
SELECT id, source, text, author, topic, url, video_id, created_at, score, like_count FROM comments WHERE rn = 1
