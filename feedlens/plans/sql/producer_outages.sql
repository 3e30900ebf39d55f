-- Gaps between successful polls of a request that are over three times its usual gap.
-- Independent DuckDB statement of the same result, used to check the Spark job.
WITH responses AS (
    SELECT 'hackernews' AS source, 'newstories' AS request, polled_at, ids IS NOT NULL AS ok FROM story_listings
    UNION ALL
    SELECT 'newsapi', category, polled_at, articles IS NOT NULL FROM headline_pages
    WHERE language = 'en' AND category IN ('technology', 'business', 'science', 'health', 'general')
    UNION ALL
    SELECT 'youtube', query, polled_at, items IS NOT NULL FROM video_searches
    WHERE query IN ('artificial intelligence', 'technology news', 'stock market')
), polls AS (
    SELECT source, request, polled_at, bool_or(ok) AS ok FROM responses GROUP BY ALL
), last_poll AS (
    SELECT max(polled_at) AS latest FROM (
        SELECT polled_at FROM story_listings UNION ALL SELECT polled_at FROM headline_pages UNION ALL SELECT polled_at FROM video_searches
    )
), gaps AS (
    SELECT source, request, polled_at AS last_success,
        lead(polled_at) OVER (PARTITION BY source, request ORDER BY polled_at) AS recovered_at
    FROM polls WHERE ok
), closed AS (
    SELECT source, request, recovered_at - last_success AS gap,
        cume_dist() OVER (PARTITION BY source, request ORDER BY recovered_at - last_success) AS share
    FROM gaps WHERE recovered_at IS NOT NULL
), usual AS (
    SELECT source, request, min(gap) AS usual FROM closed WHERE share >= 0.5 GROUP BY ALL
)
SELECT g.source, g.request,
    CAST(g.last_success AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_success,
    CAST(g.recovered_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS recovered_at,
    (SELECT count(*) FROM polls p WHERE p.source = g.source AND p.request = g.request AND NOT p.ok
        AND p.polled_at > g.last_success AND (g.recovered_at IS NULL OR p.polled_at < g.recovered_at)) AS failed_polls
FROM gaps g JOIN usual u USING (source, request) CROSS JOIN last_poll
WHERE coalesce(g.recovered_at, latest) - g.last_success > 3 * u.usual
