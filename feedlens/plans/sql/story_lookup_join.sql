-- Listed ids (first 30) resolved to the items of the same poll.
-- Independent DuckDB statement of the same result, used to check the Spark job.
WITH e AS (SELECT polled_at, generate_subscripts(ids, 1) AS position, unnest(ids) AS id FROM story_listings)
SELECT CAST(e.polled_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS polled_at, CAST(e.position AS INTEGER) AS position, i.id, i.title, i.url, i.score, i."by", i."time"
FROM e JOIN story_items i ON e.polled_at = i.polled_at AND e.id = i.id
WHERE e.position <= 30
