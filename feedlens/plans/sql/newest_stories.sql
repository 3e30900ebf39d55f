-- The first 30 ids of every listing.
-- Independent DuckDB statement of the same result, used to check the Spark job.
WITH e AS (SELECT polled_at, generate_subscripts(ids, 1) AS position, unnest(ids) AS id FROM story_listings)
SELECT CAST(polled_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS polled_at, CAST(position AS INTEGER) AS position, id FROM e WHERE position <= 30
