WITH
-- with: events
-- with: dispatches
sums AS (
    SELECT city_id, count(*) AS pair_count, sum(duration) AS total, count(duration) AS finished
    FROM dispatches JOIN city ON id = city_id
    GROUP BY ALL
)
SELECT city_id, pair_count,
       CAST(sign(total) * ((2 * abs(total) + finished) // (2 * finished)) AS BIGINT) AS dispatch_time_us
FROM sums
ORDER BY dispatch_time_us DESC NULLS FIRST, city_id
LIMIT 5
