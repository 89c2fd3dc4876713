WITH
-- with: events
-- with: dispatches
sorted AS (
    SELECT city_id, count(*) AS n, list(duration ORDER BY duration) AS durations
    FROM dispatches JOIN city ON id = city_id WHERE duration IS NOT NULL GROUP BY city_id
)
SELECT city_id, n AS finished_count, durations[(50 * n + 99) // 100] AS p50_us,
       durations[(90 * n + 99) // 100] AS p90_us, durations[(99 * n + 99) // 100] AS p99_us
FROM sorted
