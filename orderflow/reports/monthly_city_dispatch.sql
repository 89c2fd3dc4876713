WITH
-- with: events
-- with: dispatches
sums AS (
    SELECT city_id, CAST(date_trunc('month', time_placed) AS DATE) AS month_start,
           sum(duration) AS total, count(duration) AS finished, count(*) AS pairs
    FROM dispatches JOIN city ON id = city_id
    GROUP BY ALL
)
SELECT city_id, month_start, finished AS finished_count, pairs - finished AS open_count,
       CAST(sign(total) * ((2 * abs(total) + finished) // (2 * finished)) AS BIGINT) AS dispatch_time_us,
       row_number() OVER (PARTITION BY month_start ORDER BY dispatch_time_us DESC NULLS FIRST, city_id) AS slow_rank
FROM sums
