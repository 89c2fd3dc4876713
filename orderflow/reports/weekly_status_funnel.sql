WITH
-- with: events
goals AS (
    SELECT id AS order_id, time_placed,
           unnest(['order placed', 'order confirmed', 'in transit', 'delivered']) AS status_name
    FROM placed_order
),
waits AS (
    SELECT order_id, time_placed, status_name, min(epoch_us(status_time) - epoch_us(time_placed)) AS wait
    FROM goals LEFT JOIN events USING (order_id, status_name)
    GROUP BY ALL
),
sums AS (
    SELECT CAST(date_trunc('week', time_placed) AS DATE) AS week_start, status_name,
           count(*) AS order_count, count(wait) AS reached, sum(wait) AS total
    FROM waits GROUP BY ALL
)
SELECT week_start, status_name, order_count, reached AS reached_count, reached / order_count AS reached_share,
       CAST(sign(total) * ((2 * abs(total) + reached) // (2 * reached)) AS BIGINT) AS mean_wait_us
FROM sums
