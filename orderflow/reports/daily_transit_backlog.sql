WITH
-- with: events
trips AS (
    SELECT delivery_city_id,
           (SELECT CAST(min(status_time) AS DATE) FROM departures WHERE order_id = o.id) AS leaves,
           (SELECT CAST(min(status_time) AS DATE) FROM arrivals WHERE order_id = o.id) AS arrives
    FROM placed_order o
),
nights AS (
    SELECT *, unnest(range(least(arrives, DATE '2024-06-16') - leaves)) AS night FROM trips WHERE leaves IS NOT NULL
)
SELECT delivery_city_id, leaves + CAST(night AS INTEGER) AS backlog_date,
       count(*) AS backlog_count, count(*) FILTER (night = 0) AS new_count
FROM nights GROUP BY ALL
