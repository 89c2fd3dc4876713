WITH
-- with: events
hourly AS (SELECT *, date_trunc('hour', status_time) AS hour_start FROM events)
SELECT hour_start, status_name, count(*) AS event_count, count(DISTINCT order_id) AS order_count
FROM hourly GROUP BY ALL
