WITH
-- with: events
counted AS (SELECT *, count(*) OVER (PARTITION BY order_id) AS event_count FROM events)
SELECT order_id AS placed_order_id, event_id, status_name, status_time, event_count
FROM counted
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY status_time DESC, event_id DESC) = 1
