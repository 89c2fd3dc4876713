WITH
-- with: events
deadlines AS (
    SELECT order_id AS placed_order_id, min(status_time) AS confirmed_at, confirmed_at + INTERVAL 120 HOUR AS deadline
    FROM confirmations GROUP BY order_id
)
SELECT *, (SELECT min(status_time) FROM arrivals WHERE order_id = placed_order_id) AS delivered_at
FROM deadlines
WHERE deadline < TIMESTAMP '2024-06-15 12:00:00'
  AND NOT EXISTS (SELECT * FROM arrivals WHERE order_id = placed_order_id AND status_time <= deadline)
