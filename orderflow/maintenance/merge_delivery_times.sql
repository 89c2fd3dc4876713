WITH
-- with: events
progress AS (
    SELECT id AS placed_order_id,
           (SELECT min(status_time) FROM departures WHERE order_id = o.id) AS left_at,
           (SELECT min(status_time) FROM arrivals WHERE order_id = o.id) AS arrived_at
    FROM placed_order o
),
existing AS (
    SELECT *, arrived_at IS NOT NULL AND id = max(id) OVER trips AND count(delivery_time_actual) OVER trips = 0 AS due
    FROM delivery LEFT JOIN progress USING (placed_order_id)
    WINDOW trips AS (PARTITION BY placed_order_id)
)
SELECT id, placed_order_id, delivery_time_planned, if(due, arrived_at, delivery_time_actual) AS delivery_time_actual,
       employee_id, if(due, 'updated', 'unchanged') AS action
FROM existing
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM delivery) + row_number() OVER (ORDER BY placed_order_id),
       placed_order_id, left_at + INTERVAL 24 HOUR, arrived_at, NULL, 'inserted'
FROM progress ANTI JOIN delivery USING (placed_order_id)
WHERE left_at IS NOT NULL
