WITH
-- with: events
recent AS (
    SELECT order_id, count(*) AS event_count, max(status_time) AS last_status_time
    FROM departures WHERE TIMESTAMP '2024-06-15 12:00:00' - INTERVAL 5 DAY < status_time GROUP BY order_id
)
SELECT order_id, customer_id, delivery_city_id, time_placed, event_count, last_status_time,
       (SELECT count(*) FROM order_item WHERE placed_order_id = order_id) AS line_count,
       (SELECT coalesce(sum(price), 0) FROM order_item WHERE placed_order_id = order_id) AS order_total,
       (SELECT count(*) FROM delivery WHERE placed_order_id = order_id) AS delivery_count,
       (SELECT max(delivery_time_actual) FROM delivery WHERE placed_order_id = order_id) AS last_actual
FROM recent JOIN placed_order ON id = order_id
