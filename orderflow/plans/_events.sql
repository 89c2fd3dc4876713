events AS (
    SELECT e.id AS event_id, e.placed_order_id AS order_id, c.status_name, e.status_time
    FROM order_status e JOIN status_catalog c ON c.id = e.status_catalog_id
),
confirmations AS (SELECT * FROM events WHERE status_name = 'order confirmed'),
departures AS (SELECT * FROM events WHERE status_name = 'in transit'),
arrivals AS (SELECT * FROM events WHERE status_name = 'delivered'),
confirmed_orders AS (SELECT * FROM placed_order WHERE id IN (SELECT order_id FROM confirmations)),
