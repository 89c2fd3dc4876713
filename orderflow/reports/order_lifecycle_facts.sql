WITH
-- with: events
facts AS (
    SELECT id AS order_id, customer_id, delivery_city_id, time_placed,
           (SELECT count(*) FROM order_item WHERE placed_order_id = o.id) AS line_count,
           (SELECT CAST(coalesce(sum(price), 0) AS DECIMAL(20, 2)) FROM order_item WHERE placed_order_id = o.id)
               AS order_total,
           (SELECT min(status_time) FROM confirmations e WHERE e.order_id = o.id) AS confirmed_at,
           (SELECT min(status_time) FROM departures e WHERE e.order_id = o.id) AS transit_at,
           (SELECT min(status_time) FROM arrivals e WHERE e.order_id = o.id) AS delivered_at,
           (SELECT count(*) FROM delivery WHERE placed_order_id = o.id) AS delivery_count,
           (SELECT max(delivery_time_actual) FROM delivery WHERE placed_order_id = o.id) AS last_actual
    FROM placed_order o
)
SELECT *, epoch_us(last_actual) - epoch_us(confirmed_at) AS dispatch_time_us FROM facts
