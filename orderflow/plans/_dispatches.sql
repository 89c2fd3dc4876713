dispatches AS (
    SELECT c.order_id, o.delivery_city_id AS city_id, o.time_placed,
           epoch_us(d.delivery_time_actual) - epoch_us(c.status_time) AS duration
    FROM confirmations c
    JOIN placed_order o ON o.id = c.order_id
    JOIN delivery d ON d.placed_order_id = c.order_id
),
