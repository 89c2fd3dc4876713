charges AS (
    SELECT c.order_id, c.status_time, o.customer_id, l.price
    FROM confirmations c
    JOIN placed_order o ON o.id = c.order_id
    JOIN order_item l ON l.placed_order_id = c.order_id
),
