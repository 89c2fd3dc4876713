WITH moves AS (
    SELECT *, lag(delivery_city_id) OVER history IS DISTINCT FROM delivery_city_id
           OR lag(delivery_address) OVER history IS DISTINCT FROM delivery_address AS moved
    FROM placed_order
    WINDOW history AS (PARTITION BY customer_id ORDER BY time_placed, id)
),
numbered AS (
    SELECT *, count(*) FILTER (moved) OVER (PARTITION BY customer_id ORDER BY time_placed, id) AS period_no FROM moves
)
SELECT customer_id, period_no, delivery_city_id, delivery_address, count(*) AS order_count,
       min(time_placed) AS valid_from,
       lead(min(time_placed)) OVER (PARTITION BY customer_id ORDER BY period_no) AS valid_to
FROM numbered
GROUP BY customer_id, period_no, delivery_city_id, delivery_address
