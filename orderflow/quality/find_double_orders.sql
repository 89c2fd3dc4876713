WITH baskets AS (
    SELECT placed_order_id AS id, string_agg(item_id || ' x ' || quantity, ', ' ORDER BY item_id, quantity) AS basket
    FROM order_item GROUP BY placed_order_id
)
SELECT id AS order_id, lag(id) OVER twins AS previous_order_id, customer_id,
       epoch_us(time_placed) - epoch_us(lag(time_placed) OVER twins) AS gap_us
FROM placed_order JOIN baskets USING (id)
WINDOW twins AS (PARTITION BY customer_id, basket ORDER BY time_placed, id)
QUALIFY gap_us <= 120000000
