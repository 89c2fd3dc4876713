SELECT order_ref, line_id, 'line_id' AS column_name FROM order_intake WHERE line_id IS NULL
UNION ALL
SELECT order_ref, line_id, 'customer_id' FROM order_intake WHERE customer_id IS NULL
UNION ALL
SELECT order_ref, line_id, 'time_placed' FROM order_intake WHERE time_placed IS NULL
UNION ALL
SELECT order_ref, line_id, 'delivery_city_id' FROM order_intake WHERE delivery_city_id IS NULL
UNION ALL
SELECT order_ref, line_id, 'delivery_address' FROM order_intake WHERE delivery_address IS NULL
UNION ALL
SELECT order_ref, line_id, 'item_id' FROM order_intake WHERE item_id IS NULL
UNION ALL
SELECT order_ref, line_id, 'quantity' FROM order_intake WHERE quantity IS NULL
UNION ALL
SELECT order_ref, line_id, 'price' FROM order_intake WHERE price IS NULL
