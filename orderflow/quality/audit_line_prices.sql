SELECT l.id AS line_id, l.placed_order_id, l.item_id, l.price,
       CAST(round(CAST(l.quantity AS DECIMAL(24, 3)) * i.price, 2) AS DECIMAL(20, 2)) AS expected_price,
       CAST(l.price - expected_price AS DECIMAL(20, 2)) AS difference
FROM order_item l JOIN item i ON i.id = l.item_id
WHERE difference <> 0
