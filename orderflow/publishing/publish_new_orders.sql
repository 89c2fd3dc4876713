WITH
-- with: intake
-- with: inserted_lines
SELECT placed_order_id AS order_id, customer_id, time_placed, delivery_city_id,
       count(*) AS line_count, CAST(sum(price) AS DECIMAL(20, 2)) AS order_total
FROM (SELECT DISTINCT placed_order_id, customer_id, time_placed, delivery_city_id FROM inserted_lines)
JOIN (
    SELECT placed_order_id, price FROM order_item UNION ALL SELECT placed_order_id, price FROM inserted_lines
) USING (placed_order_id)
GROUP BY ALL
