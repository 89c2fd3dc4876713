WITH facts AS (
    SELECT 'placed_order' AS table_name, id, id AS order_id FROM placed_order
    UNION ALL SELECT 'order_item', id, placed_order_id FROM order_item
    UNION ALL SELECT 'order_status', id, placed_order_id FROM order_status
    UNION ALL SELECT 'delivery', id, placed_order_id FROM delivery
)
SELECT table_name, CAST(date_trunc('month', time_placed) AS DATE) AS order_month, count(*) AS row_count,
       CAST(sum(facts.id) AS DECIMAL(38, 0)) AS id_sum
FROM facts LEFT JOIN placed_order ON placed_order.id = order_id
GROUP BY ALL
