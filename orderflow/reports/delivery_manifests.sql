WITH
-- with: events
shipped AS (SELECT id FROM placed_order WHERE id IN (SELECT order_id FROM departures))
SELECT d.id AS delivery_id, l.item_id, d.placed_order_id, i.item_name, u.unit_name,
       count(*) AS line_count, CAST(sum(l.quantity) AS DECIMAL(20, 3)) AS quantity
FROM shipped o
JOIN delivery d ON d.placed_order_id = o.id
JOIN order_item l ON l.placed_order_id = o.id
LEFT JOIN item i ON i.id = l.item_id
LEFT JOIN item_unit u ON u.id = i.unit_id
GROUP BY ALL
