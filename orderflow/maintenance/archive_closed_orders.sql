WITH
headers AS (
    SELECT id, CASE WHEN EXISTS (
        FROM order_status e JOIN status_catalog c ON c.id = status_catalog_id
        WHERE placed_order_id = o.id AND status_name = 'delivered'
    ) AND NOT EXISTS (
        FROM order_status WHERE placed_order_id = o.id AND status_time >= TIMESTAMP '2024-03-15'
    ) THEN date_trunc('month', time_placed)::DATE END AS order_month
    FROM placed_order o
),
deliveries AS (SELECT d.id, order_month FROM delivery d LEFT JOIN headers ON headers.id = placed_order_id),
boxes AS (SELECT b.id, order_month FROM box b LEFT JOIN deliveries ON deliveries.id = delivery_id),
dated (table_name, id, order_month) AS (
    SELECT 'placed_order', * FROM headers
    UNION ALL SELECT 'order_item', l.id, order_month FROM order_item l LEFT JOIN headers h ON h.id = placed_order_id
    UNION ALL SELECT 'order_status', e.id, order_month FROM order_status e LEFT JOIN headers h ON h.id = placed_order_id
    UNION ALL SELECT 'notes', n.id, order_month FROM notes n LEFT JOIN headers h ON h.id = placed_order_id
    UNION ALL SELECT 'delivery', * FROM deliveries
    UNION ALL SELECT 'box', * FROM boxes
    UNION ALL SELECT 'item_in_box', i.id, order_month FROM item_in_box i LEFT JOIN boxes ON boxes.id = box_id
)
SELECT table_name, order_month, count(*) AS row_count, sum(id)::DECIMAL(38, 0) AS id_sum FROM dated GROUP BY ALL
