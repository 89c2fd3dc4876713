WITH originals (table_name, row_id, original_id) AS (
    SELECT 'order_item', id, min(id) OVER (PARTITION BY placed_order_id, item_id, quantity, price)
    FROM order_item
    UNION ALL
    SELECT 'order_status', id, min(id) OVER (PARTITION BY placed_order_id, status_catalog_id, status_time, details)
    FROM order_status
    UNION ALL
    SELECT 'delivery', id,
           min(id) OVER (PARTITION BY placed_order_id, employee_id, delivery_time_planned, delivery_time_actual, notes)
    FROM delivery
)
SELECT * FROM originals WHERE row_id <> original_id
