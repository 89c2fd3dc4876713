orphans (child_table, child_column, row_id, missing_id) AS (
    SELECT 'item', 'unit_id', id, unit_id
    FROM item child ANTI JOIN item_unit parent ON parent.id = child.unit_id
    UNION ALL
    SELECT 'shop_customer', 'city_id', id, city_id
    FROM shop_customer child ANTI JOIN city parent ON parent.id = child.city_id
    UNION ALL
    SELECT 'shop_customer', 'delivery_city_id', id, delivery_city_id
    FROM shop_customer child ANTI JOIN city parent ON parent.id = child.delivery_city_id
    UNION ALL
    SELECT 'placed_order', 'customer_id', id, customer_id
    FROM placed_order child ANTI JOIN shop_customer parent ON parent.id = child.customer_id
    UNION ALL
    SELECT 'placed_order', 'delivery_city_id', id, delivery_city_id
    FROM placed_order child ANTI JOIN city parent ON parent.id = child.delivery_city_id
    UNION ALL
    SELECT 'order_item', 'placed_order_id', id, placed_order_id
    FROM order_item child ANTI JOIN placed_order parent ON parent.id = child.placed_order_id
    UNION ALL
    SELECT 'order_item', 'item_id', id, item_id
    FROM order_item child ANTI JOIN item parent ON parent.id = child.item_id
    UNION ALL
    SELECT 'order_status', 'placed_order_id', id, placed_order_id
    FROM order_status child ANTI JOIN placed_order parent ON parent.id = child.placed_order_id
    UNION ALL
    SELECT 'order_status', 'status_catalog_id', id, status_catalog_id
    FROM order_status child ANTI JOIN status_catalog parent ON parent.id = child.status_catalog_id
    UNION ALL
    SELECT 'delivery', 'placed_order_id', id, placed_order_id
    FROM delivery child ANTI JOIN placed_order parent ON parent.id = child.placed_order_id
    UNION ALL
    SELECT 'delivery', 'employee_id', id, employee_id
    FROM delivery child ANTI JOIN employee parent ON parent.id = child.employee_id
),
