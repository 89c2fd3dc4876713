WITH
held (table_name, row_count, largest_id) AS (
    SELECT 'item_unit', count(*), max(id) FROM item_unit
    UNION ALL SELECT 'item', count(*), max(id) FROM item
    UNION ALL SELECT 'city', count(*), max(id) FROM city
    UNION ALL SELECT 'shop_customer', count(*), max(id) FROM shop_customer
    UNION ALL SELECT 'employee', count(*), max(id) FROM employee
    UNION ALL SELECT 'status_catalog', count(*), max(id) FROM status_catalog
    UNION ALL SELECT 'placed_order', count(*), max(id) FROM placed_order
    UNION ALL SELECT 'order_item', count(*), max(id) FROM order_item
    UNION ALL SELECT 'order_status', count(*), max(id) FROM order_status
    UNION ALL SELECT 'notes', count(*), max(id) FROM notes
    UNION ALL SELECT 'delivery', count(*), max(id) FROM delivery
    UNION ALL SELECT 'box', count(*), max(id) FROM box
    UNION ALL SELECT 'item_in_box', count(*), max(id) FROM item_in_box
),
referred (parent, id) AS (
    SELECT 'item_unit', unit_id FROM item
    UNION ALL SELECT 'city', city_id FROM shop_customer
    UNION ALL SELECT 'city', delivery_city_id FROM shop_customer
    UNION ALL SELECT 'shop_customer', customer_id FROM placed_order
    UNION ALL SELECT 'city', delivery_city_id FROM placed_order
    UNION ALL SELECT 'placed_order', placed_order_id FROM order_item
    UNION ALL SELECT 'item', item_id FROM order_item
    UNION ALL SELECT 'placed_order', placed_order_id FROM order_status
    UNION ALL SELECT 'status_catalog', status_catalog_id FROM order_status
    UNION ALL SELECT 'placed_order', placed_order_id FROM notes
    UNION ALL SELECT 'employee', employee_id FROM notes
    UNION ALL SELECT 'shop_customer', customer_id FROM notes
    UNION ALL SELECT 'placed_order', placed_order_id FROM delivery
    UNION ALL SELECT 'employee', employee_id FROM delivery
    UNION ALL SELECT 'delivery', delivery_id FROM box
    UNION ALL SELECT 'employee', employee_id FROM box
    UNION ALL SELECT 'box', box_id FROM item_in_box
    UNION ALL SELECT 'item', item_id FROM item_in_box
)
SELECT table_name, row_count, largest_id, count(id) AS ids_above, coalesce(max(id), largest_id, 0) + 1 AS next_id
FROM held LEFT JOIN referred ON parent = table_name AND (id > largest_id OR largest_id IS NULL)
GROUP BY table_name, row_count, largest_id
