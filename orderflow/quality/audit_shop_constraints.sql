WITH
-- with: orphans
-- Per row: whether each required value is null, and by how much each bounded string is too long.
checks (table_name, id, nulls, excess) AS (
    SELECT 'city', id, [city_name IS NULL, postal_code IS NULL], [length(city_name) - 128, length(postal_code) - 16]
    FROM city
    UNION ALL
    SELECT 'item_unit', id, [unit_name IS NULL], [length(unit_name) - 64, length(unit_short) - 8] FROM item_unit
    UNION ALL
    SELECT 'status_catalog', id, [status_name IS NULL], [length(status_name) - 128] FROM status_catalog
    UNION ALL
    SELECT 'employee', id, [employee_code IS NULL, first_name IS NULL, last_name IS NULL],
           [length(employee_code) - 32, length(first_name) - 64, length(last_name) - 64]
    FROM employee
    UNION ALL
    SELECT 'item', id, [item_name IS NULL, price IS NULL, unit_id IS NULL], [length(item_name) - 255] FROM item
    UNION ALL
    SELECT 'shop_customer', id,
           [first_name IS NULL, last_name IS NULL, user_name IS NULL, password IS NULL, time_inserted IS NULL,
            confirmation_code IS NULL, contact_email IS NULL],
           [length(first_name) - 64, length(last_name) - 64, length(user_name) - 64, length(password) - 64,
            length(confirmation_code) - 128, length(contact_email) - 128, length(contact_phone) - 128,
            length(address) - 255, length(delivery_address) - 255]
    FROM shop_customer
    UNION ALL
    SELECT 'placed_order', id,
           [customer_id IS NULL, time_placed IS NULL, delivery_city_id IS NULL, delivery_address IS NULL],
           [length(delivery_address) - 255]
    FROM placed_order
    UNION ALL
    SELECT 'order_item', id, [placed_order_id IS NULL, item_id IS NULL, quantity IS NULL, price IS NULL], []
    FROM order_item
    UNION ALL
    SELECT 'order_status', id, [placed_order_id IS NULL, status_catalog_id IS NULL, status_time IS NULL], []
    FROM order_status
    UNION ALL
    SELECT 'delivery', id, [delivery_time_planned IS NULL, placed_order_id IS NULL], [] FROM delivery
),
faults AS (
    SELECT table_name, id IS NULL OR count(*) OVER (PARTITION BY table_name, id) > 1 AS bad_key,
           len([n FOR n IN list_append(nulls, id IS NULL) IF n]) AS null_values,
           len([e FOR e IN excess IF e > 0]) AS long_values
    FROM checks
),
declared AS (
    SELECT unnest([
        'city', 'item_unit', 'status_catalog', 'employee', 'item', 'shop_customer', 'placed_order', 'order_item',
        'order_status', 'delivery'
    ]) AS table_name
),
counts AS (
    SELECT table_name, count(bad_key) AS row_count, count(*) FILTER (bad_key) AS key_faults,
           CAST(coalesce(sum(null_values), 0) AS BIGINT) AS null_faults,
           (SELECT count(missing_id) FROM orphans WHERE child_table = table_name) AS reference_faults,
           CAST(coalesce(sum(long_values), 0) AS BIGINT) AS length_faults
    FROM declared LEFT JOIN faults USING (table_name)
    GROUP BY table_name
)
SELECT *, key_faults + null_faults + reference_faults + length_faults = 0 AS passed FROM counts
