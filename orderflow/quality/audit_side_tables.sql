WITH
-- Per row: whether each required value is null, each reference dangles, and each bounded string is too long.
checks (table_name, id, nulls, dangling, long) AS (
    SELECT 'box', id, [box_code IS NULL, delivery_id IS NULL, employee_id IS NULL],
           [delivery_id IS NOT NULL AND delivery_id NOT IN (SELECT id FROM delivery WHERE id IS NOT NULL),
            employee_id IS NOT NULL AND employee_id NOT IN (SELECT id FROM employee WHERE id IS NOT NULL)],
           [length(box_code) > 32]
    FROM box
    UNION ALL
    SELECT 'item_in_box', id, [box_id IS NULL, item_id IS NULL, quantity IS NULL, is_replacement IS NULL],
           [box_id IS NOT NULL AND box_id NOT IN (SELECT id FROM box WHERE id IS NOT NULL),
            item_id IS NOT NULL AND item_id NOT IN (SELECT id FROM item WHERE id IS NOT NULL)],
           []
    FROM item_in_box
    UNION ALL
    SELECT 'notes', id, [placed_order_id IS NULL, note_time IS NULL, note_text IS NULL],
           [placed_order_id IS NOT NULL AND placed_order_id NOT IN (SELECT id FROM placed_order WHERE id IS NOT NULL),
            employee_id IS NOT NULL AND employee_id NOT IN (SELECT id FROM employee WHERE id IS NOT NULL),
            customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM shop_customer WHERE id IS NOT NULL)],
           []
    FROM notes
),
faults AS (
    SELECT table_name, id IS NULL OR count(*) OVER (PARTITION BY table_name, id) > 1 AS bad_key,
           len([n FOR n IN list_append(nulls, id IS NULL) IF n]) AS null_values,
           len([d FOR d IN dangling IF d]) AS dangling_values, len([l FOR l IN long IF l]) AS long_values
    FROM checks
),
counts AS (
    SELECT table_name, count(bad_key) AS row_count, count(*) FILTER (bad_key) AS key_faults,
           CAST(coalesce(sum(null_values), 0) AS BIGINT) AS null_faults,
           CAST(coalesce(sum(dangling_values), 0) AS BIGINT) AS reference_faults,
           CAST(coalesce(sum(long_values), 0) AS BIGINT) AS length_faults
    FROM (SELECT unnest(['box', 'item_in_box', 'notes']) AS table_name) LEFT JOIN faults USING (table_name)
    GROUP BY table_name
)
SELECT *, key_faults + null_faults + reference_faults + length_faults = 0 AS passed FROM counts
