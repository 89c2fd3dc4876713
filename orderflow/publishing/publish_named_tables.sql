WITH
texts (table_name, fields) AS (
    SELECT 'item_unit', [*COLUMNS(*)] FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM item_unit)
    UNION ALL SELECT 'item', [*COLUMNS(*)] FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM item)
    UNION ALL SELECT 'city', [*COLUMNS(*)] FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM city)
    UNION ALL SELECT 'shop_customer', [*COLUMNS(*)] FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM shop_customer)
    UNION ALL SELECT 'employee', [*COLUMNS(*)] FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM employee)
    UNION ALL SELECT 'status_catalog', [*COLUMNS(*)] FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM status_catalog)
    UNION ALL SELECT 'placed_order', [*COLUMNS(*)] FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM placed_order)
    UNION ALL SELECT 'order_item', [*COLUMNS(*)] FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM order_item)
    UNION ALL SELECT 'order_status', [*COLUMNS(*)] FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM order_status)
    UNION ALL SELECT 'notes', [*COLUMNS(*)] FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM notes)
    UNION ALL SELECT 'delivery', [*COLUMNS(*)] FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM delivery)
    UNION ALL SELECT 'box', [*COLUMNS(*)] FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM box)
    UNION ALL SELECT 'item_in_box', [*COLUMNS(*)] FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM item_in_box)
),
declared AS (
    SELECT table_name, column_name, ordinal_position AS position,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
               ELSE lower(data_type) END AS data_type
    FROM information_schema.columns
    WHERE table_name IN (
        'item_unit', 'item', 'city', 'shop_customer', 'employee', 'status_catalog', 'placed_order', 'order_item',
        'order_status', 'notes', 'delivery', 'box', 'item_in_box'
    )
)
SELECT CASE table_name WHEN 'item_unit' THEN 'unit' WHEN 'shop_customer' THEN 'customer' ELSE table_name END
           AS table_name,
       column_name, position, data_type, count(fields) AS row_count,
       count(fields) - count(fields[position]) AS null_count, count(DISTINCT fields[position]) AS distinct_count
FROM declared LEFT JOIN texts USING (table_name)
GROUP BY ALL
