WITH natural_keys (table_name, column_name, value, id) AS (
    SELECT 'item_unit', 'unit_name', unit_name, id FROM item_unit
    UNION ALL SELECT 'city', 'city_name', city_name, id FROM city
    UNION ALL SELECT 'shop_customer', 'user_name', user_name, id FROM shop_customer
    UNION ALL SELECT 'employee', 'employee_code', employee_code, id FROM employee
    UNION ALL SELECT 'status_catalog', 'status_name', status_name, id FROM status_catalog
    UNION ALL SELECT 'box', 'box_code', box_code, id FROM box
)
SELECT table_name, column_name, value, count(*) AS row_count, min(id) AS first_id
FROM natural_keys
GROUP BY ALL
HAVING count(*) > 1
