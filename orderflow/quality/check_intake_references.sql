WITH dangling (column_name, missing_id) AS (
    SELECT 'customer_id', customer_id FROM order_intake ANTI JOIN shop_customer ON id = customer_id
    UNION ALL
    SELECT 'delivery_city_id', delivery_city_id FROM order_intake ANTI JOIN city ON id = delivery_city_id
    UNION ALL
    SELECT 'item_id', item_id FROM order_intake ANTI JOIN item ON id = item_id
)
SELECT column_name, missing_id, count(*) AS row_count FROM dangling WHERE missing_id IS NOT NULL GROUP BY ALL
