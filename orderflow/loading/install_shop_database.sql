WITH
-- with: pools
declared AS (
    SELECT pool AS table_name, pool FROM layouts
    UNION ALL
    SELECT 'city', 'city_aux'
    UNION ALL
    SELECT unnest([
        'unit', 'item', 'customer', 'employee', 'status_catalog', 'placed_order', 'order_item', 'order_status',
        'notes', 'delivery', 'box', 'item_in_box', 'customer_personality'
    ]), NULL
)
SELECT table_name,
       if(table_name = 'status_catalog', 4, (SELECT count(*) FROM records r WHERE r.pool = t.pool)) AS row_count,
       (SELECT count(*) FROM files f WHERE f.pool = table_name AND NOT refused) AS files_loaded,
       (SELECT count(*) FROM files f WHERE f.pool = table_name AND refused) AS files_refused
FROM declared t
