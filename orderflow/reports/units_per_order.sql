WITH sizes AS (
    SELECT count(l.id) AS line_count, coalesce(sum(l.quantity), 0) AS units
    FROM placed_order o LEFT JOIN order_item l ON l.placed_order_id = o.id
    GROUP BY o.id
)
SELECT line_count, count(*) AS order_count, CAST(sum(units) AS DECIMAL(24, 3)) AS total_units,
       CAST(min(units) AS DECIMAL(20, 3)) AS min_units, CAST(max(units) AS DECIMAL(20, 3)) AS max_units,
       CAST(sum(units) AS DOUBLE) / count(*) AS mean_units
FROM sizes GROUP BY line_count
