SELECT CAST(floor(i.price / 5) * 5 AS BIGINT) AS band_start, count(DISTINCT i.id) AS item_count,
       count(*) FILTER (l.id IS NULL) AS unsold_items, count(l.id) AS line_count,
       CAST(coalesce(sum(l.quantity), 0) AS DECIMAL(24, 3)) AS total_units,
       CAST(coalesce(sum(l.price), 0) AS DECIMAL(20, 2)) AS revenue,
       count(l.id) / count(DISTINCT i.id) AS lines_per_item
FROM item i LEFT JOIN order_item l ON l.item_id = i.id
GROUP BY ALL
