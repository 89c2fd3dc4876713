WITH departures AS (
    SELECT placed_order_id, min(status_time)::DATE AS packing_date
    FROM order_status JOIN status_catalog c ON c.id = status_catalog_id
    WHERE status_name = 'in transit' GROUP BY ALL
)
SELECT box.employee_id, packing_date, count(DISTINCT box.id) AS box_count, coalesce(sum(quantity), 0) AS total_units,
       count(*) FILTER (is_replacement) AS replacement_count
FROM box
LEFT JOIN item_in_box ON box_id = box.id
LEFT JOIN delivery ON delivery.id = delivery_id
LEFT JOIN departures USING (placed_order_id)
GROUP BY ALL
