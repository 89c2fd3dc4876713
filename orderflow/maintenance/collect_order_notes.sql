WITH texts (placed_order_id, employee_id, customer_id, note_time, note_text) AS (
    SELECT id, NULL, customer_id, time_placed, details FROM placed_order
    UNION ALL SELECT placed_order_id, NULL, NULL, status_time, details FROM order_status
    UNION ALL SELECT placed_order_id, employee_id, NULL, delivery_time_planned, notes FROM delivery
),
remarks AS (
    SELECT placed_order_id, min(employee_id) AS employee_id, min(customer_id) AS customer_id, note_time, note_text
    FROM texts
    WHERE trim(note_text, ' ') <> '' AND placed_order_id IN (SELECT id FROM placed_order)
    GROUP BY ALL
)
SELECT * FROM notes
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM notes) + row_number() OVER (ORDER BY note_time, placed_order_id, note_text),
       placed_order_id, e.id AS employee_id, c.id AS customer_id, note_time, note_text
FROM remarks r
ANTI JOIN notes USING (note_time, placed_order_id, note_text)
LEFT JOIN employee e ON e.id = r.employee_id
LEFT JOIN shop_customer c ON c.id = r.customer_id
