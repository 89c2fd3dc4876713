WITH headers AS (
    SELECT id AS old_order_id, row_number() OVER (ORDER BY time_placed, id) AS new_order_id FROM placed_order
),
lines AS (
    SELECT old_order_id, id AS old_line_id, row_number() OVER (ORDER BY new_order_id, id) AS new_line_id
    FROM order_item JOIN headers ON old_order_id = placed_order_id
)
SELECT * FROM headers LEFT JOIN lines USING (old_order_id)
