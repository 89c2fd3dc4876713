WITH
-- with: pools
products AS (
    SELECT file_name, line_no, f[2] AS unit_name, row_number() OVER (ORDER BY file_name, line_no) AS place
    FROM records WHERE pool = 'item_aux'
),
known AS (SELECT unit_name, min(id) AS id FROM item_unit GROUP BY ALL),
created AS (
    SELECT unit_name, (SELECT coalesce(max(id), 0) FROM item_unit) + row_number() OVER (ORDER BY min(place)) AS id
    FROM products ANTI JOIN known USING (unit_name)
    WHERE length(unit_name) <= 64
    GROUP BY unit_name
)
SELECT file_name, line_no, unit_name, coalesce(known.id, created.id) AS unit_id, created.id IS NOT NULL AS is_new
FROM products LEFT JOIN known USING (unit_name) LEFT JOIN created USING (unit_name)
