WITH usage AS (
    SELECT line_id, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS distinct_rows
    FROM (SELECT *, count(*) AS copies FROM order_intake GROUP BY ALL)
    GROUP BY line_id
)
SELECT line_id, 'null_key' AS fault, row_count, distinct_rows FROM usage WHERE line_id IS NULL
UNION ALL
SELECT line_id, 'repeated', row_count, distinct_rows FROM usage WHERE line_id IS NOT NULL AND row_count > 1
UNION ALL
SELECT line_id, 'taken', row_count, distinct_rows FROM usage WHERE line_id IN (SELECT id FROM order_item)
