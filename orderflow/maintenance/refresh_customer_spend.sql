WITH
-- with: events
-- with: charges
batches AS (SELECT *, status_time < TIMESTAMP '2024-06-01' AS opening FROM charges)
SELECT customer_id, CAST(sum(price) FILTER (opening) AS DECIMAL(20, 2)) AS total_before,
       CAST(sum(price) AS DECIMAL(20, 2)) AS total_after,
       CASE WHEN bool_and(opening) THEN 'unchanged' WHEN bool_or(opening) THEN 'updated' ELSE 'inserted' END AS action
FROM batches GROUP BY customer_id
