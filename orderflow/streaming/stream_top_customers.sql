WITH
-- with: events
-- with: charges
totals AS (SELECT customer_id, CAST(sum(price) AS DECIMAL(20, 2)) AS total_spend FROM charges GROUP BY ALL)
SELECT *, CAST(row_number() OVER (ORDER BY total_spend DESC, customer_id) AS INTEGER) AS spend_rank
FROM totals
QUALIFY spend_rank <= 10
