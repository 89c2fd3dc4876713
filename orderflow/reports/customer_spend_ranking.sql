WITH
-- with: events
-- with: charges
totals AS (
    SELECT customer_id, count(DISTINCT order_id) AS order_count, CAST(sum(price) AS DECIMAL(20, 2)) AS total_spend
    FROM charges GROUP BY customer_id
)
SELECT *, row_number() OVER ranking AS spend_rank,
       CAST(sum(total_spend) OVER ranking AS DECIMAL(24, 2)) AS running_spend
FROM totals
WINDOW ranking AS (ORDER BY total_spend DESC, customer_id)
