WITH accounts AS (
    SELECT id, time_inserted, CAST(date_trunc('month', time_inserted) AS DATE) AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM shop_customer
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, time_placed) AS INTEGER) AS month_offset, cohort_size,
       count(DISTINCT a.id) AS active_customers, count(*) AS order_count, active_customers / cohort_size AS retention
FROM accounts a JOIN placed_order o ON o.customer_id = a.id AND o.time_placed >= a.time_inserted
GROUP BY cohort_month, month_offset, cohort_size
