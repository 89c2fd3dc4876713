WITH
-- with: events
-- with: charges
ranked AS (
    SELECT customer_id, row_number() OVER (ORDER BY sum(price) DESC, customer_id) AS place
    FROM charges GROUP BY customer_id
)
SELECT * FROM shop_customer WHERE id IN (SELECT customer_id FROM ranked WHERE place <= 10)
