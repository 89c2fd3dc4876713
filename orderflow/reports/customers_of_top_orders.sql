WITH
-- with: events
-- with: charges
ranked AS (
    SELECT customer_id, row_number() OVER (ORDER BY sum(price) DESC, order_id) AS place
    FROM charges GROUP BY order_id, customer_id
)
SELECT account.*
FROM ranked JOIN shop_customer account ON account.id = ranked.customer_id
WHERE place <= (SELECT (count(*) + 10) // 20 FROM order_item WHERE placed_order_id IN (SELECT id FROM placed_order))
