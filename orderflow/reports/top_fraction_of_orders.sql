WITH
-- with: events
totals AS (
    SELECT o.id AS order_id, o.customer_id, CAST(sum(l.price) AS DECIMAL(20, 2)) AS order_total
    FROM confirmed_orders o JOIN order_item l ON l.placed_order_id = o.id
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY order_total DESC, order_id) AS order_rank
FROM totals
QUALIFY order_rank <= (count(*) OVER () + 10) // 20
