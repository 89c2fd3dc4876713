WITH
-- with: events
sold AS (SELECT * FROM order_item WHERE placed_order_id IN (SELECT id FROM confirmed_orders)),
revenues AS (
    SELECT i.id AS item_id, CAST(coalesce(sum(l.price), 0) AS DECIMAL(20, 2)) AS revenue
    FROM item i LEFT JOIN sold l ON l.item_id = i.id
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER ranking AS revenue_rank, sum(revenue) OVER ranking - revenue AS ahead,
           sum(greatest(revenue, 0)) OVER () AS total
    FROM revenues
    WINDOW ranking AS (ORDER BY revenue DESC, item_id)
)
SELECT item_id, revenue, revenue_rank, CASE
    WHEN revenue > 0 AND 100 * ahead < 80 * total THEN 'A'
    WHEN revenue > 0 AND 100 * ahead < 95 * total THEN 'B'
    ELSE 'C'
END AS revenue_class
FROM ranked
