WITH
-- with: events
sales AS (
    SELECT c.id AS city_id, i.id AS item_id, i.item_name, CAST(sum(l.price) AS DECIMAL(20, 2)) AS revenue,
           CAST(sum(l.quantity) AS DECIMAL(20, 3)) AS total_units
    FROM confirmed_orders o
    JOIN order_item l ON l.placed_order_id = o.id
    JOIN item i ON i.id = l.item_id
    JOIN city c ON c.id = o.delivery_city_id
    GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY city_id ORDER BY revenue DESC, item_id) AS INTEGER) AS item_rank
FROM sales
QUALIFY item_rank <= 5
