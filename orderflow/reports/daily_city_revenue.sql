WITH
-- with: events
daily AS (
    SELECT o.delivery_city_id, CAST(o.time_placed AS DATE) AS order_date, count(DISTINCT o.id) AS order_count,
           count(DISTINCT o.customer_id) AS customer_count, CAST(coalesce(sum(l.price), 0) AS DECIMAL(20, 2)) AS revenue
    FROM confirmed_orders o LEFT JOIN order_item l ON l.placed_order_id = o.id
    GROUP BY ALL
)
SELECT *, CAST(sum(revenue) OVER last_week AS DECIMAL(24, 2)) AS revenue_7d
FROM daily
WINDOW last_week AS (PARTITION BY delivery_city_id ORDER BY order_date RANGE INTERVAL 6 DAY PRECEDING)
