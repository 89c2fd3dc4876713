WITH
-- with: events
-- with: charges
-- with: dispatches
best_orders AS (
    SELECT customer_id AS id FROM charges GROUP BY order_id, customer_id
    QUALIFY row_number() OVER (ORDER BY sum(price) DESC, order_id)
        <= (SELECT (count(*) + 10) // 20 FROM order_item WHERE placed_order_id IN (SELECT id FROM placed_order))
),
best_customers AS (SELECT customer_id AS id FROM charges GROUP BY id ORDER BY sum(price) DESC, id LIMIT 10),
sums AS (
    SELECT 'city' AS kind, id, sum(duration) AS total, count(duration) AS finished
    FROM dispatches JOIN city ON id = city_id
    GROUP BY id
    UNION ALL
    SELECT 'item', item.id, sum(duration), count(duration)
    FROM dispatches JOIN order_item ON placed_order_id = order_id JOIN item ON item.id = item_id
    GROUP BY item.id
),
means AS (SELECT *, CAST(sign(total) * ((2 * abs(total) + finished) // (2 * finished)) AS BIGINT) AS mean FROM sums),
entities AS (
    SELECT 'customers_of_top_orders' AS report, id FROM best_orders JOIN shop_customer USING (id)
    UNION ALL
    SELECT 'top_customers', id FROM best_customers JOIN shop_customer USING (id)
    UNION ALL
    (SELECT 'slowest_cities', id FROM means WHERE kind = 'city' ORDER BY mean DESC NULLS FIRST, id LIMIT 5)
    UNION ALL
    (SELECT 'slowest_items', id FROM means WHERE kind = 'item' QUALIFY mean = max(mean) OVER ())
)
SELECT report, id AS entity_id, count(*) AS row_count FROM entities GROUP BY ALL
