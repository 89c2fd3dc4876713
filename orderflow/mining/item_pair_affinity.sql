WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS baskets
    FROM (SELECT DISTINCT placed_order_id, item_id FROM order_item WHERE quantity > 0)
),
pairs AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS pair_count, a.baskets AS count_a, b.baskets AS count_b
    FROM members a JOIN members b USING (placed_order_id)
    WHERE a.item_id < b.item_id
    GROUP BY ALL
)
SELECT *, pair_count * (SELECT count(DISTINCT placed_order_id) FROM members) / (count_a * count_b) AS lift
FROM pairs
WHERE pair_count >= 3
