WITH RECURSIVE members AS (SELECT DISTINCT placed_order_id AS basket, item_id FROM order_item WHERE quantity > 0),
threshold AS (SELECT greatest(10, ceil(0.002 * count(DISTINCT basket))) AS needed FROM members),
-- One row per frequent set and basket that holds it; sets grow by one larger item at a time.
occurrences AS (
    SELECT basket, [item_id] AS item_ids
    FROM members
    QUALIFY count(*) OVER (PARTITION BY item_id) >= (SELECT needed FROM threshold)
    UNION ALL
    SELECT basket, list_append(o.item_ids, m.item_id)
    FROM occurrences o JOIN members m USING (basket)
    WHERE m.item_id > o.item_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY o.item_ids, m.item_id) >= (SELECT needed FROM threshold)
)
SELECT item_ids, CAST(len(item_ids) AS INTEGER) AS set_size, count(*) AS basket_count
FROM occurrences GROUP BY item_ids
