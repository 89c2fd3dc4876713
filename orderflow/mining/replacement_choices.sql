WITH
contents AS (SELECT delivery_id, item_id, quantity, is_replacement FROM item_in_box JOIN box ON box.id = box_id),
ordered AS (
    SELECT d.id AS delivery_id, item_id, sum(quantity) AS quantity
    FROM delivery d JOIN order_item USING (placed_order_id) GROUP BY ALL
),
packed AS (SELECT delivery_id, item_id, sum(quantity) AS quantity FROM contents GROUP BY ALL),
lone_shortages AS (
    SELECT delivery_id, min(item_id) AS item_id
    FROM ordered LEFT JOIN packed USING (delivery_id, item_id)
    WHERE ordered.quantity > coalesce(packed.quantity, 0)
    GROUP BY delivery_id HAVING count(*) = 1
),
choices AS (
    SELECT s.item_id, c.item_id AS replacement_id, count(DISTINCT delivery_id) AS choice_count
    FROM lone_shortages s JOIN contents c USING (delivery_id)
    WHERE is_replacement AND c.item_id <> s.item_id GROUP BY ALL
)
SELECT item_id, replacement_id, choice_count,
       choice_count / sum(choice_count) OVER (PARTITION BY item_id) AS share,
       row_number() OVER (PARTITION BY item_id ORDER BY choice_count DESC, replacement_id)::INTEGER AS choice_rank,
       replacement.price - wanted.price AS price_difference
FROM choices
LEFT JOIN item wanted ON wanted.id = item_id
LEFT JOIN item replacement ON replacement.id = replacement_id
