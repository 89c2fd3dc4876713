WITH
ordered AS (
    SELECT d.id AS delivery_id, item_id, sum(quantity) AS ordered_quantity
    FROM delivery d JOIN order_item USING (placed_order_id) GROUP BY ALL
),
packed AS (
    SELECT delivery_id, item_id, sum(quantity) AS packed_quantity
    FROM item_in_box JOIN box ON box.id = box_id GROUP BY ALL
)
SELECT delivery_id, item_id, placed_order_id, ordered_quantity, packed_quantity,
       CASE WHEN packed_quantity IS NULL THEN 'missing' WHEN ordered_quantity IS NULL THEN 'not_ordered'
            WHEN packed_quantity < ordered_quantity THEN 'short' ELSE 'surplus' END AS fault
FROM ordered FULL JOIN packed USING (delivery_id, item_id) JOIN delivery ON delivery.id = delivery_id
WHERE ordered_quantity IS DISTINCT FROM packed_quantity
