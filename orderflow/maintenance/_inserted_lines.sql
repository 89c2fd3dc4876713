clashing_ids AS (
    SELECT line_id FROM judged_intake GROUP BY line_id HAVING count(*) > 1
    UNION
    SELECT id FROM order_item
),
refused AS (
    SELECT order_ref FROM judged_intake WHERE verdict <> 'accepted' OR line_id IN (SELECT line_id FROM clashing_ids)
),
inserted_lines AS (
    SELECT line_id AS id,
           (SELECT coalesce(max(id), 0) FROM placed_order) + dense_rank() OVER (ORDER BY order_ref) AS placed_order_id,
           first_value(customer_id) OVER header AS customer_id,
           first_value(typed_time) OVER header AS time_placed,
           first_value(delivery_city_id) OVER header AS delivery_city_id,
           first_value(delivery_address) OVER header AS delivery_address,
           item_id, typed_quantity AS quantity, typed_price AS price
    FROM judged_intake ANTI JOIN refused USING (order_ref)
    WINDOW header AS (PARTITION BY order_ref ORDER BY line_id)
)
