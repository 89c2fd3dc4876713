SELECT o.id AS order_id, o.customer_id,
       o.time_placed < a.time_inserted AS before_signup,
       coalesce(o.delivery_city_id <> a.delivery_city_id, false) AS other_city,
       coalesce(o.delivery_address <> a.delivery_address, false) AS other_address
FROM placed_order o JOIN shop_customer a ON a.id = o.customer_id
WHERE before_signup OR other_city OR other_address
