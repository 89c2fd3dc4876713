typed_intake AS (
    SELECT *,
           regexp_full_match(quantity, ' *[+-]?[0-9]+(\.[0-9]+)? *') AS quantity_is_number,
           regexp_full_match(price, ' *[+-]?[0-9]+(\.[0-9]+)? *') AS price_is_number,
           if(quantity_is_number, try_cast(round(try_cast(quantity AS DECIMAL(38, 20)), 3) AS DECIMAL(10, 3)), NULL)
               AS typed_quantity,
           if(price_is_number, try_cast(round(try_cast(price AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2)), NULL)
               AS typed_price,
           if(regexp_full_match(time_placed, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND time_placed >= '0001',
              try_strptime(time_placed, '%Y-%m-%d %H:%M:%S'), NULL) AS typed_time
    FROM order_intake
),
judged_intake AS (
    SELECT DISTINCT *, CASE
        WHEN line_id IS NULL OR customer_id IS NULL OR time_placed IS NULL OR delivery_city_id IS NULL
            OR delivery_address IS NULL OR item_id IS NULL OR quantity IS NULL OR price IS NULL THEN 'required'
        WHEN length(delivery_address) > 255 OR typed_time IS NULL OR typed_quantity IS NULL OR typed_price IS NULL
            THEN 'type'
        WHEN customer_id NOT IN (SELECT id FROM shop_customer) OR delivery_city_id NOT IN (SELECT id FROM city)
            OR item_id NOT IN (SELECT id FROM item) THEN 'reference'
        ELSE 'accepted'
    END AS verdict
    FROM typed_intake
),
