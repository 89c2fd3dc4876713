WITH
-- with: intake
faults (order_ref, line_id, column_name, raw_value, fault) AS (
    SELECT order_ref, line_id, 'delivery_address', delivery_address, 'too_long'
    FROM typed_intake WHERE length(delivery_address) > 255
    UNION ALL
    SELECT order_ref, line_id, 'time_placed', time_placed, 'bad_form'
    FROM typed_intake WHERE time_placed IS NOT NULL AND typed_time IS NULL
    UNION ALL
    SELECT order_ref, line_id, 'quantity', quantity, if(quantity_is_number, 'out_of_range', 'bad_form')
    FROM typed_intake WHERE quantity IS NOT NULL AND typed_quantity IS NULL
    UNION ALL
    SELECT order_ref, line_id, 'price', price, if(price_is_number, 'out_of_range', 'bad_form')
    FROM typed_intake WHERE price IS NOT NULL AND typed_price IS NULL
)
SELECT * FROM faults
