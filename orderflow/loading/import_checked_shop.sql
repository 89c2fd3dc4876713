-- For exports in which only notes repeat an id, and only notes and packers are missing where required.
WITH
units AS (
    SELECT id, [
        if(length(unit_name) > 64, 'length: unit_name', NULL),
        if(length(unit_short) > 8, 'length: unit_short', NULL)
    ] AS violations FROM item_unit
),
cities AS (
    SELECT id, [
        if(length(city_name) > 128, 'length: city_name', NULL),
        if(length(postal_code) > 16, 'length: postal_code', NULL)
    ] AS violations FROM city
),
statuses AS (
    SELECT id, [if(length(status_name) > 128, 'length: status_name', NULL)] AS violations FROM status_catalog
),
employees AS (
    SELECT id, [
        if(length(employee_code) > 32, 'length: employee_code', NULL),
        if(length(first_name) > 64, 'length: first_name', NULL),
        if(length(last_name) > 64, 'length: last_name', NULL)
    ] AS violations FROM employee
),
sound_employees AS (SELECT id FROM employees WHERE list_count(violations) = 0),
sound_cities AS (SELECT id FROM cities WHERE list_count(violations) = 0),
items AS (
    SELECT id, [
        if(length(item_name) > 255, 'length: item_name', NULL),
        if(unit_id NOT IN (SELECT id FROM units WHERE list_count(violations) = 0), 'reference: unit_id', NULL)
    ] AS violations FROM item
),
customers AS (
    SELECT id, [
        if(length(first_name) > 64, 'length: first_name', NULL),
        if(length(last_name) > 64, 'length: last_name', NULL),
        if(length(user_name) > 64, 'length: user_name', NULL),
        if(length(password) > 64, 'length: password', NULL),
        if(length(confirmation_code) > 128, 'length: confirmation_code', NULL),
        if(length(contact_email) > 128, 'length: contact_email', NULL),
        if(length(contact_phone) > 128, 'length: contact_phone', NULL),
        if(length(address) > 255, 'length: address', NULL),
        if(length(delivery_address) > 255, 'length: delivery_address', NULL),
        if(city_id IS NOT NULL AND city_id NOT IN (FROM sound_cities), 'reference: city_id', NULL),
        if(delivery_city_id IS NOT NULL AND delivery_city_id NOT IN (FROM sound_cities),
           'reference: delivery_city_id', NULL)
    ] AS violations FROM shop_customer
),
headers AS (
    SELECT id, [
        if(length(delivery_address) > 255, 'length: delivery_address', NULL),
        if(delivery_city_id NOT IN (FROM sound_cities), 'reference: delivery_city_id', NULL),
        if(customer_id NOT IN (SELECT id FROM customers WHERE list_count(violations) = 0),
           'reference: customer_id', NULL)
    ] AS violations FROM placed_order
),
sound_headers AS (SELECT id FROM headers WHERE list_count(violations) = 0),
lines AS (
    SELECT id, [
        if(placed_order_id NOT IN (FROM sound_headers), 'reference: placed_order_id', NULL),
        if(item_id NOT IN (SELECT id FROM items WHERE list_count(violations) = 0), 'reference: item_id', NULL)
    ] AS violations FROM order_item
),
log_entries AS (
    SELECT id, [
        if(placed_order_id NOT IN (FROM sound_headers), 'reference: placed_order_id', NULL),
        if(status_catalog_id NOT IN (SELECT id FROM statuses WHERE list_count(violations) = 0),
           'reference: status_catalog_id', NULL)
    ] AS violations FROM order_status
),
deliveries AS (
    SELECT id, [
        if(placed_order_id NOT IN (FROM sound_headers), 'reference: placed_order_id', NULL),
        if(employee_id IS NOT NULL AND employee_id NOT IN (FROM sound_employees), 'reference: employee_id', NULL)
    ] AS violations FROM delivery
),
boxes AS (
    SELECT id, [
        if(length(box_code) > 32, 'length: box_code', NULL),
        if(delivery_id NOT IN (SELECT id FROM deliveries WHERE list_count(violations) = 0),
           'reference: delivery_id', NULL),
        if(employee_id IS NULL, 'required: employee_id', NULL),
        if(employee_id IS NOT NULL AND employee_id NOT IN (FROM sound_employees), 'reference: employee_id', NULL)
    ] AS violations FROM box
),
contents AS (
    SELECT id, [
        if(box_id NOT IN (SELECT id FROM boxes WHERE list_count(violations) = 0), 'reference: box_id', NULL),
        if(item_id NOT IN (SELECT id FROM items WHERE list_count(violations) = 0), 'reference: item_id', NULL)
    ] AS violations FROM item_in_box
),
remarks AS (
    SELECT id, [
        if(count(*) OVER (PARTITION BY id) > 1, 'key: id', NULL),
        if(placed_order_id IS NULL, 'required: placed_order_id', NULL),
        if(note_time IS NULL, 'required: note_time', NULL),
        if(note_text IS NULL, 'required: note_text', NULL),
        if(placed_order_id IS NOT NULL AND placed_order_id NOT IN (FROM sound_headers),
           'reference: placed_order_id', NULL),
        if(employee_id IS NOT NULL AND employee_id NOT IN (FROM sound_employees), 'reference: employee_id', NULL),
        if(customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers WHERE list_count(violations) = 0),
           'reference: customer_id', NULL)
    ] AS violations FROM notes
),
judged (table_name, row_id, violations) AS (
    SELECT 'item_unit', * FROM units
    UNION ALL SELECT 'city', * FROM cities
    UNION ALL SELECT 'status_catalog', * FROM statuses
    UNION ALL SELECT 'employee', * FROM employees
    UNION ALL SELECT 'item', * FROM items
    UNION ALL SELECT 'shop_customer', * FROM customers
    UNION ALL SELECT 'placed_order', * FROM headers
    UNION ALL SELECT 'order_item', * FROM lines
    UNION ALL SELECT 'order_status', * FROM log_entries
    UNION ALL SELECT 'delivery', * FROM deliveries
    UNION ALL SELECT 'box', * FROM boxes
    UNION ALL SELECT 'item_in_box', * FROM contents
    UNION ALL SELECT 'notes', * FROM remarks
)
SELECT * FROM (SELECT table_name, row_id, unnest(violations) AS violation FROM judged) WHERE violation IS NOT NULL
