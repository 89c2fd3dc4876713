WITH
-- with: events
so_far AS (SELECT * FROM events WHERE status_time <= TIMESTAMP '2024-06-15 12:00:00'),
latest AS (
    SELECT * FROM so_far QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY status_time DESC, event_id DESC) = 1
),
undelivered AS (
    SELECT id AS order_id, delivery_city_id, epoch_us(TIMESTAMP '2024-06-15 12:00:00') - epoch_us(time_placed) AS age_us
    FROM placed_order
    WHERE id NOT IN (SELECT order_id FROM so_far WHERE status_name = 'delivered')
)
SELECT undelivered.*, CASE
    WHEN age_us // 3600000000 < 1 THEN 'under_1h'
    WHEN age_us // 3600000000 < 5 THEN 'under_5h'
    WHEN age_us // 3600000000 < 120 THEN 'under_5d'
    ELSE 'older'
END AS age_class, status_name, status_time
FROM undelivered LEFT JOIN latest USING (order_id)
WHERE age_us >= 0
