WITH
-- with: events
stages AS (
    SELECT order_id, time_placed,
           list_position(['order placed', 'order confirmed', 'in transit', 'delivered'], status_name) AS stage,
           count(*) AS repeats, min(status_time) AS reached
    FROM events JOIN placed_order ON id = order_id
    WHERE stage IS NOT NULL
    GROUP BY ALL
)
SELECT id AS order_id, 'no_events' AS fault FROM placed_order WHERE id NOT IN (SELECT order_id FROM stages)
UNION
SELECT order_id, 'repeated' FROM stages WHERE repeats > 1
UNION
SELECT order_id, 'skipped' FROM stages GROUP BY order_id HAVING count(*) < max(stage)
UNION
SELECT order_id, 'out_of_order'
FROM stages a JOIN stages b USING (order_id) WHERE a.stage > b.stage AND a.reached < b.reached
UNION
SELECT order_id, 'before_order' FROM stages WHERE reached < time_placed
