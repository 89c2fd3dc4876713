WITH
-- with: events
-- with: dispatches
sums AS (
    SELECT item_id, sum(duration) AS total, count(duration) AS finished
    FROM dispatches JOIN order_item ON placed_order_id = order_id
    GROUP BY ALL
)
SELECT CAST(sign(total) * ((2 * abs(total) + finished) // (2 * finished)) AS BIGINT) AS dispatch_time_us, item.*
FROM sums JOIN item ON id = item_id
QUALIFY dispatch_time_us = max(dispatch_time_us) OVER ()
