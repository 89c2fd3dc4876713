WITH
-- with: events
-- with: dispatches
sums AS (
    SELECT item_id, sum(duration) AS total, count(duration) AS finished, count(*) AS pairs, max(duration) AS longest_us
    FROM dispatches JOIN order_item ON placed_order_id = order_id
    GROUP BY ALL
)
SELECT item_id, item_name, finished AS finished_count, pairs - finished AS open_count,
       CAST(sign(total) * ((2 * abs(total) + finished) // (2 * finished)) AS BIGINT) AS dispatch_time_us, longest_us
FROM sums JOIN item ON id = item_id
