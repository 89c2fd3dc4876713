WITH
-- with: events
facts AS (
    SELECT id AS order_id,
           id IN (SELECT order_id FROM departures) AS shipped,
           id IN (SELECT order_id FROM arrivals) AS logged,
           (SELECT count(*) FROM delivery WHERE placed_order_id = o.id) AS trips,
           (SELECT count(delivery_time_actual) FROM delivery WHERE placed_order_id = o.id) AS finished,
           id IN (
               SELECT order_id FROM arrivals
               JOIN delivery ON placed_order_id = order_id AND delivery_time_actual = status_time
           ) AS agreed
    FROM placed_order o
)
SELECT order_id, 'missing_delivery' AS fault FROM facts WHERE shipped AND trips = 0
UNION ALL
SELECT order_id, 'no_transit' FROM facts WHERE trips > 0 AND NOT shipped
UNION ALL
SELECT order_id, 'several_deliveries' FROM facts WHERE trips > 1
UNION ALL
SELECT order_id, 'not_signed_off' FROM facts WHERE logged AND trips > 0 AND finished = 0
UNION ALL
SELECT order_id, 'not_logged' FROM facts WHERE finished > 0 AND NOT logged
UNION ALL
SELECT order_id, 'time_mismatch' FROM facts WHERE logged AND finished > 0 AND NOT agreed
