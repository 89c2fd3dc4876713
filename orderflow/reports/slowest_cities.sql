WITH
-- with: events
-- with: dispatches
sums AS (SELECT city_id, sum(duration) AS total, count(duration) AS finished FROM dispatches GROUP BY ALL)
SELECT id, city_name, postal_code,
       CAST(sign(total) * ((2 * abs(total) + finished) // (2 * finished)) AS BIGINT) AS dispatch_time_us
FROM sums JOIN city ON id = city_id
ORDER BY dispatch_time_us DESC NULLS FIRST, id
LIMIT 5
