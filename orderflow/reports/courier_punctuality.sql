WITH sums AS (
    SELECT e.id AS employee_id, e.employee_code, count(d.id) AS delivery_count,
           count(d.delivery_time_actual) AS finished,
           count(*) FILTER (d.delivery_time_actual > d.delivery_time_planned) AS late_count,
           sum(epoch_us(d.delivery_time_actual) - epoch_us(d.delivery_time_planned)) AS total
    FROM employee e LEFT JOIN delivery d ON d.employee_id = e.id
    GROUP BY e.id, e.employee_code
)
SELECT employee_id, employee_code, delivery_count, finished AS finished_count, late_count,
       late_count / nullif(finished, 0) AS late_share,
       CAST(sign(total) * ((2 * abs(total) + finished) // (2 * finished)) AS BIGINT) AS mean_delay_us
FROM sums
