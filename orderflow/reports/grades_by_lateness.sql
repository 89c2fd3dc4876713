WITH last_deliveries AS (
    SELECT * FROM delivery WHERE delivery_time_actual IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY placed_order_id ORDER BY delivery_time_actual DESC, id DESC) = 1
)
SELECT CASE
           WHEN d.id IS NULL THEN 'undelivered'
           WHEN delivery_time_actual <= delivery_time_planned THEN 'on_time'
           WHEN delivery_time_actual <= delivery_time_planned + INTERVAL 24 HOUR THEN 'within_day'
           ELSE 'over_day'
       END AS lateness,
       count(*) AS order_count,
       count(*) FILTER (grade_customer BETWEEN 1 AND 5) AS customer_grades,
       avg(grade_customer) FILTER (grade_customer BETWEEN 1 AND 5) AS mean_grade_customer,
       count(*) FILTER (grade_employee BETWEEN 1 AND 5) AS employee_grades,
       avg(grade_employee) FILTER (grade_employee BETWEEN 1 AND 5) AS mean_grade_employee
FROM placed_order o LEFT JOIN last_deliveries d ON d.placed_order_id = o.id
GROUP BY ALL
