WITH
-- with: pools
wanted AS (SELECT file_name, line_no, f[1] AS city_name FROM records WHERE pool = 'city_aux')
SELECT file_name, line_no, city_name, min(id) AS city_id, arg_min(postal_code, id) AS postal_code,
       count(id) AS match_count
FROM wanted LEFT JOIN city USING (city_name)
GROUP BY ALL
