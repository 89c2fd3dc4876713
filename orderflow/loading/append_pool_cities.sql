WITH
-- with: pools
appended AS (
    SELECT (SELECT coalesce(max(id), 0) FROM city) + row_number() OVER (ORDER BY file_name, line_no), f[1], f[3]
    FROM records WHERE pool = 'city_aux'
)
SELECT *, false AS is_new FROM city
UNION ALL
SELECT *, true FROM appended
