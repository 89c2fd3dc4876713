WITH
-- with: pools
loaded AS (SELECT * FROM records WHERE pool <> 'brand_aux')
SELECT file_name, line_no, pool, f[1] AS name,
       CASE pool WHEN 'city_aux' THEN number END AS population,
       CASE pool WHEN 'city_aux' THEN f[3] END AS zips,
       CASE pool WHEN 'last_name' THEN number END AS name_count,
       CASE pool WHEN 'item_aux' THEN f[2] END AS unit_name,
       CASE pool WHEN 'item_aux' THEN f[3] END AS metric
FROM loaded
