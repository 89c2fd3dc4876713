WITH
-- with: pools
brands AS (SELECT * FROM records WHERE pool = 'brand_aux')
SELECT file_name, line_no, f[1] AS name FROM brands
