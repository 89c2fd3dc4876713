layouts (pool, separator, widths) AS (
    -- The width of each field; 0 marks an optional integer.
    VALUES ('city_aux', ',', [128, 0, 16]), ('last_name', ',', [50, 0]), ('first_name', ',', [50]),
           ('street_aux', ',', [50]), ('item_aux', ',', [255, 255, 255]), ('brand_aux', '~', [255]),
           ('phone_number_aux', ',', [50])
),
tokens AS (
    SELECT *, regexp_extract_all(
        line_text || separator, '("([^"]|"")*"|[^"' || separator || ']*)' || separator
    ) AS tokens
    FROM pool_line JOIN layouts ON starts_with(file_name, pool || '/')
),
fields AS (
    SELECT *, [
        CASE WHEN t = separator THEN NULL WHEN t[1] = '"' THEN replace(t[2:-3], '""', '"') ELSE t[:-2] END
        FOR t IN tokens
    ] AS f
    FROM tokens
),
judged_lines AS (
    SELECT *, CASE
        WHEN line_no = 1 THEN NULL
        WHEN coalesce(array_to_string(tokens, ''), '') <> line_text || separator THEN 'quoting'
        WHEN len(f) <> len(widths) THEN 'field_count'
        WHEN widths[2] = 0 AND f[2] IS NOT NULL
            AND (NOT regexp_full_match(f[2], ' *[+-]?[0-9]+ *') OR try_cast(f[2] AS INTEGER) IS NULL) THEN 'not_integer'
        WHEN len([i FOR i IN range(1, 4) IF widths[i] > 0 AND length(f[i]) > widths[i]]) > 0 THEN 'too_long'
        WHEN len([i FOR i IN range(1, 4) IF widths[i] > 0 AND f[i] IS NULL]) > 0 THEN 'required'
    END AS reason
    FROM fields
),
files AS (SELECT pool, file_name, count(reason) > 0 AS refused FROM judged_lines GROUP BY ALL),
records AS (
    SELECT file_name, line_no, pool, f, try_cast(f[2] AS INTEGER) AS number
    FROM judged_lines
    WHERE line_no <> 1 AND file_name IN (SELECT file_name FROM files WHERE NOT refused)
),
