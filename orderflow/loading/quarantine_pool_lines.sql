WITH
-- with: pools
bad_lines AS (SELECT * FROM judged_lines WHERE reason IS NOT NULL)
SELECT file_name, line_no, line_text, reason FROM bad_lines
