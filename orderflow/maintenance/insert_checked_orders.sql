WITH
-- with: intake
-- with: inserted_lines
SELECT * FROM inserted_lines
