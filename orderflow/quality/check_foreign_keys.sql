WITH
-- with: orphans
faults AS (SELECT * FROM orphans WHERE missing_id IS NOT NULL)
SELECT * FROM faults
