WITH
-- with: intake
verdicts AS (SELECT order_ref, line_id, received_at, verdict FROM judged_intake)
SELECT * FROM verdicts
