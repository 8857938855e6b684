-- Page 2 (20 per page) of the busiest ledger workspace, newest first.
WITH p AS (SELECT workspace_id AS ws FROM credit_transactions GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
t AS (SELECT DISTINCT * FROM credit_transactions WHERE workspace_id = (SELECT ws FROM p)),
n AS (SELECT *, row_number() OVER (ORDER BY created_at DESC, transaction_id) AS position, count(*) OVER () AS total FROM t)
SELECT transaction_id, amount, transaction_type, description, reference_id, created_at, position, total
FROM n WHERE position BETWEEN 21 AND 40
