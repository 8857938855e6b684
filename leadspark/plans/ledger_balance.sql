-- Running balance of each workspace after every distinct transaction.
WITH t AS (SELECT DISTINCT * FROM credit_transactions)
SELECT transaction_id, workspace_id, created_at, amount,
       row_number() OVER w AS seq_no,
       CAST(sum(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS balance_after
FROM t WINDOW w AS (PARTITION BY workspace_id ORDER BY created_at, transaction_id)
