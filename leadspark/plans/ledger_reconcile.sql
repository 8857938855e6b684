-- Stored balance against the sum of the ledger, per workspace.
WITH t AS (SELECT DISTINCT * FROM credit_transactions),
s AS (SELECT workspace_id, sum(amount) AS ledger_sum FROM t GROUP BY workspace_id)
SELECT coalesce(w.workspace_id, s.workspace_id) AS workspace_id,
       CAST(coalesce(s.ledger_sum, 0) AS BIGINT) AS ledger_balance,
       w.credit_balance AS stored_balance,
       CAST(w.credit_balance - coalesce(s.ledger_sum, 0) AS BIGINT) AS difference,
       coalesce(w.credit_balance - coalesce(s.ledger_sum, 0) = 0, false) AS matches
FROM workspaces w FULL OUTER JOIN s ON w.workspace_id = s.workspace_id
