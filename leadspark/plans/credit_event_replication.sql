-- Credit events of every ledger row named by a notification.
WITH n AS (
  SELECT DISTINCT pj->>'$.transaction_id' AS id FROM (
    SELECT CASE WHEN json_valid(payload) THEN payload END AS pj FROM change_feed WHERE channel = 'credit_transactions')
  WHERE json_type(pj) = 'OBJECT' AND json_type(pj, '$.transaction_id') = 'VARCHAR' AND pj->>'$.transaction_id' <> ''),
t AS (SELECT DISTINCT * FROM credit_transactions)
SELECT t.transaction_id, t.workspace_id,
       CASE WHEN transaction_type = 'usage' THEN 'debit'
            WHEN transaction_type = 'refund' THEN 'refund'
            WHEN transaction_type = 'purchase' AND starts_with(description, 'Refund:') THEN 'refund'
            WHEN transaction_type IN ('purchase', 'bonus') THEN 'topup'
            WHEN transaction_type = 'adjustment' THEN CASE WHEN amount > 0 THEN 'topup' ELSE 'debit' END END AS transaction_type,
       abs(amount) AS amount, coalesce(description, 'manual') AS source, reference_id, CAST(NULL AS VARCHAR) AS provider_slug, created_at
FROM t JOIN n ON t.transaction_id = n.id
