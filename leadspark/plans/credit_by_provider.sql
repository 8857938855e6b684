-- Debited credits of the busiest ledger workspace in 2025 per provider, with shares.
WITH p AS (
  SELECT workspace_id AS ws FROM credit_transactions
  GROUP BY workspace_id ORDER BY count(*) DESC, workspace_id LIMIT 1),
t AS (SELECT DISTINCT * FROM credit_transactions),
e AS (
  SELECT transaction_id,
         CASE WHEN transaction_type = 'usage' THEN 'debit'
              WHEN transaction_type = 'refund' THEN 'refund'
              WHEN transaction_type = 'purchase' AND starts_with(description, 'Refund:') THEN 'refund'
              WHEN transaction_type IN ('purchase', 'bonus') THEN 'topup'
              WHEN transaction_type = 'adjustment' THEN CASE WHEN amount > 0 THEN 'topup' ELSE 'debit' END
         END AS kind,
         abs(amount) AS credits, coalesce(description, 'manual') AS source,
         CAST(NULL AS VARCHAR) AS provider_slug, created_at
  FROM t
  WHERE workspace_id = (SELECT ws FROM p)
    AND created_at BETWEEN TIMESTAMPTZ '2025-01-01 00:00:00+00' AND TIMESTAMPTZ '2025-12-31 23:59:59.999999+00')
SELECT provider_slug, credits,
       CASE WHEN total = 0 THEN 0.0 ELSE floor(credits::DOUBLE / total * 10000 + 0.5) / 100 END AS percentage
FROM (SELECT provider_slug, sum(credits)::BIGINT AS credits, sum(sum(credits)) OVER () AS total
      FROM e WHERE kind = 'debit' GROUP BY provider_slug)
ORDER BY credits DESC
