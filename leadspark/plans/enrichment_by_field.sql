-- Enrichment attempts of the busiest workspace in 2025 per field.
WITH p AS (
  SELECT workspace_id AS ws FROM enrichment_records
  GROUP BY workspace_id ORDER BY count(*) DESC, workspace_id LIMIT 1),
r AS (SELECT DISTINCT * FROM enrichment_records),
a AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY idempotency_key ORDER BY created_at, record_id) AS rn FROM r)
  WHERE rn = 1),
e AS (
  SELECT a.record_id, a.workspace_id, a.provider_slug, coalesce(a.field_name, 'unknown') AS field,
         a.status, a.credits_consumed,
         (epoch_us(a.updated_at) - epoch_us(a.created_at)) // 1000 AS duration_ms, a.created_at
  FROM a JOIN enrichment_jobs j ON a.job_id = j.job_id
  WHERE a.workspace_id = (SELECT ws FROM p)
    AND a.created_at BETWEEN TIMESTAMPTZ '2025-01-01 00:00:00+00' AND TIMESTAMPTZ '2025-12-31 23:59:59.999999+00')
SELECT field, count(*) AS attempts,
       count(*) FILTER (WHERE status = 'success') AS success_count,
       count(*) FILTER (WHERE status = 'failed') AS failure_count,
       round_even(100.0 * count(*) FILTER (WHERE status = 'success') / count(*), 2) AS success_rate
FROM e GROUP BY field
ORDER BY attempts DESC, field
