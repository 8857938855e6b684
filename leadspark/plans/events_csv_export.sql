-- The busiest workspace's enrichment events of 2025 as CSV lines, header first.
WITH p AS (
  SELECT workspace_id AS ws FROM enrichment_records
  GROUP BY workspace_id ORDER BY count(*) DESC, workspace_id LIMIT 1),
r AS (SELECT DISTINCT * FROM enrichment_records),
a AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY idempotency_key ORDER BY created_at, record_id) AS rn FROM r)
  WHERE rn = 1),
e AS (
  SELECT a.record_id AS event_id, a.workspace_id, a.job_id, a.record_id, a.provider_slug, coalesce(a.field_name, 'unknown') AS enrichment_field,
         a.status, a.credits_consumed, (epoch_us(a.updated_at) - epoch_us(a.created_at)) // 1000 AS duration_ms,
         a.error_reason AS error_category, a.created_at, j.created_at AS job_created_at
  FROM a JOIN enrichment_jobs j ON a.job_id = j.job_id
  WHERE a.workspace_id = (SELECT ws FROM p)
    AND a.created_at BETWEEN TIMESTAMPTZ '2025-01-01 00:00:00+00' AND TIMESTAMPTZ '2025-12-31 23:59:59.999999+00'),
v AS (
  SELECT record_id, created_at,
         [event_id, workspace_id, job_id, record_id, provider_slug, enrichment_field, status, CAST(credits_consumed AS VARCHAR),
          CAST(duration_ms AS VARCHAR), error_category, strftime(created_at, '%Y-%m-%d %H:%M:%S.%g'), strftime(job_created_at, '%Y-%m-%d %H:%M:%S.%g')] AS vals
  FROM e)
SELECT CAST(0 AS BIGINT) AS line_no,
       'event_id,workspace_id,job_id,record_id,provider_slug,enrichment_field,status,credits_consumed,duration_ms,error_category,created_at,job_created_at' AS line
UNION ALL
SELECT row_number() OVER (ORDER BY created_at, record_id) AS line_no,
       array_to_string(list_transform(vals, lambda x: CASE WHEN x IS NULL THEN ''
            WHEN regexp_matches(x, '["\r\n,]') THEN '"' || replace(x, '"', '""') || '"' ELSE x END), ',') AS line
FROM v
