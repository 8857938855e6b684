-- Enrichment events of every attempt named by a notification, joined to its job.
WITH n AS (
  SELECT DISTINCT pj->>'$.record_id' AS id FROM (
    SELECT CASE WHEN json_valid(payload) THEN payload END AS pj FROM change_feed WHERE channel = 'enrichment_records')
  WHERE json_type(pj) = 'OBJECT' AND json_type(pj, '$.record_id') = 'VARCHAR' AND pj->>'$.record_id' <> ''),
r AS (SELECT DISTINCT * FROM enrichment_records)
SELECT r.record_id, r.workspace_id, r.job_id, r.provider_slug, coalesce(r.field_name, 'unknown') AS enrichment_field, r.status,
       r.credits_consumed, (epoch_us(r.updated_at) - epoch_us(r.created_at)) // 1000 AS duration_ms, r.error_reason AS error_category,
       r.created_at, j.created_at AS job_created_at
FROM r JOIN n ON r.record_id = n.id JOIN enrichment_jobs j ON r.job_id = j.job_id
