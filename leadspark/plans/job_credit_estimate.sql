-- Estimated credits of every job against its workspace balance.
WITH d AS (
  SELECT f AS field, list(provider_slug ORDER BY registry_order) AS dp
  FROM (SELECT unnest(list_distinct(supported_fields)) AS f, provider_slug, registry_order FROM providers WHERE is_active)
  GROUP BY f),
jf AS (SELECT DISTINCT job_id, field, waterfall_config FROM (SELECT job_id, unnest(requested_fields) AS field, waterfall_config FROM enrichment_jobs)),
fm AS (
  SELECT job_id, field, e IS NOT NULL AS configured,
         CASE WHEN e IS NOT NULL THEN coalesce(CAST(json_extract(e, '$.providers') AS VARCHAR[]), []) ELSE coalesce(dp, []) END AS providers
  FROM (SELECT jf.*, json_extract(waterfall_config, '$."' || field || '"') AS e, d.dp FROM jf LEFT JOIN d USING (field))),
ch AS (SELECT field, min(credit_cost) AS cheapest FROM (SELECT unnest(list_distinct(supported_fields)) AS field, credit_cost FROM providers WHERE is_active) GROUP BY 1),
fc AS (
  SELECT fm.job_id,
         CASE WHEN fm.configured THEN p.credit_cost ELSE coalesce(ch.cheapest, 0) END AS cost,
         fm.configured AND p.credit_cost IS NULL AS bad
  FROM fm LEFT JOIN providers p ON p.provider_slug = fm.providers[1] LEFT JOIN ch ON ch.field = fm.field),
pjc AS (SELECT job_id, sum(cost) AS field_cost, bool_or(bad) AS invalid FROM fc GROUP BY 1),
est AS (
  SELECT j.job_id, j.workspace_id,
         CASE WHEN NOT coalesce(pjc.invalid, false) THEN CAST(j.total_records AS BIGINT) * coalesce(pjc.field_cost, 0) END AS estimated_credits,
         coalesce(pjc.invalid, false) AS invalid, w.credit_balance AS balance
  FROM enrichment_jobs j LEFT JOIN pjc ON j.job_id = pjc.job_id LEFT JOIN workspaces w ON w.workspace_id = j.workspace_id)
SELECT job_id, workspace_id, CAST(estimated_credits AS BIGINT) AS estimated_credits, invalid, balance,
       coalesce(balance >= estimated_credits, false) AS affordable
FROM est
