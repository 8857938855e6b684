-- Ordered providers per job and requested field.
WITH d AS (
  SELECT f AS field, list(provider_slug ORDER BY registry_order) AS dp
  FROM (SELECT unnest(list_distinct(supported_fields)) AS f, provider_slug, registry_order FROM providers WHERE is_active)
  GROUP BY f),
jf AS (SELECT DISTINCT job_id, field, waterfall_config FROM (SELECT job_id, unnest(requested_fields) AS field, waterfall_config FROM enrichment_jobs)),
fm AS (
  SELECT job_id, field, e IS NOT NULL AS configured,
         CASE WHEN e IS NOT NULL THEN coalesce(CAST(json_extract(e, '$.providers') AS VARCHAR[]), []) ELSE coalesce(dp, []) END AS providers
  FROM (SELECT jf.*, json_extract(waterfall_config, '$."' || field || '"') AS e, d.dp FROM jf LEFT JOIN d USING (field)))
SELECT job_id, field, providers, providers[1] AS first_provider, CAST(len(providers) AS INTEGER) AS provider_count FROM fm
