-- Input records violating the rules of the first provider of a requested field.
WITH d AS (
  SELECT f AS field, list(provider_slug ORDER BY registry_order) AS dp
  FROM (SELECT unnest(list_distinct(supported_fields)) AS f, provider_slug, registry_order FROM providers WHERE is_active)
  GROUP BY f),
jf AS (SELECT DISTINCT job_id, field, waterfall_config FROM (SELECT job_id, unnest(requested_fields) AS field, waterfall_config FROM enrichment_jobs)),
fm AS (
  SELECT job_id, field, e IS NOT NULL AS configured,
         CASE WHEN e IS NOT NULL THEN coalesce(CAST(json_extract(e, '$.providers') AS VARCHAR[]), []) ELSE coalesce(dp, []) END AS providers
  FROM (SELECT jf.*, json_extract(waterfall_config, '$."' || field || '"') AS e, d.dp FROM jf LEFT JOIN d USING (field))),
ir AS (
  SELECT job_id, record_index, input_data FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id, record_index ORDER BY created_at, record_id) AS rn FROM enrichment_records)
  WHERE rn = 1),
vr AS (
  SELECT ir.job_id, ir.record_index, fm.field, fm.providers[1] AS provider,
         CASE WHEN json_valid(ir.input_data) AND json_type(CASE WHEN json_valid(ir.input_data) THEN ir.input_data END) = 'OBJECT'
              THEN ir.input_data END AS pj
  FROM ir JOIN fm ON ir.job_id = fm.job_id
  WHERE fm.providers[1] IN ('leadforge', 'corpsignal', 'dialbook', 'oldfinder', 'mailprobe')),
viol AS (
  SELECT job_id, record_index, field, provider,
    CASE WHEN pj IS NULL THEN 'bad input'
         WHEN provider <> 'mailprobe' THEN
           CASE WHEN coalesce(json_type(pj, '$.email') = 'VARCHAR' AND regexp_matches(pj->>'$.email', '^[^\s@]+@[^\s@]+\.[^\s@]+$'), false) THEN NULL ELSE 'invalid email' END
         WHEN coalesce(json_type(pj, '$.domain'), '') <> 'VARCHAR' THEN 'missing domain'
         WHEN coalesce(json_type(pj, '$.first_name'), '') <> 'VARCHAR' THEN 'missing first_name'
         WHEN coalesce(json_type(pj, '$.last_name'), '') <> 'VARCHAR' THEN 'missing last_name'
    END AS reason
  FROM vr)
SELECT job_id, record_index, field, provider, reason FROM viol WHERE reason IS NOT NULL
