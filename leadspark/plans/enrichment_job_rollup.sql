-- Jobs rolled up from their attempts: record counts, status, credits.
WITH d AS (
  SELECT f AS field, list(provider_slug ORDER BY registry_order) AS dp
  FROM (SELECT unnest(list_distinct(supported_fields)) AS f, provider_slug, registry_order FROM providers WHERE is_active)
  GROUP BY f),
jf AS (SELECT DISTINCT job_id, field, waterfall_config FROM (SELECT job_id, unnest(requested_fields) AS field, waterfall_config FROM enrichment_jobs)),
fm AS (
  SELECT job_id, field, e IS NOT NULL AS configured,
         CASE WHEN e IS NOT NULL THEN coalesce(CAST(json_extract(e, '$.providers') AS VARCHAR[]), []) ELSE coalesce(dp, []) END AS providers
  FROM (SELECT jf.*, json_extract(waterfall_config, '$."' || field || '"') AS e, d.dp FROM jf LEFT JOIN d USING (field))),
r AS (SELECT DISTINCT * FROM enrichment_records),
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY idempotency_key ORDER BY created_at, record_id) AS rn FROM r) WHERE rn = 1),
s AS (
  SELECT *, coalesce(status = 'success' AND vt IS NOT NULL AND vt <> 'NULL'
                     AND NOT (vt = 'VARCHAR' AND vs = '') AND NOT (vt = 'OBJECT' AND vj = '{}'), false) AS complete
  FROM (SELECT *, json_type(pj, '$."' || field || '"') AS vt, pj->>('$."' || field || '"') AS vs,
               CAST(json_extract(pj, '$."' || field || '"') AS VARCHAR) AS vj
        FROM (SELECT *, split_part(idempotency_key, ':', 3) AS field,
                     CASE WHEN json_valid(output_data) AND json_type(CASE WHEN json_valid(output_data) THEN output_data END) = 'OBJECT' THEN output_data END AS pj
              FROM a))),
t AS (
  SELECT b.job_id, b.record_index, b.field, b.providers, s.provider_slug, s.complete, s.credits_consumed,
         s.record_id IS NOT NULL AS tried, list_position(b.providers, s.provider_slug) AS pos
  FROM (SELECT DISTINCT a.job_id, a.record_index, fm.field, fm.providers FROM a JOIN fm ON a.job_id = fm.job_id) b
  LEFT JOIN s ON s.job_id = b.job_id AND s.record_index = b.record_index AND s.field = b.field),
u AS (SELECT *, min(CASE WHEN complete AND pos IS NOT NULL THEN pos END) OVER (PARTITION BY job_id, record_index, field) AS winner_pos FROM t),
wp AS (
  SELECT job_id, record_index, field, any_value(providers)[any_value(winner_pos)] AS winner,
         CAST(any_value(winner_pos) AS INTEGER) AS winner_pos,
         CASE WHEN any_value(winner_pos) IS NULL THEN count(*) FILTER (WHERE tried)
              ELSE count(*) FILTER (WHERE pos <= winner_pos) END AS attempts_used,
         any_value(winner_pos) IS NOT NULL AS enriched,
         coalesce(sum(credits_consumed) FILTER (WHERE pos = winner_pos), 0) AS credits_won
  FROM u GROUP BY job_id, record_index, field),
pr AS (SELECT job_id, record_index, bool_and(enriched) AS done, sum(credits_won) AS won FROM wp GROUP BY 1, 2),
pj AS (SELECT job_id, count(*) FILTER (WHERE done) AS completed_records, count(*) FILTER (WHERE NOT done) AS failed_records,
              sum(won) AS credits_won FROM pr GROUP BY 1),
ch AS (SELECT job_id, sum(credits_consumed) AS credits_charged, count(*) AS n FROM a GROUP BY 1),
ru AS (
  SELECT j.job_id, j.workspace_id, j.total_records,
         coalesce(pj.completed_records, 0) AS completed_records, coalesce(pj.failed_records, 0) AS failed_records,
         CASE WHEN j.status = 'cancelled' THEN 'cancelled'
              WHEN coalesce(ch.n, 0) = 0 THEN 'pending'
              WHEN coalesce(pj.failed_records, 0) = 0 AND coalesce(pj.completed_records, 0) = j.total_records THEN 'completed'
              WHEN coalesce(pj.completed_records, 0) = 0 THEN 'failed'
              ELSE 'partially_completed' END AS status,
         CAST(coalesce(pj.credits_won, 0) AS BIGINT) AS credits_won, CAST(coalesce(ch.credits_charged, 0) AS BIGINT) AS credits_charged
  FROM enrichment_jobs j LEFT JOIN pj ON j.job_id = pj.job_id LEFT JOIN ch ON j.job_id = ch.job_id)
SELECT job_id, workspace_id, completed_records, failed_records, status, credits_won, credits_charged FROM ru
