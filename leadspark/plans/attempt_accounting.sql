-- Credits debited and refunded per deduplicated attempt.
WITH r AS (SELECT DISTINCT * FROM enrichment_records),
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY idempotency_key ORDER BY created_at, record_id) AS rn FROM r) WHERE rn = 1),
s AS (
  SELECT *, coalesce(status = 'success' AND vt IS NOT NULL AND vt <> 'NULL'
                     AND NOT (vt = 'VARCHAR' AND vs = '') AND NOT (vt = 'OBJECT' AND vj = '{}'), false) AS complete
  FROM (SELECT *, json_type(pj, '$."' || field || '"') AS vt, pj->>('$."' || field || '"') AS vs,
               CAST(json_extract(pj, '$."' || field || '"') AS VARCHAR) AS vj
        FROM (SELECT *, split_part(idempotency_key, ':', 3) AS field,
                     CASE WHEN json_valid(output_data) AND json_type(CASE WHEN json_valid(output_data) THEN output_data END) = 'OBJECT' THEN output_data END AS pj
              FROM a)))
SELECT s.record_id, s.status, s.complete,
       CAST(CASE WHEN s.status IN ('success', 'failed') THEN coalesce(p.credit_cost, 0) ELSE 0 END AS INTEGER) AS debited,
       CAST(CASE WHEN s.status = 'failed' THEN coalesce(p.credit_cost, 0) ELSE 0 END AS INTEGER) AS refunded,
       CAST(CASE WHEN s.status = 'success' THEN coalesce(p.credit_cost, 0) ELSE 0 END AS INTEGER) AS net,
       s.credits_consumed AS stored,
       CASE WHEN s.status = 'success' THEN coalesce(p.credit_cost, 0) ELSE 0 END <> s.credits_consumed AS mismatch
FROM s LEFT JOIN providers p ON s.provider_slug = p.provider_slug
