-- Quality bands per workspace over scores as of 2026-01-01.
WITH r AS (SELECT DISTINCT * FROM enrichment_records),
o AS (SELECT workspace_id, record_id, updated_at, CASE WHEN json_valid(output_data) AND json_type(CASE WHEN json_valid(output_data) THEN output_data END) = 'OBJECT' THEN output_data END AS pj FROM r),
kv AS (SELECT record_id, k, json_type(pj, '$."' || k || '"') = 'NULL' OR (json_type(pj, '$."' || k || '"') = 'VARCHAR' AND pj->>('$."' || k || '"') = '') AS missing
       FROM (SELECT record_id, pj, unnest(json_keys(pj)) AS k FROM o WHERE pj IS NOT NULL)),
agg AS (SELECT record_id, count(*) AS keys, count(*) FILTER (WHERE NOT missing) AS filled FROM kv GROUP BY 1),
sc AS (
  SELECT o.workspace_id, o.record_id,
         CAST(CASE WHEN coalesce(agg.keys, 0) = 0 THEN 0 ELSE floor(100.0 * agg.filled / agg.keys + 0.5) END AS INTEGER) AS confidence,
         CAST(floor((epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(o.updated_at)) / 86400000000.0) AS INTEGER) AS freshness_days
  FROM o LEFT JOIN agg USING (record_id))
SELECT workspace_id, count(*) AS total_scored,
       CAST(floor(avg(confidence) + 0.5) AS BIGINT) AS avg_confidence,
       CAST(floor(avg(freshness_days) + 0.5) AS BIGINT) AS avg_freshness_days,
       count(*) FILTER (WHERE confidence >= 80) AS high,
       count(*) FILTER (WHERE confidence >= 50 AND confidence < 80) AS medium,
       count(*) FILTER (WHERE confidence < 50) AS low
FROM sc GROUP BY workspace_id
