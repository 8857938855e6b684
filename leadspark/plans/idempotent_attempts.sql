-- Winner, replays and completeness per idempotency key.
WITH r AS (SELECT DISTINCT * FROM enrichment_records),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY idempotency_key ORDER BY created_at, record_id) AS rn FROM r) WHERE rn = 1),
c AS (SELECT idempotency_key, count(DISTINCT record_id) - 1 AS replays FROM r GROUP BY 1)
SELECT w.idempotency_key, w.record_id, w.status, c.replays,
       w.status = 'success' AND coalesce(json_type(CASE WHEN json_valid(w.output_data) THEN w.output_data END) = 'OBJECT', false) AS complete
FROM w JOIN c USING (idempotency_key)
