-- One replay pass over the dead-letter queue on 2025-07-01.
WITH src AS (
  SELECT 'enrichment_records' AS channel, record_id AS id FROM enrichment_records
  UNION SELECT 'credit_transactions', transaction_id FROM credit_transactions
  UNION SELECT 'scrape_tasks', task_id FROM scrape_tasks),
d AS (SELECT *, status = 'pending' AND next_retry_at IS NOT NULL AND next_retry_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00' AS due
      FROM dead_letter_queue),
ids AS (
  SELECT dlq_id, channel, unnest(CAST(pj->'$.ids' AS VARCHAR[])) AS id
  FROM (SELECT *, CASE WHEN json_valid(event_payload) THEN event_payload END AS pj FROM d)
  WHERE due AND json_type(pj) = 'OBJECT' AND json_type(pj, '$.ids') = 'ARRAY'),
ok AS (
  SELECT ids.dlq_id FROM ids LEFT JOIN src ON ids.channel = src.channel AND ids.id = src.id
  GROUP BY ids.dlq_id HAVING count(*) > 0 AND count(src.id) = count(*)),
x AS (SELECT d.*, d.due AND ok.dlq_id IS NOT NULL AS succeeded, d.due AND ok.dlq_id IS NULL AS failed
      FROM d LEFT JOIN ok ON d.dlq_id = ok.dlq_id)
SELECT dlq_id,
       CASE WHEN succeeded THEN 'replayed'
            WHEN failed AND retry_count + 1 >= max_retries THEN 'exhausted'
            WHEN failed THEN 'pending' ELSE status END AS status,
       CASE WHEN failed AND retry_count + 1 < max_retries THEN retry_count + 1 ELSE retry_count END AS retry_count,
       CASE WHEN failed AND retry_count + 1 < max_retries
            THEN TIMESTAMPTZ '2025-07-01 00:00:00+00' + to_seconds(60 * pow(2, retry_count + 1)::BIGINT)
            ELSE next_retry_at END AS next_retry_at,
       succeeded AS replayed
FROM x
