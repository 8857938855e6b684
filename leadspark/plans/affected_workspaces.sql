-- Distinct workspaces resolved in each batch of 100 notifications in seq order.
WITH k AS (
  SELECT *, CASE channel WHEN 'enrichment_records' THEN 'record_id' WHEN 'credit_transactions' THEN 'transaction_id'
                 WHEN 'scrape_tasks' THEN 'task_id' WHEN 'contacts' THEN 'contact_id' END AS id_key,
         coalesce(json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT', false) AS obj,
         CASE WHEN json_valid(payload) THEN payload END AS pj
  FROM change_feed),
d AS (
  SELECT *,
    CASE WHEN obj AND json_type(pj, '$."' || id_key || '"') = 'VARCHAR' THEN pj->>('$."' || id_key || '"') END AS entity_id,
    CASE WHEN obj THEN pj->>'$.op' END AS op_text,
    CASE WHEN obj THEN json_type(pj, '$.op') END AS op_type
  FROM k),
c AS (
  SELECT *, CASE WHEN id_key IS NULL THEN 'unknown_channel'
                 WHEN NOT obj THEN 'bad_json'
                 WHEN entity_id IS NULL OR entity_id = '' THEN 'missing_id'
                 WHEN NOT (op_type = 'VARCHAR' AND op_text IN ('INSERT', 'UPDATE', 'DELETE')) OR op_type IS NULL THEN 'bad_op' END AS reason
  FROM d),
src AS (
  SELECT 'enrichment_records' AS channel, r.record_id AS id, r.workspace_id FROM enrichment_records r
    WHERE r.job_id IN (SELECT job_id FROM enrichment_jobs)
  UNION SELECT 'credit_transactions', transaction_id, workspace_id FROM credit_transactions
  UNION SELECT 'scrape_tasks', t.task_id, t.workspace_id FROM scrape_tasks t
    WHERE t.job_id IN (SELECT job_id FROM scrape_jobs))
SELECT DISTINCT CAST((row_number() OVER (ORDER BY seq) - 1) // 100 AS BIGINT) AS batch_no, src.workspace_id
FROM c LEFT JOIN src ON src.channel = c.channel AND src.id = c.entity_id
  AND c.channel IN ('enrichment_records', 'credit_transactions', 'scrape_tasks')
  AND (c.reason IS NULL OR c.reason = 'bad_op')
QUALIFY src.workspace_id IS NOT NULL
