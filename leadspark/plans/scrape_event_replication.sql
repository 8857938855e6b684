-- Scrape events of every task named by a notification, joined to its job.
WITH n AS (
  SELECT DISTINCT pj->>'$.task_id' AS id FROM (
    SELECT CASE WHEN json_valid(payload) THEN payload END AS pj FROM change_feed WHERE channel = 'scrape_tasks')
  WHERE json_type(pj) = 'OBJECT' AND json_type(pj, '$.task_id') = 'VARCHAR' AND pj->>'$.task_id' <> '')
SELECT t.task_id, t.workspace_id, t.job_id, coalesce(t.target_domain, 'unknown') AS target_domain,
       coalesce(t.target_type, 'unknown') AS target_type, t.status, coalesce(t.duration_ms, 0) AS duration_ms, t.proxy_used,
       t.error_message AS error_category, t.created_at, j.created_at AS job_created_at
FROM scrape_tasks t JOIN n ON t.task_id = n.id JOIN scrape_jobs j ON t.job_id = j.job_id
