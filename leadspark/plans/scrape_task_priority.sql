-- Pending scrape tasks in queue order.
WITH b AS (
  SELECT t.task_id, t.job_id, t.created_at,
         CAST(CASE WHEN j.total_tasks IS NULL OR j.total_tasks = 1 THEN 0 ELSE j.total_tasks END AS INTEGER) AS priority
  FROM scrape_tasks t LEFT JOIN scrape_jobs j ON t.job_id = j.job_id WHERE t.status = 'pending')
SELECT task_id, job_id, priority, row_number() OVER (ORDER BY priority, created_at, task_id) AS queue_position FROM b
