-- Scrape tasks of the busiest workspace in 2025 per domain.
WITH p AS (
  SELECT workspace_id AS ws FROM scrape_tasks
  GROUP BY workspace_id ORDER BY count(*) DESC, workspace_id LIMIT 1),
e AS (
  SELECT t.task_id, coalesce(t.target_domain, 'unknown') AS domain,
         coalesce(t.target_type, 'unknown') AS target_type, t.status,
         coalesce(t.duration_ms, 0) AS duration_ms, t.created_at
  FROM scrape_tasks t JOIN scrape_jobs j ON t.job_id = j.job_id
  WHERE t.workspace_id = (SELECT ws FROM p)
    AND t.created_at BETWEEN TIMESTAMPTZ '2025-01-01 00:00:00+00' AND TIMESTAMPTZ '2025-12-31 23:59:59.999999+00')
SELECT domain, count(*) AS total_tasks,
       count(*) FILTER (WHERE status = 'completed') AS completed_count,
       count(*) FILTER (WHERE status = 'failed') AS failed_count,
       round_even(100.0 * count(*) FILTER (WHERE status = 'completed') / count(*), 2) AS success_rate,
       avg(duration_ms) AS avg_duration_ms
FROM e GROUP BY domain ORDER BY total_tasks DESC, domain
