-- Scrape jobs with completed / failed task counts and the implied status.
WITH c AS (SELECT job_id, count(*) FILTER (WHERE status = 'completed') AS ct, count(*) FILTER (WHERE status = 'failed') AS ft
           FROM scrape_tasks GROUP BY 1)
SELECT j.job_id, j.total_tasks, coalesce(c.ct, 0) AS completed_tasks, coalesce(c.ft, 0) AS failed_tasks,
       CASE WHEN coalesce(c.ct, 0) + coalesce(c.ft, 0) >= j.total_tasks THEN
              CASE WHEN coalesce(c.ft, 0) = 0 THEN 'completed' WHEN coalesce(c.ct, 0) = 0 THEN 'failed' ELSE 'partially_completed' END
            WHEN coalesce(c.ct, 0) + coalesce(c.ft, 0) > 0 THEN 'running' ELSE 'queued' END AS status
FROM scrape_jobs j LEFT JOIN c ON j.job_id = c.job_id
