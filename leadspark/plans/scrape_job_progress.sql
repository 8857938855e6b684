-- Progress percentage of every scrape job, rounded half-up.
WITH f AS (SELECT job_id, count(*) AS n FROM scrape_tasks WHERE status IN ('completed', 'failed', 'timeout') GROUP BY 1)
SELECT j.job_id, j.workspace_id, j.total_tasks AS planned, coalesce(f.n, 0) AS finished_tasks,
       CAST(CASE WHEN j.total_tasks = 0 THEN 0 ELSE floor(100.0 * coalesce(f.n, 0) / j.total_tasks + 0.5) END AS INTEGER) AS progress_pct
FROM scrape_jobs j LEFT JOIN f ON j.job_id = f.job_id
