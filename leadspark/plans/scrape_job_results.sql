-- Stored results of completed scrape tasks of all jobs.
SELECT task_id, job_id, target_url, target_type, result, completed_at FROM scrape_tasks
WHERE status = 'completed' AND result IS NOT NULL
