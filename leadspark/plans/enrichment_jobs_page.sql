-- Page 1 (10 per page) of the jobs of the workspace with most jobs, newest first.
WITH p AS (SELECT workspace_id AS ws FROM enrichment_jobs GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
n AS (SELECT *, row_number() OVER (ORDER BY created_at DESC, job_id) AS position, count(*) OVER () AS total
      FROM enrichment_jobs WHERE workspace_id = (SELECT ws FROM p))
SELECT job_id, status, requested_fields, total_records, created_at, position, total FROM n WHERE position BETWEEN 1 AND 10
