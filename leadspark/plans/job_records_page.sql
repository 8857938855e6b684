-- Page 2 (10 per page) of the attempts of the busiest job of the busiest workspace, oldest first.
WITH p AS (SELECT workspace_id AS ws FROM enrichment_records GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
j AS (SELECT job_id FROM enrichment_records WHERE workspace_id = (SELECT ws FROM p) GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
r AS (SELECT DISTINCT * FROM enrichment_records WHERE workspace_id = (SELECT ws FROM p) AND job_id = (SELECT job_id FROM j)),
n AS (SELECT *, row_number() OVER (ORDER BY created_at, record_id) AS position, count(*) OVER () AS total FROM r)
SELECT record_id, record_index, field_name, provider_slug, status, credits_consumed, created_at, position, total
FROM n WHERE position BETWEEN 11 AND 20
