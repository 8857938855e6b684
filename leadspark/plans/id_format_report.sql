-- Version-4 UUID validity per identifier column.
WITH v AS (
  SELECT 'contacts.contact_id' AS table_column, contact_id AS x FROM contacts
  UNION ALL SELECT 'contacts.workspace_id', workspace_id FROM contacts
  UNION ALL SELECT 'enrichment_records.record_id', record_id FROM enrichment_records
  UNION ALL SELECT 'enrichment_records.job_id', job_id FROM enrichment_records
  UNION ALL SELECT 'scrape_tasks.task_id', task_id FROM scrape_tasks
  UNION ALL SELECT 'api_requests.user_id', user_id FROM api_requests
  UNION ALL SELECT 'api_requests.path_workspace', CASE WHEN contains(path, '/workspaces/') THEN regexp_extract(path, '/workspaces/([^/]*)', 1) END FROM api_requests)
SELECT table_column, count(x) AS checked,
       count(x) FILTER (WHERE regexp_full_match(x, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-4[0-9a-fA-F]{3}-[89abAB][0-9a-fA-F]{3}-[0-9a-fA-F]{12}')) AS valid,
       count(x) - count(x) FILTER (WHERE regexp_full_match(x, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-4[0-9a-fA-F]{3}-[89abAB][0-9a-fA-F]{3}-[0-9a-fA-F]{12}')) AS invalid
FROM v GROUP BY table_column
