-- Top-20 facet values over all documents of the busiest contacts workspace created from 2025-02-01.
WITH p AS (SELECT workspace_id AS ws FROM contacts GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
rr AS (SELECT *, CASE WHEN json_valid(output_data) AND json_type(CASE WHEN json_valid(output_data) THEN output_data END) = 'OBJECT' THEN output_data END AS pj
       FROM (SELECT DISTINCT * FROM enrichment_records)),
tt AS (SELECT *, CASE WHEN json_valid(result) AND json_type(CASE WHEN json_valid(result) THEN result END) = 'OBJECT' THEN result END AS pj
       FROM scrape_tasks WHERE result IS NOT NULL),
docs AS (
  SELECT CASE WHEN length(company) > 0 THEN 'company' ELSE 'contact' END AS document_type, contact_id AS record_id, workspace_id,
         name, email, company, job_title, location, phone, domain, CAST(NULL AS VARCHAR) AS provider_slug,
         CAST(NULL AS VARCHAR) AS enrichment_status, CAST(NULL AS VARCHAR[]) AS enrichment_fields, tags,
         CAST(NULL AS VARCHAR) AS source_url, CAST(NULL AS VARCHAR) AS scrape_target_type, CAST(NULL AS VARCHAR) AS raw_data, created_at, updated_at
  FROM contacts
  UNION ALL
  SELECT 'enrichment_record', record_id, workspace_id,
         CASE WHEN json_type(pj, '$.name') = 'VARCHAR' THEN pj->>'$.name' END,
         CASE WHEN json_type(pj, '$.email') = 'VARCHAR' THEN pj->>'$.email' END,
         CASE WHEN json_type(pj, '$.company') = 'VARCHAR' THEN pj->>'$.company' END,
         coalesce(CASE WHEN json_type(pj, '$.job_title') = 'VARCHAR' THEN pj->>'$.job_title' END, CASE WHEN json_type(pj, '$.jobTitle') = 'VARCHAR' THEN pj->>'$.jobTitle' END),
         CASE WHEN json_type(pj, '$.location') = 'VARCHAR' THEN pj->>'$.location' END,
         CASE WHEN json_type(pj, '$.phone') = 'VARCHAR' THEN pj->>'$.phone' END,
         CASE WHEN json_type(pj, '$.domain') = 'VARCHAR' THEN pj->>'$.domain' END,
         provider_slug, status, CASE WHEN pj IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_sort(json_keys(pj)) END, CAST(NULL AS VARCHAR[]),
         NULL, NULL, output_data, created_at, updated_at
  FROM rr
  UNION ALL
  SELECT 'scrape_result', task_id, workspace_id,
         CASE WHEN json_type(pj, '$.name') = 'VARCHAR' THEN pj->>'$.name' END,
         CASE WHEN json_type(pj, '$.email') = 'VARCHAR' THEN pj->>'$.email' END,
         CASE WHEN json_type(pj, '$.company') = 'VARCHAR' THEN pj->>'$.company' END,
         coalesce(CASE WHEN json_type(pj, '$.job_title') = 'VARCHAR' THEN pj->>'$.job_title' END, CASE WHEN json_type(pj, '$.jobTitle') = 'VARCHAR' THEN pj->>'$.jobTitle' END),
         CASE WHEN json_type(pj, '$.location') = 'VARCHAR' THEN pj->>'$.location' END,
         CASE WHEN json_type(pj, '$.phone') = 'VARCHAR' THEN pj->>'$.phone' END,
         target_domain, NULL, NULL, CAST(NULL AS VARCHAR[]), CAST(NULL AS VARCHAR[]), target_url, target_type, result, created_at, coalesce(completed_at, created_at)
  FROM tt),
m AS (SELECT * FROM docs WHERE workspace_id = (SELECT ws FROM p) AND created_at >= TIMESTAMPTZ '2025-02-01 00:00:00+00'),
v AS (
  SELECT 'document_type' AS facet, document_type AS value FROM m
  UNION ALL SELECT 'provider_slug', provider_slug FROM m
  UNION ALL SELECT 'enrichment_status', enrichment_status FROM m
  UNION ALL SELECT 'scrape_target_type', scrape_target_type FROM m
  UNION ALL SELECT 'tags', unnest(list_distinct(tags)) FROM m),
c AS (SELECT facet, value, count(*) AS count FROM v WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT facet, value, count, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY facet ORDER BY count DESC, value) AS INTEGER) AS rank FROM c)
WHERE rank <= 20
