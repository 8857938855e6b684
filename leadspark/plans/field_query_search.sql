-- Field query 'company:labs' in the busiest contacts workspace.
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
f AS (
  SELECT workspace_id, record_id, field, text FROM (
    UNPIVOT (SELECT workspace_id, record_id, name, email, company, job_title, location FROM docs)
    ON name, email, company, job_title, location INTO NAME field VALUE text)
  WHERE length(text) > 0),
tk AS (SELECT workspace_id, record_id, field, regexp_extract_all(text, '[\p{L}\p{N}]+') AS toks FROM f),
g AS (
  SELECT workspace_id, record_id, field, len(toks) AS field_length, strip_accents(lower(tok)) AS t
  FROM (SELECT *, unnest(toks) AS tok FROM tk)),
posts AS (
  SELECT workspace_id, record_id, field, substring(t, 1, n) AS term, CAST(count(*) AS INTEGER) AS tf, CAST(any_value(field_length) AS INTEGER) AS field_length
  FROM (SELECT *, unnest(generate_series(2, least(15, length(t)))) AS n FROM g WHERE length(t) >= 2)
  GROUP BY workspace_id, record_id, field, term),
q AS (SELECT DISTINCT lower(unnest(regexp_extract_all('labs', '[\p{L}\p{N}]+'))) AS term),
ids AS (SELECT DISTINCT record_id FROM posts JOIN q USING (term) WHERE workspace_id = (SELECT ws FROM p) AND field = 'company')
SELECT record_id, document_type, 'company' AS matched_field FROM docs
WHERE workspace_id = (SELECT ws FROM p) AND record_id IN (SELECT record_id FROM ids)
