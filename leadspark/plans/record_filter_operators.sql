-- Busiest workspace: company contains 'a', name after 'L', created on or after 2025-03-01.
WITH p AS (SELECT workspace_id AS ws FROM contacts GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT contact_id FROM contacts
WHERE workspace_id = (SELECT ws FROM p) AND coalesce(contains(company, 'a'), false) AND coalesce(name > 'L', false)
  AND coalesce(created_at >= TIMESTAMPTZ '2025-03-01 00:00:00+00', false)
