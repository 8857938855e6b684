-- Busiest workspace, emails containing 'example', by name ascending (nulls first), page 2 of 20.
WITH p AS (SELECT workspace_id AS ws FROM contacts GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
f AS (SELECT * FROM contacts WHERE workspace_id = (SELECT ws FROM p) AND coalesce(contains(lower(email), 'example'), false)),
n AS (SELECT contact_id, row_number() OVER (ORDER BY name ASC NULLS FIRST, contact_id) AS position, count(*) OVER () AS total FROM f)
SELECT contact_id, position, total FROM n WHERE position BETWEEN 21 AND 40
