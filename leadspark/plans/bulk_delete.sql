-- Contacts left after deleting, in the busiest workspace, the ids a keep-newest (name, email) merge removes anywhere.
WITH p AS (SELECT workspace_id AS ws FROM contacts GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
m AS (
  SELECT contact_id, workspace_id,
         first_value(contact_id) OVER (
           PARTITION BY workspace_id, concat_ws('|', coalesce(name, ''), coalesce(email, ''))
           ORDER BY updated_at DESC, contact_id) AS survivor_id
  FROM contacts),
ids AS (SELECT contact_id FROM m WHERE survivor_id <> contact_id)
SELECT contact_id, workspace_id FROM contacts
WHERE NOT (workspace_id = (SELECT ws FROM p) AND contact_id IN (SELECT contact_id FROM ids))
