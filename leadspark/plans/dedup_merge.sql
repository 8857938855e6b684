-- Survivor of each (name, email) group: most filled fields, then newest, then smallest id.
WITH m AS (
  SELECT contact_id, workspace_id,
         first_value(contact_id) OVER (
           PARTITION BY workspace_id, concat_ws('|', coalesce(name, ''), coalesce(email, ''))
           ORDER BY (CASE WHEN length(trim(name)) > 0 THEN 1 ELSE 0 END + CASE WHEN length(trim(email)) > 0 THEN 1 ELSE 0 END + CASE WHEN length(trim(phone)) > 0 THEN 1 ELSE 0 END + CASE WHEN length(trim(company)) > 0 THEN 1 ELSE 0 END + CASE WHEN length(trim(job_title)) > 0 THEN 1 ELSE 0 END + CASE WHEN length(trim(location)) > 0 THEN 1 ELSE 0 END + CASE WHEN length(trim(domain)) > 0 THEN 1 ELSE 0 END) DESC, updated_at DESC, contact_id) AS survivor_id
  FROM contacts)
SELECT contact_id, survivor_id, CASE WHEN survivor_id = contact_id THEN 'kept' ELSE 'merged' END AS action FROM m
