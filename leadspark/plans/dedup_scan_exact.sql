-- Contacts sharing (name, email) within a workspace, groups of two or more.
SELECT workspace_id, concat_ws('|', coalesce(name, ''), coalesce(email, '')) AS key_value, count(*) AS count,
       list_sort(list(contact_id)) AS contact_ids
FROM contacts GROUP BY 1, 2 HAVING count(*) >= 2
ORDER BY count DESC, key_value, workspace_id
