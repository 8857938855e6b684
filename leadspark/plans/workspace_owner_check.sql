-- Members, accepted members and owners per workspace.
WITH m AS (SELECT workspace_id, count(*) AS members, count(accepted_at) AS accepted_members,
                  count(*) FILTER (WHERE role = 'owner') AS owners FROM memberships GROUP BY 1)
SELECT w.workspace_id, coalesce(m.members, 0) AS members, coalesce(m.accepted_members, 0) AS accepted_members,
       coalesce(m.owners, 0) AS owners, coalesce(m.owners, 0) = 1 AS single_owner, coalesce(m.owners, 0) = 0 AS ownerless
FROM workspaces w LEFT JOIN m ON w.workspace_id = m.workspace_id
