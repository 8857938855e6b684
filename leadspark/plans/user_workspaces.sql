-- Every membership with its workspace name.
SELECT m.membership_id, m.user_id, m.workspace_id, w.name AS workspace_name, m.role, m.user_email, m.invited_at,
       m.accepted_at IS NOT NULL AS accepted
FROM memberships m JOIN workspaces w ON m.workspace_id = w.workspace_id
