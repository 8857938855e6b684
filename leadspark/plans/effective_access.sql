-- Allowed or denied, with reason, for every request naming a user and a workspace.
WITH rk AS (SELECT * FROM (VALUES ('viewer', 0), ('billing_admin', 1), ('member', 1), ('admin', 2), ('owner', 3)) t(role, rank)),
best AS (
  SELECT m.user_id, m.workspace_id, arg_max(m.role, rk.rank) AS role, max(rk.rank) AS rank
  FROM memberships m LEFT JOIN rk ON m.role = rk.role GROUP BY 1, 2),
r AS (
  SELECT q.request_id, q.path, q.method, b.role, b.rank,
         string_split(regexp_replace(q.path, '\?.*$', ''), '/') AS segs
  FROM api_requests q LEFT JOIN best b ON q.user_id = b.user_id AND q.workspace_id = b.workspace_id
  WHERE q.user_id IS NOT NULL AND q.workspace_id IS NOT NULL),
d AS (
  SELECT *, CASE WHEN (method = 'DELETE' AND ends_with(path, '/records/bulk')) OR list_contains(segs, 'billing') THEN 'owner' ELSE 'member' END AS required_role
  FROM r),
x AS (
  SELECT *, CASE WHEN role IS NULL THEN 'not_member'
                 WHEN role = 'billing_admin' AND NOT list_has_any(segs, ['billing', 'invoices', 'checkout', 'portal', 'credits']) THEN 'billing_only'
                 WHEN coalesce(rank, -1) < CASE required_role WHEN 'owner' THEN 3 ELSE 1 END THEN 'insufficient_role' END AS reason
  FROM d)
SELECT request_id, role, required_role, reason IS NULL AS allowed, reason FROM x
