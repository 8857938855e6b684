-- URL slug of every workspace: cleaned lower-case name plus six hex characters of SHA-256(id).
WITH b AS (
  SELECT workspace_id,
         regexp_replace(regexp_replace(regexp_replace(lower(name), '[^a-z0-9 \t\n\x0B\f\r-]', '', 'g'), '[ \t\n\x0B\f\r-]+', '-', 'g'), '^-+|-+$', '', 'g') AS base
  FROM workspaces)
SELECT workspace_id, base, base || '-' || left(sha256(workspace_id), 6) AS slug FROM b
