-- Unaccepted memberships within 7 days of invitation, one day after the latest invitation.
WITH a AS (SELECT max(invited_at) + INTERVAL 1 DAY AS as_of FROM memberships)
SELECT membership_id, workspace_id, user_email, role, invited_at, invited_at + INTERVAL 7 DAY AS expires_at
FROM memberships WHERE accepted_at IS NULL AND invited_at + INTERVAL 7 DAY > (SELECT as_of FROM a)
