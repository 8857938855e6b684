-- Attempt rows per workspace by recency of update, as of 2026-01-01.
WITH r AS (SELECT DISTINCT * FROM enrichment_records)
SELECT workspace_id, count(*) AS total,
       count(*) FILTER (WHERE updated_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 30 DAY) AS updated_30d,
       count(*) FILTER (WHERE updated_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 60 DAY) AS updated_60d,
       count(*) FILTER (WHERE updated_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 90 DAY) AS updated_90d,
       count(*) FILTER (WHERE updated_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 90 DAY) AS stale
FROM r GROUP BY workspace_id
