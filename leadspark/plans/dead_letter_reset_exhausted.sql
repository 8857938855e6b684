-- Exhausted dead-letter rows back to pending, due on 2025-07-01.
SELECT dlq_id,
       CASE WHEN status = 'exhausted' THEN 'pending' ELSE status END AS status,
       CASE WHEN status = 'exhausted' THEN 0 ELSE retry_count END AS retry_count,
       CASE WHEN status = 'exhausted' THEN TIMESTAMPTZ '2025-07-01 00:00:00+00' ELSE next_retry_at END AS next_retry_at,
       status = 'exhausted' AS reset
FROM dead_letter_queue
