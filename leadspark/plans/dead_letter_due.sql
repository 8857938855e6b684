-- Pending dead-letter rows due on 2025-07-01, oldest first.
SELECT dlq_id, channel, retry_count, max_retries, created_at, next_retry_at,
       row_number() OVER (ORDER BY created_at, dlq_id) AS rank
FROM dead_letter_queue
WHERE status = 'pending' AND next_retry_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
