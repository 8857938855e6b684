-- Page 1 (10 per page) of pending dead-letter rows, newest first.
WITH n AS (SELECT *, row_number() OVER (ORDER BY created_at DESC, dlq_id) AS position, count(*) OVER () AS total
           FROM dead_letter_queue WHERE status = 'pending')
SELECT dlq_id, channel, status, retry_count, max_retries, error_reason, created_at, next_retry_at, position, total
FROM n WHERE position BETWEEN 1 AND 10
