-- Per UTC day: requests, server errors, success percentage, mean latency.
SELECT CAST(ts AS DATE) AS day, count(*) AS total,
       count(*) FILTER (WHERE status_code >= 500) AS errors,
       floor((count(*) - count(*) FILTER (WHERE status_code >= 500))::DOUBLE / count(*) * 10000 + 0.5) / 100 AS success_rate,
       CAST(floor(sum(response_ms)::DOUBLE / count(*) + 0.5) AS BIGINT) AS avg_response_ms
FROM api_requests GROUP BY 1 ORDER BY 1
