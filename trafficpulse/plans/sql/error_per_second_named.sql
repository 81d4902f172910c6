-- Distinct error responses (status >= 400) with event time in [T - 1 s, T).
SELECT to_timestamp(epoch_us(ts) // 1000000 + 1) AS ts, count(DISTINCT seq)::BIGINT AS error_per_second
FROM request_archive WHERE response_code >= 400 GROUP BY 1
