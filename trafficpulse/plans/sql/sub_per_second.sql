-- Distinct /sub requests with event time in [T - 1 s, T).
SELECT to_timestamp(epoch_us(ts) // 1000000 + 1) AS ts, count(DISTINCT seq)::BIGINT AS sub_per_second
FROM request_archive WHERE starts_with(url, '/sub') GROUP BY 1
