-- Distinct requests with event time in [T - 1 s, T).
SELECT to_timestamp(epoch_us(ts) // 1000000 + 1) AS ts, count(DISTINCT seq)::BIGINT AS request_per_second
FROM request_archive GROUP BY 1
