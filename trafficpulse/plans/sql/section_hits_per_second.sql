-- Distinct requests per second for each of the prefixes /main, /doc and /sub.
WITH r AS (SELECT DISTINCT seq, url, epoch_us(ts) // 1000000 + 1 AS tick FROM request_archive),
p AS (SELECT unnest(['/main', '/doc', '/sub']) AS prefix)
SELECT to_timestamp(tick) AS ts, prefix, count(*)::BIGINT AS hits
FROM r JOIN p ON starts_with(r.url, p.prefix)
GROUP BY tick, prefix
