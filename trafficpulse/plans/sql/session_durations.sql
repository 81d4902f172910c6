WITH r AS (SELECT DISTINCT seq, session_id, ts FROM request_archive),
p AS (SELECT session_id, ts, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY session_id ORDER BY ts) AS pause FROM r)
SELECT session_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS requests,
       (epoch_us(max(ts)) - epoch_us(min(ts))) // 1000 AS duration_ms, max(pause) // 1000 AS longest_pause_ms
FROM p GROUP BY session_id
