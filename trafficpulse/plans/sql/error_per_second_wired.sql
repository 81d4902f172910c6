-- Distinct sessions with an error response (status >= 400) in [T - 30 s, T).
WITH r AS (
  SELECT DISTINCT session_id, epoch_us(ts) // 1000000 AS k
  FROM request_archive WHERE response_code >= 400
),
covered AS (
  SELECT session_id, unnest(range(k + 1, k + 31)) AS tick FROM r
)
SELECT to_timestamp(tick) AS ts, count(DISTINCT session_id)::BIGINT AS error_per_second
FROM covered GROUP BY tick
