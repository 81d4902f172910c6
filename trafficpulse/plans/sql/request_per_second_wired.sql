-- The request metric as wired: a copy of the 30-second distinct-session count.
WITH r AS (
  SELECT DISTINCT session_id, epoch_us(ts) // 1000000 AS k FROM request_archive
),
covered AS (
  SELECT session_id, unnest(range(k + 1, k + 31)) AS tick FROM r
)
SELECT to_timestamp(tick) AS ts, count(DISTINCT session_id)::BIGINT AS request_per_second
FROM covered GROUP BY tick
