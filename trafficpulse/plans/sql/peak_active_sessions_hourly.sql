-- Peak of the per-second active-session count per hour (second T in the hour of T - 1 s).
WITH r AS (
  SELECT DISTINCT session_id, epoch_us(ts) // 1000000 AS k FROM request_archive
),
per_second AS (
  SELECT tick, count(DISTINCT session_id) AS active
  FROM (SELECT session_id, unnest(range(k + 1, k + 31)) AS tick FROM r) GROUP BY tick
)
SELECT to_timestamp((tick - 1) // 3600 * 3600) AS hour,
       max(active)::BIGINT AS peak_active_session,
       to_timestamp(arg_max(tick, active * 10000000000 - tick)) AS peak_at
FROM per_second GROUP BY 1
