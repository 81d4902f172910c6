-- Request and error metrics as wired and as named, every second of the backfill range.
WITH r AS (
  SELECT DISTINCT seq, session_id, epoch_us(ts) // 1000000 AS k, response_code >= 400 AS is_err
  FROM request_archive
),
ticks AS (SELECT unnest(range(min(k) + 1, max(k) + 31)) AS tick FROM r),
sessions AS (
  SELECT tick, count(DISTINCT session_id) AS a, count(DISTINCT session_id) FILTER (WHERE is_err) AS e
  FROM (SELECT session_id, is_err, unnest(range(k + 1, k + 31)) AS tick FROM r) GROUP BY tick
),
counts AS (
  SELECT k + 1 AS tick, count(*) AS req, count(*) FILTER (WHERE is_err) AS err FROM r GROUP BY 1
)
SELECT to_timestamp(t.tick) AS ts,
       coalesce(a, 0)::BIGINT AS request_wired,
       coalesce(req, 0)::BIGINT AS request_named,
       coalesce(e, 0)::BIGINT AS error_wired,
       coalesce(err, 0)::BIGINT AS error_named
FROM ticks t LEFT JOIN sessions s ON s.tick = t.tick LEFT JOIN counts c ON c.tick = t.tick
