-- The four metrics as wired at a 60 s tick with a 1800 s session timeout.
WITH r AS (
  SELECT DISTINCT seq, session_id, epoch_us(ts) // 60000000 AS k,
         starts_with(url, '/sub') AS is_sub, response_code >= 400 AS is_err
  FROM request_archive
),
ticks AS (SELECT unnest(range(min(k) + 1, max(k) + 31)) AS tick FROM r),
sessions AS (
  SELECT tick, count(DISTINCT session_id) AS a, count(DISTINCT session_id) FILTER (WHERE is_err) AS e
  FROM (SELECT session_id, is_err, unnest(range(k + 1, k + 31)) AS tick FROM r) GROUP BY tick
),
counts AS (SELECT k + 1 AS tick, count(*) FILTER (WHERE is_sub) AS sub FROM r GROUP BY 1)
SELECT to_timestamp(t.tick * 60) AS ts,
       coalesce(a, 0)::BIGINT AS active_session,
       coalesce(sub, 0)::BIGINT AS sub_per_second,
       coalesce(a, 0)::BIGINT AS request_per_second,
       coalesce(e, 0)::BIGINT AS error_per_second
FROM ticks t LEFT JOIN sessions s ON s.tick = t.tick LEFT JOIN counts c ON c.tick = t.tick
