-- The four metric series as wired, tagged with their names, in one long table.
WITH r AS (
  SELECT DISTINCT seq, session_id, epoch_us(ts) // 1000000 AS k,
         starts_with(url, '/sub') AS is_sub, response_code >= 400 AS is_err
  FROM request_archive
),
ticks AS (SELECT unnest(range(min(k) + 1, max(k) + 31)) AS tick FROM r),
sessions AS (
  SELECT tick, count(DISTINCT session_id) AS a, count(DISTINCT session_id) FILTER (WHERE is_err) AS e
  FROM (SELECT session_id, is_err, unnest(range(k + 1, k + 31)) AS tick FROM r) GROUP BY tick
),
counts AS (SELECT k + 1 AS tick, count(*) FILTER (WHERE is_sub) AS sub FROM r GROUP BY 1),
wide AS (
  SELECT t.tick, coalesce(a, 0) AS a, coalesce(sub, 0) AS sub, coalesce(e, 0) AS e
  FROM ticks t LEFT JOIN sessions s ON s.tick = t.tick LEFT JOIN counts c ON c.tick = t.tick
)
SELECT to_timestamp(tick) AS ts, 'active_session' AS metric, a::BIGINT AS value FROM wide
UNION ALL SELECT to_timestamp(tick), 'sub_per_second', sub::BIGINT FROM wide
UNION ALL SELECT to_timestamp(tick), 'request_per_second', a::BIGINT FROM wide
UNION ALL SELECT to_timestamp(tick), 'error_per_second', e::BIGINT FROM wide
