-- Active sessions per second on the event clock against the arrival clock.
WITH r AS (
  SELECT DISTINCT seq, session_id, epoch_us(ts) AS t_us, epoch_us(arrival_ts) AS a_us FROM request_archive
),
event AS (
  SELECT tick, count(DISTINCT session_id) AS n
  FROM (SELECT session_id, unnest(range(t_us // 1000000 + 1, t_us // 1000000 + 31)) AS tick FROM r)
  GROUP BY tick
),
o AS (
  SELECT session_id, a_us // 1000000 AS a, t_us // 1000000 + 30 AS expiry,
         lead(a_us) OVER (PARTITION BY session_id ORDER BY a_us, seq) // 1000000 AS next_a
  FROM r WHERE a_us - t_us <= 30000000
),
arrival AS (
  SELECT tick, count(DISTINCT session_id) AS n
  FROM (SELECT session_id, unnest(range(a + 1, least(expiry, coalesce(next_a, expiry)) + 1)) AS tick FROM o)
  GROUP BY tick
)
SELECT to_timestamp(coalesce(e.tick, a.tick)) AS ts,
       coalesce(e.n, 0)::BIGINT AS event_active,
       coalesce(a.n, 0)::BIGINT AS arrival_active,
       (coalesce(a.n, 0) - coalesce(e.n, 0))::BIGINT AS diff
FROM event e FULL OUTER JOIN arrival a ON e.tick = a.tick
