-- Sessions(T) on the arrival clock: per session the last-arrived fresh row (arrival - ts
-- <= 30 s; order arrival_ts, seq) with arrival < T, counted while ts >= T - 30 s.
-- Each fresh row is the session's state from its arrival second + 1 until the next fresh
-- row's arrival second.
WITH f AS (
  SELECT DISTINCT seq, session_id, epoch_us(ts) AS t_us, epoch_us(arrival_ts) AS a_us
  FROM request_archive WHERE epoch_us(arrival_ts) - epoch_us(ts) <= 30000000
),
o AS (
  SELECT session_id, a_us // 1000000 AS a, t_us // 1000000 + 30 AS expiry,
         lead(a_us) OVER (PARTITION BY session_id ORDER BY a_us, seq) // 1000000 AS next_a
  FROM f
),
covered AS (
  SELECT session_id, unnest(range(a + 1, least(expiry, coalesce(next_a, expiry)) + 1)) AS tick FROM o
)
SELECT to_timestamp(tick) AS ts, count(DISTINCT session_id)::BIGINT AS active_session
FROM covered GROUP BY tick
