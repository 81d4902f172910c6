-- The (second, session) pairs behind the arrival-clock session count.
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
SELECT DISTINCT to_timestamp(tick) AS ts, session_id FROM covered
