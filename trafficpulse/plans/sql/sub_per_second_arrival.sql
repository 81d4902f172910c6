-- count(T) on the arrival clock over /sub rows.
WITH r AS (
  SELECT DISTINCT seq, epoch_us(arrival_ts) // 1000000 AS a, epoch_us(ts) AS t_us
  FROM request_archive WHERE starts_with(url, '/sub')
)
SELECT to_timestamp(a + 1) AS ts, count(*)::BIGINT AS sub_per_second
FROM r WHERE t_us >= a * 1000000 AND t_us <= (a + 1) * 1000000 GROUP BY a
