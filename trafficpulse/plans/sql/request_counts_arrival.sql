-- count(T) on the arrival clock: rows arriving in [T - 1 s, T) with ts in [T - 1 s, T].
WITH r AS (
  SELECT DISTINCT seq, epoch_us(arrival_ts) // 1000000 AS a, epoch_us(ts) AS t_us FROM request_archive
)
SELECT to_timestamp(a + 1) AS ts, count(*)::BIGINT AS request_per_second
FROM r WHERE t_us >= a * 1000000 AND t_us <= (a + 1) * 1000000 GROUP BY a
