WITH long AS (SELECT ts, unnest(['active_session', 'sub_per_second', 'request_per_second', 'error_per_second']) AS metric,
                     unnest([active_session, sub_per_second, request_per_second, error_per_second]) AS value
              FROM stats_current),
past AS (SELECT *, list(value) OVER w AS h, quantile_disc(value, 0.5) OVER w AS usual FROM long WHERE value IS NOT NULL
         WINDOW w AS (PARTITION BY metric ORDER BY ts RANGE BETWEEN INTERVAL 600 SECOND PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)),
level AS (SELECT *, greatest(1, list_sort([abs(x - usual) for x in h])[(len(h) + 1) // 2]) AS spread FROM past WHERE len(h) >= 60)
SELECT ts, metric, value, usual, spread FROM level WHERE abs(value - usual) > 6 * spread
