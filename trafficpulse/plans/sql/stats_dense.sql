-- Every second from the first to the last stats row; missing or null metrics read 0.
WITH b AS (SELECT epoch(min(ts))::BIGINT AS lo, epoch(max(ts))::BIGINT AS hi FROM stats_current),
ticks AS (SELECT unnest(range(lo, hi + 1)) AS s FROM b)
SELECT to_timestamp(s) AS ts,
       coalesce(active_session, 0)::BIGINT AS active_session,
       coalesce(sub_per_second, 0)::BIGINT AS sub_per_second,
       coalesce(request_per_second, 0)::BIGINT AS request_per_second,
       coalesce(error_per_second, 0)::BIGINT AS error_per_second
FROM ticks LEFT JOIN stats_current c ON epoch(c.ts)::BIGINT = ticks.s
