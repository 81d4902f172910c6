-- The stats table after upserting the widened emissions: widened rows replace whole rows.
WITH wide AS (
  SELECT ts,
         coalesce(max(value) FILTER (WHERE metric = 'active_session'), 0)::BIGINT AS active_session,
         coalesce(max(value) FILTER (WHERE metric = 'sub_per_second'), 0)::BIGINT AS sub_per_second,
         coalesce(max(value) FILTER (WHERE metric = 'request_per_second'), 0)::BIGINT AS request_per_second,
         coalesce(max(value) FILTER (WHERE metric = 'error_per_second'), 0)::BIGINT AS error_per_second
  FROM metric_emissions
  WHERE metric IN ('active_session', 'sub_per_second', 'request_per_second', 'error_per_second')
  GROUP BY ts
)
SELECT * FROM wide
UNION ALL
SELECT * FROM stats_current WHERE ts NOT IN (SELECT ts FROM wide)
