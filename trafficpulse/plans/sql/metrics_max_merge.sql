-- Per (second, metric), the largest emitted value.
SELECT ts, metric, max(value)::BIGINT AS value FROM metric_emissions GROUP BY ts, metric
