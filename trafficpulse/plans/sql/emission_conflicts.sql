-- (second, metric) groups emitted with at least two different values.
SELECT ts, metric, count(*)::BIGINT AS emissions, count(DISTINCT value)::BIGINT AS distinct_values,
       min(value)::BIGINT AS min_value, max(value)::BIGINT AS max_value
FROM metric_emissions GROUP BY ts, metric HAVING count(DISTINCT value) >= 2
