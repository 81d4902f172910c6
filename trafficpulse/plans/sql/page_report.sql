WITH r AS (SELECT DISTINCT * FROM request_archive)
SELECT date_trunc('hour', ts) AS hour, regexp_replace(url, '[?#].*$', '', 's') AS page, count(*) AS requests,
       count(DISTINCT session_id) AS sessions, count(*) FILTER (WHERE response_code >= 400) AS errors,
       quantile_disc(response_time, 0.5) AS median_response_time, quantile_disc(response_time, 0.95) AS p95_response_time
FROM r GROUP BY ALL
