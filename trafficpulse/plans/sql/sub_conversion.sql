WITH v AS (SELECT session_id, arg_min(regexp_replace(url, '[?#].*$', '', 's'), (ts, seq)) AS landing_page, min(ts) AS first_ts,
                  min(ts) FILTER (WHERE starts_with(url, '/sub')) AS sub_ts
           FROM request_archive GROUP BY session_id)
SELECT landing_page, count(*) AS sessions, count(sub_ts) AS reached,
       quantile_disc((epoch_us(sub_ts) - epoch_us(first_ts)) // 1000, 0.5) AS median_ms_to_sub
FROM v GROUP BY landing_page
