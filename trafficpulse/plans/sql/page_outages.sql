WITH r AS (SELECT DISTINCT seq, ts, session_id, response_code >= 400 AS failed, regexp_replace(url, '[?#].*$', '', 's') AS page
           FROM request_archive),
runs AS (SELECT *, count(*) FILTER (WHERE NOT failed) OVER w AS run, lead(ts) OVER w AS next_ts
         FROM r WINDOW w AS (PARTITION BY page ORDER BY ts, seq))
SELECT page, arg_min(seq, (ts, seq)) AS first_seq, min(ts) AS start_ts, max(ts) AS last_failure_ts,
       max_by(struct_pack(t := next_ts), (ts, seq)).t AS recovered_ts, count(*) AS failures, count(DISTINCT session_id) AS sessions
FROM runs WHERE failed GROUP BY page, run HAVING count(*) >= 2
