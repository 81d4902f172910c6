WITH r AS (SELECT DISTINCT seq, session_id, ts, regexp_replace(url, '[?#].*$', '', 's') AS page FROM request_archive),
n AS (SELECT session_id, page AS from_page, lead(page) OVER (PARTITION BY session_id ORDER BY ts, seq) AS to_page FROM r)
SELECT from_page, to_page, count(*) AS transitions, count(DISTINCT session_id) AS sessions
FROM n WHERE to_page IS NOT NULL GROUP BY ALL
