-- Maximal runs of missing seconds between the first and the last stats row.
WITH s AS (SELECT DISTINCT epoch(ts)::BIGINT AS sec FROM stats_current),
n AS (SELECT sec, lead(sec) OVER (ORDER BY sec) AS nxt FROM s)
SELECT to_timestamp(sec + 1) AS gap_start, to_timestamp(nxt - 1) AS gap_end,
       (nxt - sec - 1)::BIGINT AS missing_seconds
FROM n WHERE nxt > sec + 1
