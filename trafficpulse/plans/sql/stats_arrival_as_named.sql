-- Arrival-clock stats as named from the stored topic records.
WITH rec AS (
  SELECT DISTINCT topic_partition, msg_offset, arrival_ts, value FROM weblog_lines
),
tok AS (
  SELECT *, string_split(value, ' ') AS t FROM rec
),
parts AS (
  SELECT *,
         regexp_extract(t[2], '^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,9}))?)?(Z|([+-])([0-9]{2}):([0-9]{2}))$',
                        ['d', 'h', 'mi', 's', 'f', 'z', 'sg', 'oh', 'om']) AS p
  FROM tok
),
checked AS (
  SELECT *,
         CASE
           WHEN value IS NULL OR len(t) < 7 OR t[7] = '' THEN 'missing_field'
           WHEN NOT (regexp_full_match(t[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})')
                     AND try_cast(p.d AS DATE) IS NOT NULL
                     AND try_cast(p.h AS INTEGER) <= 23 AND try_cast(p.mi AS INTEGER) <= 59
                     AND coalesce(try_cast(nullif(p.s, '') AS INTEGER), 0) <= 59
                     AND (p.z = 'Z' OR (try_cast(p.oh AS INTEGER) * 60 + try_cast(p.om AS INTEGER) <= 18 * 60
                                         AND try_cast(p.om AS INTEGER) <= 59)))
             THEN 'bad_timestamp'
           WHEN NOT (regexp_full_match(t[5], '[+-]?[0-9]+') AND try_cast(t[5] AS INTEGER) IS NOT NULL)
             THEN 'bad_status'
         END AS reject_reason
  FROM parts
),
parsed AS (
  SELECT topic_partition, msg_offset, arrival_ts,
         t[1] AS ip_addr,
         (epoch_us(try_cast(p.d AS DATE)::TIMESTAMP)
           + try_cast(p.h AS BIGINT) * 3600000000 + try_cast(p.mi AS BIGINT) * 60000000
           + coalesce(try_cast(nullif(p.s, '') AS BIGINT), 0) * 1000000
           + try_cast(substr(rpad(coalesce(p.f, ''), 6, '0'), 1, 6) AS BIGINT)
           - CASE WHEN p.z = 'Z' THEN 0
                  ELSE (CASE WHEN p.sg = '-' THEN -1 ELSE 1 END)
                       * (try_cast(p.oh AS BIGINT) * 60 + try_cast(p.om AS BIGINT)) * 60000000 END
         ) // 1000 * 1000 AS t_us,
         t[3] AS method, t[4] AS url,
         try_cast(t[5] AS INTEGER) AS response_code,
         CASE WHEN regexp_full_match(t[6], '[+-]?[0-9]+') THEN try_cast(t[6] AS INTEGER) END AS response_time,
         t[7] AS session_id
  FROM checked WHERE reject_reason IS NULL
),
r AS (
  SELECT topic_partition, msg_offset, session_id, t_us, epoch_us(arrival_ts) AS a_us,
         epoch_us(arrival_ts) // 1000000 AS a,
         starts_with(url, '/sub') AS is_sub, response_code >= 400 AS is_err
  FROM parsed
),
o AS (
  SELECT session_id, a, t_us // 1000000 + 30 AS expiry,
         lead(a_us) OVER (PARTITION BY session_id ORDER BY a_us, topic_partition, msg_offset) // 1000000 AS next_a
  FROM r WHERE a_us - t_us <= 30000000
),
oe AS (
  SELECT session_id, a, t_us // 1000000 + 30 AS expiry,
         lead(a_us) OVER (PARTITION BY session_id ORDER BY a_us, topic_partition, msg_offset) // 1000000 AS next_a
  FROM r WHERE a_us - t_us <= 30000000 AND is_err
),
act AS (
  SELECT tick, count(DISTINCT session_id) AS n
  FROM (SELECT session_id, unnest(range(a + 1, least(expiry, coalesce(next_a, expiry)) + 1)) AS tick FROM o)
  GROUP BY tick
),
err AS (
  SELECT tick, count(DISTINCT session_id) AS n
  FROM (SELECT session_id, unnest(range(a + 1, least(expiry, coalesce(next_a, expiry)) + 1)) AS tick FROM oe)
  GROUP BY tick
),
counts AS (
  SELECT a + 1 AS tick,
         count(*) FILTER (WHERE on_time) AS req,
         count(*) FILTER (WHERE on_time AND is_sub) AS sub,
         count(*) FILTER (WHERE on_time AND is_err) AS errn
  FROM (SELECT *, t_us >= a * 1000000 AND t_us <= (a + 1) * 1000000 AS on_time FROM r)
  GROUP BY 1
),
bounds AS (
  SELECT (SELECT min(a) + 1 FROM r) AS lo,
         greatest(coalesce((SELECT max(tick) FROM act), -1),
                  coalesce((SELECT max(tick) FROM counts WHERE sub > 0 OR req > 0 OR errn > 0), -1)) AS hi
),
ticks AS (SELECT unnest(range(lo, hi + 1)) AS tick FROM bounds)
SELECT to_timestamp(t.tick) AS ts,
       coalesce(act.n, 0)::BIGINT AS active_session,
       coalesce(c.sub, 0)::BIGINT AS sub_per_second,
       coalesce(c.req, 0)::BIGINT AS request_per_second,
       coalesce(c.errn, 0)::BIGINT AS error_per_second
FROM ticks t LEFT JOIN act ON act.tick = t.tick LEFT JOIN counts c ON c.tick = t.tick
