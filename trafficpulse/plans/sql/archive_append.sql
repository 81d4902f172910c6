WITH parsed_requests AS (
-- Typed requests of the distinct accepted topic records (a parser written in SQL).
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
)
SELECT topic_partition, msg_offset, arrival_ts, ip_addr, make_timestamp(t_us)::TIMESTAMPTZ AS ts,
       method, url, response_code, response_time, session_id
FROM parsed
),
old AS (SELECT DISTINCT * FROM request_archive)
SELECT seq, ip_addr, ts, method, url, response_code, response_time, session_id, arrival_ts FROM old
UNION ALL
SELECT (SELECT coalesce(max(seq), 0) FROM old) + row_number() OVER (ORDER BY arrival_ts, topic_partition, msg_offset),
       ip_addr, ts, method, url, response_code, response_time, session_id, arrival_ts
FROM parsed_requests
