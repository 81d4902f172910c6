-- One access-log line per distinct request that can be written as seven tokens.
SELECT DISTINCT seq,
       concat_ws(' ', ip_addr, strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || 'Z', method, url,
                 CAST(response_code AS VARCHAR), coalesce(CAST(response_time AS VARCHAR), '-'), session_id) AS value
FROM request_archive
WHERE ip_addr <> '' AND NOT contains(ip_addr, ' ')
  AND method <> '' AND NOT contains(method, ' ')
  AND url <> '' AND NOT contains(url, ' ')
  AND session_id <> '' AND NOT contains(session_id, ' ')
  AND response_code IS NOT NULL AND ts IS NOT NULL
