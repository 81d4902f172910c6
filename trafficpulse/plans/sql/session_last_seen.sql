-- Per session, event time and arrival of its last-arrived fresh row (order arrival_ts, seq).
SELECT session_id,
       arg_max(ts, (epoch_us(arrival_ts), seq)) AS last_ts,
       max(arrival_ts) AS last_arrival_ts
FROM request_archive
WHERE epoch_us(arrival_ts) - epoch_us(ts) <= 30000000
GROUP BY session_id
