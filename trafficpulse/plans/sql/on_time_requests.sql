-- Distinct requests whose event time lies in their arrival second, both ends inclusive.
SELECT DISTINCT * FROM request_archive
WHERE epoch_us(ts) >= epoch_us(arrival_ts) // 1000000 * 1000000
  AND epoch_us(ts) <= (epoch_us(arrival_ts) // 1000000 + 1) * 1000000
