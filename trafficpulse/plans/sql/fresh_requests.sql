-- Distinct requests at most 30 s old on arrival (exact in microseconds).
SELECT DISTINCT * FROM request_archive WHERE epoch_us(arrival_ts) - epoch_us(ts) <= 30000000
