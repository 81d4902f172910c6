-- One row per distinct (topic_partition, msg_offset).
SELECT DISTINCT topic_partition, msg_offset, arrival_ts, value FROM weblog_lines
