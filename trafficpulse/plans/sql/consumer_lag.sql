WITH hi AS (SELECT greatest((SELECT max(arrival_ts) FROM weblog_lines), (SELECT max(committed_at) FROM consumer_offsets)) AS t),
starts AS (SELECT group_id, topic_partition, (epoch_us(min(committed_at)) + 59999999) // 60000000 AS lo FROM consumer_offsets GROUP BY ALL),
g AS (SELECT group_id, topic_partition, unnest(range(lo, (SELECT (epoch_us(t) + 59999999) // 60000000 + 1 FROM hi))) AS m FROM starts),
c AS (SELECT g.group_id, g.topic_partition, g.m, arg_max(o.committed_offset, (o.committed_at, o.committed_offset)) AS committed_offset
      FROM g JOIN consumer_offsets o ON o.group_id = g.group_id AND o.topic_partition = g.topic_partition
           AND epoch_us(o.committed_at) <= g.m * 60000000 GROUP BY ALL),
tops AS (SELECT topic_partition, (epoch_us(arrival_ts) + 59999999) // 60000000 AS m, max(msg_offset) AS top FROM weblog_lines GROUP BY ALL),
ends AS (SELECT topic_partition, m, 1 + max(top) OVER (PARTITION BY topic_partition ORDER BY m) AS end_offset FROM tops),
recs AS (SELECT DISTINCT topic_partition, msg_offset, arrival_ts FROM weblog_lines)
SELECT make_timestamptz(c.m * 60000000) AS ts, c.group_id, c.topic_partition, c.committed_offset, e.end_offset,
       greatest(coalesce(e.end_offset - c.committed_offset, 0), 0) AS lag,
       CASE WHEN epoch_us(r.arrival_ts) <= c.m * 60000000 THEN r.arrival_ts END AS oldest_unread_ts
FROM c ASOF LEFT JOIN ends e ON e.topic_partition = c.topic_partition AND c.m >= e.m
       ASOF LEFT JOIN recs r ON r.topic_partition = c.topic_partition AND c.committed_offset <= r.msg_offset
