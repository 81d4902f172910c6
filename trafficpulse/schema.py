"""Explicit schemas of every table the jobs read or write."""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Records of the access-log topic as a consumer receives them.
LOG_RECORDS = StructType([
    StructField("topic_partition", IntegerType()),
    StructField("msg_offset", LongType()),
    StructField("arrival_ts", TimestampType()),
    StructField("value", StringType()),
])

# Fields of one access-log line, in line order.
REQUEST_FIELDS = ("ip_addr", "ts", "method", "url", "response_code", "response_time", "session_id")

# Parsed requests, with an id that rises in arrival order and the arrival time.
REQUESTS = StructType([
    StructField("seq", LongType()),
    StructField("ip_addr", StringType()),
    StructField("ts", TimestampType()),
    StructField("method", StringType()),
    StructField("url", StringType()),
    StructField("response_code", IntegerType()),
    StructField("response_time", IntegerType()),
    StructField("session_id", StringType()),
    StructField("arrival_ts", TimestampType()),
])

# Typed requests parsed from topic records, keyed by the record position.
PARSED_RECORDS = StructType([
    StructField("topic_partition", IntegerType()),
    StructField("msg_offset", LongType()),
    StructField("arrival_ts", TimestampType()),
    StructField("ip_addr", StringType()),
    StructField("ts", TimestampType()),
    StructField("method", StringType()),
    StructField("url", StringType()),
    StructField("response_code", IntegerType()),
    StructField("response_time", IntegerType()),
    StructField("session_id", StringType()),
])

# Topic records the parser rejects, with the first reason.
REJECTS = StructType([
    StructField("topic_partition", IntegerType()),
    StructField("msg_offset", LongType()),
    StructField("arrival_ts", TimestampType()),
    StructField("value", StringType()),
    StructField("reject_reason", StringType()),
])

# One row per second, labelled with the end of its interval.
STATS = StructType([
    StructField("ts", TimestampType()),
    StructField("active_session", LongType()),
    StructField("sub_per_second", LongType()),
    StructField("request_per_second", LongType()),
    StructField("error_per_second", LongType()),
])

# Per-metric values as a running job emits them.
METRIC_EMISSIONS = StructType([
    StructField("ts", TimestampType()),
    StructField("metric", StringType()),
    StructField("value", LongType()),
    StructField("emitted_at", TimestampType()),
    StructField("subtask", IntegerType()),
])

# Commit log of consumer positions.
CONSUMER_OFFSETS = StructType([
    StructField("topic_partition", IntegerType()),
    StructField("group_id", StringType()),
    StructField("committed_offset", LongType()),
    StructField("committed_at", TimestampType()),
])

# Long form of the metrics: one row per (second, metric).
METRICS_LONG = StructType([
    StructField("ts", TimestampType()),
    StructField("metric", StringType()),
    StructField("value", LongType()),
])

TABLE_SCHEMAS = {
    "weblog_lines": LOG_RECORDS,
    "request_archive": REQUESTS,
    "stats_current": STATS,
    "metric_emissions": METRIC_EMISSIONS,
    "consumer_offsets": CONSUMER_OFFSETS,
}
