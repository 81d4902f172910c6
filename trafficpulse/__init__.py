"""trafficpulse: per-second traffic metrics for web access logs on Apache Spark.

Raw access-log records (from a Kafka topic, files, or a stored table) are parsed into a
typed request table; the library then computes, per second, the number of active sessions
over a trailing window, hits on a site section, requests and errors, and upserts the
resulting time series into a file table or a relational table.  The same DataFrame
functions serve batch backfills and Structured Streaming jobs.
"""

from trafficpulse.config import MetricsConfig

__all__ = ["MetricsConfig"]
