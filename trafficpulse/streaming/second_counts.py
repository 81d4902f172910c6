"""Requests per second of arrival, each second written once.

A second is closed when the watermark on arrival times has passed it, and its count never changes
afterwards.  Records that reach the job later than that are left out; the query's progress reports
their number as ``numRowsDroppedByWatermark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficpulse.config import MetricsConfig
from trafficpulse.operators import ingest
from trafficpulse.operators.filters import is_on_time, is_section
from trafficpulse.streaming.deliveries import first_deliveries


def with_clock(requests: DataFrame, clock: DataFrame | None, time: str) -> DataFrame:
    """Requests with a clock's rows among them, which have nothing but their ``time``.

    A filter on other columns would be moved before the watermark and would take the clock's rows away,
    so what follows should count requests by condition instead.
    """
    if clock is None:
        return requests
    return requests.unionByName(clock.select(F.col("timestamp").alias(time)), allowMissingColumns=True)


def second_counts(records: DataFrame, clock: DataFrame | None = None, cfg: MetricsConfig = MetricsConfig(),
                  delay: str = "1 minute") -> DataFrame:
    """A stream with the requests, and those to the section, of every second that has any.

    Only requests whose own time lies in the second they arrive in count.  Records may reach the job
    out of order by ``delay``.  A ``clock`` closes seconds that no later record would.
    """
    requests = with_clock(ingest.parse_records(first_deliveries(records)), clock, "arrival_ts")
    on_time = is_on_time(F.col("ts"), F.col("arrival_ts"), cfg.tick_us)
    counts = requests.withWatermark("arrival_ts", delay).groupBy(F.window("arrival_ts", f"{cfg.tick_seconds} seconds")).agg(
        F.count_if(on_time).alias("request_per_second"),
        F.count_if(on_time & is_section(F.col("url"), cfg.url_prefix)).alias("sub_per_second"))
    return counts.filter("request_per_second > 0").select(
        F.col("window.end").alias("ts"), "request_per_second", "sub_per_second")
