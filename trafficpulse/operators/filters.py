"""Row predicates of the metrics: site section, error status, freshness and on-time rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficpulse.config import MetricsConfig
from trafficpulse.functions.timecols import floor_div, micros


def is_section(url: Column, prefix: str) -> Column:
    """Case-sensitive code-point prefix test with no decoding: ``/subscribe`` matches ``/sub``."""
    return url.startswith(prefix)


def is_error(status: Column, min_status: int) -> Column:
    """Numeric status of ``min_status`` or more, no upper bound."""
    return status >= F.lit(min_status)


def is_fresh(ts: Column, arrival_ts: Column, timeout_us: int) -> Column:
    """At most ``timeout`` old on arrival (exact in microseconds); future-dated rows pass."""
    return (micros(arrival_ts) - micros(ts)) <= F.lit(timeout_us)


def is_on_time(ts: Column, arrival_ts: Column, tick_us: int) -> Column:
    """Event time within the arrival tick, both ends inclusive."""
    start = floor_div(micros(arrival_ts), tick_us) * F.lit(tick_us)
    t = micros(ts)
    return (t >= start) & (t <= start + F.lit(tick_us))


def section_requests(requests: DataFrame, prefix: str = "/sub") -> DataFrame:
    return requests.filter(is_section(F.col("url"), prefix))


def error_requests(requests: DataFrame, min_status: int = 400) -> DataFrame:
    return requests.filter(is_error(F.col("response_code"), min_status))


def fresh_requests(requests: DataFrame, cfg: MetricsConfig = MetricsConfig()) -> DataFrame:
    return requests.filter(is_fresh(F.col("ts"), F.col("arrival_ts"), cfg.timeout_us))


def on_time_requests(requests: DataFrame, cfg: MetricsConfig = MetricsConfig()) -> DataFrame:
    return requests.filter(is_on_time(F.col("ts"), F.col("arrival_ts"), cfg.tick_us))


def distinct_by(df: DataFrame, key_cols) -> DataFrame:
    """One row per key; rows sharing a key are identical copies."""
    return df.dropDuplicates(list(key_cols))
