"""Assembly of per-tick results into output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficpulse.config import METRICS, MetricsConfig
from trafficpulse.functions.timecols import tick_to_ts


def stats_rows(s: DataFrame, cfg: MetricsConfig) -> DataFrame:
    """Stats table rows from an expanded series with running and plain columns."""
    if cfg.wiring == "as_wired":
        request, error = F.col("d_active"), F.col("d_error")
    else:
        request, error = F.col("c_req"), F.col("c_err")
    return s.select(
        tick_to_ts("tick", cfg.tick_seconds).alias("ts"),
        F.col("d_active").alias("active_session"),
        F.col("c_sub").alias("sub_per_second"),
        request.alias("request_per_second"),
        error.alias("error_per_second"),
    )


def single_metric(s: DataFrame, column: str, name: str, cfg: MetricsConfig,
                  nonzero: bool = True) -> DataFrame:
    out = s.select(tick_to_ts("tick", cfg.tick_seconds).alias("ts"),
                   F.col(column).cast("long").alias(name))
    return out.filter(F.col(name) > 0) if nonzero else out


def to_long(stats: DataFrame) -> DataFrame:
    """Long form: one row per (ts, metric), metric names as in the stats table."""
    pairs = ", ".join(f"'{m}', {m}" for m in METRICS)
    return stats.selectExpr("ts", f"stack({len(METRICS)}, {pairs}) as (metric, value)")
