"""Gaps of a per-second table: dense filling and runs of missing seconds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficpulse.config import METRICS
from trafficpulse.functions.timecols import floor_div
from trafficpulse.operators import series
from trafficpulse.operators.spans import DEFAULT_BUCKET_TICKS, with_neighbour_ticks


def dense(spark: SparkSession, stats: DataFrame, tick_seconds: int = 1) -> DataFrame:
    """Every second from the first to the last row; null or missing metrics read 0."""
    tick_us = tick_seconds * 1_000_000
    ticks = stats.select(floor_div(F.unix_micros("ts"), tick_us).alias("tick"), *METRICS)
    lo, hi = series.bounds(ticks, F.min("tick"), F.max("tick"))
    s = series.expand(spark, ticks, lo, hi, plain=list(METRICS))
    return s.select(F.timestamp_seconds(F.col("tick") * tick_seconds).alias("ts"), *METRICS)


def gap_runs(stats: DataFrame, tick_seconds: int = 1,
             bucket_ticks: int = DEFAULT_BUCKET_TICKS) -> DataFrame:
    """Maximal runs of missing seconds between the first and the last row.

    Each present second looks up the next present second (an ordered pass split into
    buckets, never one task for the whole table); a jump of more than one is a gap.
    """
    tick_us = tick_seconds * 1_000_000
    present = stats.select(
        F.lit(0).alias("_all"), floor_div(F.unix_micros("ts"), tick_us).alias("tick")
    ).dropDuplicates(["tick"])
    nxt = with_neighbour_ticks(present, "_all", "tick", bucket_ticks, prev_col=None, next_col="_next")
    gaps = nxt.filter(F.col("_next") > F.col("tick") + 1)
    return gaps.select(
        F.timestamp_seconds((F.col("tick") + 1) * tick_seconds).alias("gap_start"),
        F.timestamp_seconds((F.col("_next") - 1) * tick_seconds).alias("gap_end"),
        (F.col("_next") - F.col("tick") - 1).cast("long").alias("missing_seconds"),
    )

