"""The output half: merge per-metric emissions, widen to stats rows, upsert by second."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficpulse.config import METRICS


def max_merge(emissions: DataFrame) -> DataFrame:
    """Per (ts, metric), the largest emitted value: repeated emissions of one second are
    revisions of a count, so the maximum (not the sum or the latest) is kept."""
    return emissions.groupBy("ts", "metric").agg(F.max("value").alias("value"))


def widen(emissions: DataFrame) -> DataFrame:
    """One row per second with a column per metric (merged by maximum), absent ones 0.

    A single aggregation by ``ts`` (partial on the map side); names outside the four
    metrics are ignored.
    """
    known = emissions.filter(F.col("metric").isin(*METRICS))
    return known.groupBy("ts").agg(
        *[F.coalesce(F.max(F.when(F.col("metric") == m, F.col("value"))), F.lit(0)).cast("long").alias(m)
          for m in METRICS])


def conflicts(emissions: DataFrame) -> DataFrame:
    """(second, metric) groups emitted several times with different values."""
    return (
        emissions.groupBy("ts", "metric")
        .agg(
            F.count(F.lit(1)).alias("emissions"),
            F.count_distinct("value").alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .filter(F.col("distinct_values") >= 2)
    )


def upsert_rows(current: DataFrame, updates: DataFrame, key: str = "ts") -> DataFrame:
    """Stats table after replacing whole rows by key: updates win, other rows stay as they are.

    Repeating the same upsert gives the same table.
    """
    kept = current.join(updates.select(key), key, "left_anti")
    return updates.select(*current.columns).unionByName(kept)
