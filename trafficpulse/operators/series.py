"""Per-tick tables and their expansion into gap-free time series.

A *tick table* has one row per tick at which something happens: span deltas (running
totals) and plain per-tick counts.  It is small (at most a few rows per second of the
period, whatever the traffic) and is materialised with a reliable ``checkpoint()`` in the
cluster's checkpoint folder, which cuts its lineage and lets the bounds of the series be
read once.

The running totals are a distributed prefix sum: the tick spine is split into at most
``MAX_CHUNKS`` chunks, each chunk gets a windowed running sum, and the totals of earlier
chunks (a table of at most ``MAX_CHUNKS`` rows, so its size is bounded) are broadcast
and added.  No step holds the whole series in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficpulse.functions.timecols import floor_div

MAX_CHUNKS = 4096
MIN_CHUNK_TICKS = 3600
# Ticks per spine partition; keeps partitions of the spine around a few MB.
SPINE_TICKS_PER_PARTITION = 500_000


def materialize(df: DataFrame) -> DataFrame:
    """Write an intermediate table to the checkpoint folder and cut its lineage.

    Used for tables that several branches of a job read (the per-session tick table,
    the tick table): each branch then reads the written files instead of scanning and
    shuffling the raw input again, and a lost executor costs a re-read, not a recompute.
    """
    return df.checkpoint(eager=True)


def bounds(df: DataFrame, lo, hi) -> tuple[int | None, int | None]:
    """Evaluate two aggregate expressions over a (small, materialised) table."""
    row = df.agg(lo.alias("lo"), hi.alias("hi")).first()
    return row["lo"], row["hi"]


def expand(spark: SparkSession, ticks: DataFrame, lo: int | None, hi: int | None,
           running: Sequence[str] = (), plain: Sequence[str] = ()) -> DataFrame:
    """Gap-free series over ticks ``lo .. hi`` (inclusive) from a tick table.

    ``running`` columns are deltas summed from the start of time (ticks before ``lo``
    included); ``plain`` columns are per-tick values, 0 where the table has no row.
    Returns ``tick`` plus the requested columns, all non-null longs.
    """
    out_cols = ["tick", *running, *plain]
    if lo is None or hi is None or hi < lo:
        schema = ", ".join(f"{c} bigint" for c in out_cols)
        return spark.createDataFrame([], schema)
    n = hi - lo + 1
    chunk_ticks = max(MIN_CHUNK_TICKS, -(-n // MAX_CHUNKS))
    n_chunks = -(-n // chunk_ticks)
    parts = max(1, min(-(-n // SPINE_TICKS_PER_PARTITION), 10_000))

    spine = spark.range(lo, hi + 1, numPartitions=parts).select(F.col("id").alias("tick"))
    spine = spine.withColumn("_chunk", floor_div(F.col("tick") - lo, chunk_ticks))
    in_range = ticks.filter(F.col("tick").between(lo, hi)).select("tick", *running, *plain)
    d = spine.join(in_range, "tick", "left")
    if not running:
        return d.select("tick", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in plain])

    in_chunk = Window.partitionBy("_chunk").orderBy("tick").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    d = d.select("tick", "_chunk",
                 *[F.sum(F.coalesce(F.col(c), F.lit(0))).over(in_chunk).alias(f"_{c}_local")
                   for c in running],
                 *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in plain])

    # Chunk -1 collects every delta before lo; it seeds the first chunk's offset.
    before_hi = ticks.filter(F.col("tick") <= hi).withColumn(
        "_chunk", F.greatest(F.lit(-1).cast("long"), floor_div(F.col("tick") - lo, chunk_ticks)))
    totals = before_hi.groupBy("_chunk").agg(*[F.sum(c).alias(f"_{c}_tot") for c in running])
    all_chunks = spark.range(-1, n_chunks, numPartitions=1).select(F.col("id").alias("_chunk"))
    totals = all_chunks.join(totals, "_chunk", "left")
    # At most MAX_CHUNKS + 1 rows: one partition is enough for this prefix sum.
    earlier = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_chunk",
        *[F.coalesce(F.sum(f"_{c}_tot").over(earlier), F.lit(0)).alias(f"_{c}_off")
          for c in running])
    d = d.join(F.broadcast(offsets), "_chunk", "left")
    return d.select(
        "tick",
        *[(F.col(f"_{c}_local") + F.col(f"_{c}_off")).cast("long").alias(c) for c in running],
        *plain,
    )
