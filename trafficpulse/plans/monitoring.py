"""Watching the stats job: wrong stats, unusual seconds, and consumers that fall behind the topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trafficpulse.config import METRICS
from trafficpulse.functions.timecols import floor_div, micros
from trafficpulse.plans import arrival_stats
from trafficpulse.sources import tables

MINUTE_US = 60_000_000
# Offsets are searched in blocks of this many, so no task holds a whole topic partition.
BLOCK_OFFSETS = 100_000


def audit(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Values of a stored stats table that are missing or differ from the expected ones.

    Both tables have one row per second; stored rows of other seconds are not judged.  A stored
    null differs from every value.
    """
    kept = stored.select("ts", F.lit(True).alias("found"), *[F.col(m).alias(f"stored_{m}") for m in METRICS])
    pairs = ", ".join(f"'{m}', {m}, stored_{m}" for m in METRICS)
    return (expected.join(kept, "ts", "left")
            .selectExpr("ts", "found is null as row_missing", f"stack({len(METRICS)}, {pairs}) as (metric, expected, stored)")
            .where("not (expected <=> stored)")
            .select("ts", "metric", "expected", "stored", "row_missing"))


def _median(values: Column) -> Column:
    """The smallest value that at least half of the (non-null) values don't exceed."""
    middle = F.floor((F.size(values) - 1) / 2).cast("int")
    return F.coalesce(F.get(F.sort_array(values), middle), F.lit(0))


def alerts(stats: DataFrame, history_seconds: int = 600, factor: int = 6, least_history: int = 60) -> DataFrame:
    """Seconds in which a metric is far from its usual level.

    Each metric is judged by its non-null values in the ``history_seconds`` before: ``usual`` is
    their median, ``spread`` the median distance from it, but at least 1.  A value more than
    ``factor`` spreads away is reported if there are ``least_history`` values to judge it by.
    """
    span = history_seconds * 1_000_000
    block = max(3600, history_seconds) * 1_000_000
    own = floor_div(F.col("us"), block)
    before = Window.partitionBy("block").orderBy("us").rangeBetween(-span, -1)
    # A row is also sent to the next block if seconds there look back at it.
    rows = (stats.select(micros("ts").alias("us"), *METRICS)
            .withColumn("block", F.explode(F.sequence(own, floor_div(F.col("us") + span, block)))))
    for metric in METRICS:
        rows = rows.withColumn(f"past_{metric}", F.collect_list(metric).over(before))
    pairs = ", ".join(f"'{m}', {m}, past_{m}" for m in METRICS)
    judged = (rows.where(F.col("block") == own)
              .selectExpr("us", f"stack({len(METRICS)}, {pairs}) as (metric, value, past)")
              .where(F.col("value").isNotNull() & (F.size("past") >= least_history)))

    def level(usual: Column) -> Column:
        distances = F.transform("past", lambda v: F.abs(v - usual))
        return F.struct(usual.alias("usual"), F.greatest(_median(distances), F.lit(1)).alias("spread"))

    # The one-element array has the median computed once and not again for every distance.
    return (judged.select("us", "metric", "value", F.explode(F.transform(F.array(_median(F.col("past"))), level)).alias("level"))
            .where(F.abs(F.col("value") - F.col("level.usual")) > factor * F.col("level.spread"))
            .select(F.timestamp_micros("us").alias("ts"), "metric", "value",
                    F.col("level.usual").cast("long").alias("usual"), F.col("level.spread").cast("long").alias("spread")))


def _minute(ts: str) -> Column:
    """The first whole minute at or after a time, as a number since the epoch."""
    return -floor_div(-micros(ts), MINUTE_US)


def _first_unread(records: DataFrame, positions: DataFrame) -> DataFrame:
    """For each (topic_partition, committed_offset), the arrival of the first record from there on."""
    key = ["topic_partition", "block"]
    asked = (positions.select("topic_partition", F.col("committed_offset").alias("msg_offset")).distinct()
             .withColumn("block", floor_div(F.col("msg_offset"), BLOCK_OFFSETS)))
    held = records.select("topic_partition", "msg_offset", micros("arrival_ts").alias("us"),
                          floor_div(F.col("msg_offset"), BLOCK_OFFSETS).alias("block"))
    # Within a block, going down from its end; records come before questions about their own offset.
    down = (Window.partitionBy(*key).orderBy(F.desc("msg_offset"), F.col("us").isNull())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inside = (held.join(asked.select(*key).distinct(), key, "left_semi")
              .unionByName(asked.withColumn("us", F.lit(None).cast("long")))
              .withColumn("found", F.last("us", ignorenulls=True).over(down)).where("us is null"))
    # Else it is the first record of a later block; blocks are few.
    up = Window.partitionBy("topic_partition").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    firsts = (held.groupBy(*key).agg(F.min(F.struct("msg_offset", "us"))["us"].alias("first"))
              .unionByName(asked.select(*key).distinct().withColumn("first", F.lit(None).cast("long")))
              .groupBy(*key).agg(F.max("first").alias("first"))
              .select(*key, F.last("first", ignorenulls=True).over(up).alias("later")))
    return (inside.join(firsts, key)
            .select("topic_partition", F.col("msg_offset").alias("committed_offset"), F.coalesce("found", "later").alias("unread_us")))


def lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """How far each consumer group is behind each topic partition, at every whole minute.

    Minutes run from a group's first commit on the partition to the latest time in either table.
    """
    last = (records.select(_minute("arrival_ts").alias("m")).agg(F.max("m").alias("m"))
            .unionByName(commits.select(_minute("committed_at").alias("m")).agg(F.max("m").alias("m")))
            .agg(F.max("m").alias("m")).first()["m"])

    def every_minute(rows: DataFrame, *key: str) -> DataFrame:
        """Each row again for the minutes until the key's next row."""
        following = F.lead("minute").over(Window.partitionBy(*key).orderBy("minute"))
        return (rows.withColumn("until", F.coalesce(following - 1, F.lit(last).cast("long")))
                .withColumn("minute", F.explode(F.sequence("minute", "until"))).drop("until"))

    committed = (commits.groupBy("group_id", "topic_partition", _minute("committed_at").alias("minute"))
                 .agg(F.max(F.struct("committed_at", "committed_offset"))["committed_offset"].alias("committed_offset")))
    committed = committed.join(_first_unread(records, committed), ["topic_partition", "committed_offset"], "left")
    so_far = Window.partitionBy("topic_partition").orderBy("minute").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = (records.groupBy("topic_partition", _minute("arrival_ts").alias("minute")).agg(F.max("msg_offset").alias("top"))
            .select("topic_partition", "minute", (F.max("top").over(so_far) + 1).alias("end_offset")))
    unread = F.when(F.col("unread_us") <= F.col("minute") * MINUTE_US, F.timestamp_micros("unread_us"))
    return (every_minute(committed, "group_id", "topic_partition")
            .join(every_minute(ends, "topic_partition"), ["topic_partition", "minute"], "left")
            .select(F.timestamp_seconds(F.col("minute") * 60).alias("ts"), "group_id", "topic_partition", "committed_offset", "end_offset",
                    F.greatest(F.col("end_offset") - F.col("committed_offset"), F.lit(0).cast("long")).alias("lag"),
                    unread.alias("oldest_unread_ts")))


# ------------------------------------------------------------ (spark, data_dir) jobs

def stats_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and wrong values of the stored stats table, judged by a replay of the log."""
    return audit(arrival_stats.stats_arrival_parity(spark, data_dir), tables.stats_table(spark, data_dir))


def traffic_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds in which a metric of the stats table jumps or drops far from its usual level."""
    return alerts(tables.stats_table(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each consumer group is behind the log topic, minute by minute."""
    return lag(tables.log_records(spark, data_dir), tables.consumer_offsets(spark, data_dir))
