"""Per-second stats on the arrival clock: a batch replay of the live job's behaviour.

The live job counts rows when they arrive: a session stays active on its last-arrived
fresh row, and a per-second counter keeps only rows whose event time lies in the second
they arrive in.  Replaying stored records on ``arrival_ts`` gives exactly the rows the
live job writes for each second, late-data rules included, without a clock.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficpulse.config import MetricsConfig
from trafficpulse.functions.timecols import floor_div, micros
from trafficpulse.operators import metrics, series, spans
from trafficpulse.operators.filters import is_error, is_fresh, is_on_time, is_section
from trafficpulse.operators.ingest import RECORD_KEY, dedupe_records, parse_records
from trafficpulse.plans.event_stats import ARCHIVE_KEY, session_series
from trafficpulse.plans.stats_frames import single_metric, stats_rows
from trafficpulse.schema import STATS
from trafficpulse.sources import tables

WIRED = MetricsConfig()
NAMED = MetricsConfig(wiring="as_named")


# ------------------------------------------------------------ DataFrame level

def arrival_session_series(spark: SparkSession, records: DataFrame, order_cols: Sequence[str],
                           cfg: MetricsConfig = WIRED, name: str = "active_session") -> DataFrame:
    """Sessions(T) on the arrival clock for every tick with a non-zero count."""
    st = series.materialize(metrics.arrival_session_ticks(records, order_cols, cfg))
    ticks = series.materialize(metrics.arrival_tick_table(st, cfg, errors=False, counts=False))
    lo, hi = series.bounds(ticks, F.min("tick"), F.max(F.when(F.col("m_active") > 0, F.col("tick") - 1)))
    s = series.expand(spark, ticks, lo, hi, running=["d_active"])
    return single_metric(s, "d_active", name, cfg)


def arrival_counts(records: DataFrame, key_cols: Sequence[str], cfg: MetricsConfig,
                   predicate, name: str) -> DataFrame:
    """count(T) on the arrival clock (on-time rows per arrival tick), non-zero ticks only."""
    rows = records.filter(is_on_time(F.col("ts"), F.col("arrival_ts"), cfg.tick_us))
    if predicate is not None:
        rows = rows.filter(predicate)
    counts = (
        rows.select((floor_div(micros("arrival_ts"), cfg.tick_us) + 1).alias("tick"), *key_cols)
        .dropDuplicates(["tick", *key_cols])
        .groupBy("tick").agg(F.count(F.lit(1)).alias(name))
    )
    return single_metric(counts, name, name, cfg)


def arrival_stats(spark: SparkSession, records: DataFrame, order_cols: Sequence[str],
                  cfg: MetricsConfig = WIRED, first_tick: int | None = None,
                  through_tick: int | None = None) -> DataFrame:
    """The four metrics on the arrival clock from the first arrival tick + 1 (or
    ``first_tick``) through the last tick with a non-zero value (or ``through_tick`` if
    later, as a live job does when the clock runs on without input), zeros included."""
    st = series.materialize(metrics.arrival_session_ticks(records, order_cols, cfg))
    return stats_from_session_ticks(spark, st, cfg, first_tick, through_tick)


def stats_from_session_ticks(spark: SparkSession, st: DataFrame, cfg: MetricsConfig = WIRED,
                             first_tick: int | None = None,
                             through_tick: int | None = None,
                             keep: Callable[[DataFrame], DataFrame] = series.materialize) -> DataFrame:
    """:func:`arrival_stats` from a (materialised) per-(session, arrival tick) table.

    ``keep`` holds the tick table, which is read several times.
    """
    wired = cfg.wiring == "as_wired"
    ticks = keep(metrics.arrival_tick_table(st, cfg, errors=wired))
    if wired:
        last = metrics.last_active_tick(["m_active", "m_error"], ["c_sub"])
    else:
        last = metrics.last_active_tick(["m_active"], ["c_sub", "c_req", "c_err"])
    lo, hi = series.bounds(ticks, F.min(F.when(F.col("c_rows") > 0, F.col("tick"))), last)
    if first_tick is not None:
        lo = first_tick
    if through_tick is not None:
        hi = through_tick if hi is None else max(hi, through_tick)
    s = series.expand(spark, ticks, lo, hi, running=["d_active", "d_error"],
                      plain=["c_sub", "c_req", "c_err"])
    return stats_rows(s, cfg)


def active_session_detail(records: DataFrame, order_cols: Sequence[str],
                          cfg: MetricsConfig = WIRED) -> DataFrame:
    """One row per (second, session) that sessions(T) counts on the arrival clock."""
    st = series.materialize(metrics.arrival_session_ticks(records, order_cols, cfg))
    detail = spans.explode_spans(metrics.arrival_active_spans(st, cfg))
    return detail.select(F.timestamp_seconds(F.col("tick") * cfg.tick_seconds).alias("ts"), "session_id")


def last_seen(requests: DataFrame, order_cols: Sequence[str],
              cfg: MetricsConfig = WIRED) -> DataFrame:
    """Per session, the event time and arrival of its last-arrived fresh request.

    ``max_by`` aggregates partially on the map side, so a busy session is cheap.
    """
    fresh = requests.filter(is_fresh(F.col("ts"), F.col("arrival_ts"), cfg.timeout_us))
    order = F.struct("arrival_ts", *order_cols)
    return fresh.groupBy("session_id").agg(
        F.max_by("ts", order).alias("last_ts"),
        F.max("arrival_ts").alias("last_arrival_ts"),
    )


def compare_clocks(spark: SparkSession, requests: DataFrame, key_cols: Sequence[str],
                   cfg: MetricsConfig = WIRED) -> DataFrame:
    """Active sessions per second on the event clock and on the arrival clock."""
    event = session_series(spark, requests, key_cols, cfg, name="event_active")
    arrival = arrival_session_series(spark, requests, key_cols, cfg, name="arrival_active")
    both = event.join(arrival, "ts", "full_outer")
    e = F.coalesce(F.col("event_active"), F.lit(0)).cast("long")
    a = F.coalesce(F.col("arrival_active"), F.lit(0)).cast("long")
    return both.select("ts", e.alias("event_active"), a.alias("arrival_active"), (a - e).alias("diff"))


def lateness_accounting(records: DataFrame, cfg: MetricsConfig = WIRED) -> DataFrame:
    """Per arrival second, parsed records and those each lateness rule ignores."""
    second = F.date_trunc("second", "arrival_ts")
    t = micros("ts")
    start = micros(second)
    # Copies are dropped after parsing, so only keys, seconds and verdicts are shuffled.
    verdicts = parse_records(records).select(
        *RECORD_KEY, second.alias("second"),
        (~is_fresh(F.col("ts"), F.col("arrival_ts"), cfg.timeout_us)).alias("stale"),
        ((t < start) | (t > start + F.lit(1_000_000))).alias("off_second"),
        (F.col("ts") > F.col("arrival_ts")).alias("future"))
    return dedupe_records(verdicts).groupBy("second").agg(
        F.count(F.lit(1)).alias("received"), *[F.count_if(c).alias(c) for c in ("stale", "off_second", "future")])


def restart_positions(offsets: DataFrame, group_id: str = "group_1") -> DataFrame:
    """Per partition, the group's latest committed offset (ties: the larger offset)."""
    own = offsets.filter(F.col("group_id") == group_id)
    return own.groupBy("topic_partition").agg(
        F.max_by("committed_offset", F.struct("committed_at", "committed_offset")).alias("position"))


def new_records(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or after the restart position; partitions without one start at the beginning."""
    joined = records.join(positions, "topic_partition", "left")
    return joined.filter(F.col("position").isNull() | (F.col("msg_offset") >= F.col("position"))).drop("position")


def resume_stats(spark: SparkSession, records: DataFrame, offsets: DataFrame,
                 cfg: MetricsConfig = WIRED, group_id: str = "group_1") -> DataFrame:
    """Rows a stopped job must write after restarting from the group's committed positions.

    Metrics are computed over all records (old ones carry the session state from before
    the stop); rows start at the first arrival tick of the new records, rejected ones included.
    """
    fresh_part = new_records(records, restart_positions(offsets, group_id))
    first = fresh_part.agg(F.min(floor_div(micros("arrival_ts"), cfg.tick_us)).alias("a")).first()["a"]
    if first is None:
        return spark.createDataFrame([], STATS)
    return arrival_stats(spark, parse_records(records), RECORD_KEY, cfg, first_tick=first + 1)


# ------------------------------------------------------------ (spark, data_dir) jobs

def _archive(spark, data_dir):
    return tables.request_archive(spark, data_dir)


def _parsed(spark, data_dir):
    return parse_records(tables.log_records(spark, data_dir))


def active_sessions_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions active per second on the arrival clock, with the live job's late-data rules."""
    return arrival_session_series(spark, _archive(spark, data_dir), ARCHIVE_KEY)


def error_per_second_wired_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions with a recent error per second on the arrival clock."""
    req = _archive(spark, data_dir)
    errors = req.filter(is_error(F.col("response_code"), WIRED.min_error_status))
    return arrival_session_series(spark, errors, ARCHIVE_KEY, name="error_per_second")


def request_counts_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per arrival second whose event time lies in that second."""
    return arrival_counts(_archive(spark, data_dir), ARCHIVE_KEY, WIRED, None, "request_per_second")


def sub_per_second_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """/sub requests per arrival second whose event time lies in that second."""
    return arrival_counts(_archive(spark, data_dir), ARCHIVE_KEY, WIRED,
                          is_section(F.col("url"), WIRED.url_prefix), "sub_per_second")


def error_per_second_named_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error responses per arrival second whose event time lies in that second."""
    return arrival_counts(_archive(spark, data_dir), ARCHIVE_KEY, WIRED,
                          is_error(F.col("response_code"), WIRED.min_error_status), "error_per_second")


def session_activity_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sessions the arrival-clock count includes at each second."""
    return active_session_detail(_archive(spark, data_dir), ARCHIVE_KEY)


def session_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, the event time of its last-arrived fresh request."""
    return last_seen(_archive(spark, data_dir), ARCHIVE_KEY)


def clock_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active sessions per second on the event clock against the arrival clock."""
    return compare_clocks(spark, _archive(spark, data_dir), ARCHIVE_KEY)


def stats_arrival_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay of the live job: per-second stats as wired on the arrival clock."""
    return arrival_stats(spark, _parsed(spark, data_dir), RECORD_KEY, WIRED)


def stats_arrival_as_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-second stats on the arrival clock with requests and errors as named."""
    return arrival_stats(spark, _parsed(spark, data_dir), RECORD_KEY, NAMED)


def late_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival second, parsed records and how many each lateness rule ignores."""
    return lateness_accounting(tables.log_records(spark, data_dir))


def stats_resume_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stats rows a stopped job must write after restarting from the group's committed positions."""
    return resume_stats(spark, tables.log_records(spark, data_dir),
                        tables.consumer_offsets(spark, data_dir))


def resume_and_commit(spark: SparkSession, records: DataFrame, offsets: DataFrame, stats_folder,
                      commit_log_path: str, cfg: MetricsConfig = WIRED,
                      group_id: str = "group_1") -> DataFrame:
    """Restart after a stop: write the resumed rows, then commit the new positions.

    The stats rows are written to ``stats_folder`` (a :class:`StatsFolder`) first; only
    then is one commit per partition (the offset after the last record read) appended to
    the commit log at ``commit_log_path``, so a failure in between replays the same rows.
    Commits of other groups are never touched.  Returns the rows written.
    """
    rows = resume_stats(spark, records, offsets, cfg, group_id)
    stats_folder.upsert(rows)
    commits = records.groupBy("topic_partition").agg(
        (F.max("msg_offset") + 1).alias("committed_offset"))
    commits.select(
        "topic_partition", F.lit(group_id).alias("group_id"), "committed_offset",
        F.current_timestamp().alias("committed_at"),
    ).write.mode("append").parquet(commit_log_path)
    return stats_folder.read(spark)


def stats_resume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart from the committed positions: rows into a new stats folder, then new commits
    appended to a copy of the commit log; returns the folder's view."""
    from trafficpulse.session import scratch_path
    from trafficpulse.sources.sinks import StatsFolder
    root = scratch_path(spark, "stats-resume")
    offsets = tables.consumer_offsets(spark, data_dir)
    offsets.write.parquet(f"{root}/commits")
    commits = spark.read.schema(offsets.schema).parquet(f"{root}/commits")
    return resume_and_commit(spark, tables.log_records(spark, data_dir), commits,
                             StatsFolder(f"{root}/stats"), f"{root}/commits")
