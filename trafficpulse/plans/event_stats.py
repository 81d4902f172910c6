"""Per-second stats on the event clock: backfills from parsed requests or stored records.

Every request counts by its own event time, so results do not depend on arrival order
and a backfill of any period gives the same rows as any other run over the same input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficpulse.config import MetricsConfig
from trafficpulse.functions.timecols import floor_to
from trafficpulse.operators import metrics, series
from trafficpulse.operators.filters import is_error, is_section
from trafficpulse.operators.ingest import RECORD_KEY, parse_records
from trafficpulse.plans.stats_frames import single_metric, stats_rows, to_long
from trafficpulse.sources import tables

ARCHIVE_KEY = ("seq",)

WIRED = MetricsConfig()
NAMED = MetricsConfig(wiring="as_named")


# ------------------------------------------------------------ DataFrame level

def session_series(spark: SparkSession, requests: DataFrame, key_cols: Sequence[str],
                   cfg: MetricsConfig = WIRED, name: str = "active_session") -> DataFrame:
    """Distinct sessions in the trailing timeout, per tick with a non-zero count."""
    st = metrics.event_session_ticks(requests, key_cols, cfg)
    ticks = series.materialize(metrics.event_tick_table(st, cfg, errors=False, counts=False))
    lo, hi = series.bounds(ticks, F.min("tick"), F.max(F.when(F.col("m_active") > 0, F.col("tick") - 1)))
    s = series.expand(spark, ticks, lo, hi, running=["d_active"])
    return single_metric(s, "d_active", name, cfg)


def stats(spark: SparkSession, requests: DataFrame, key_cols: Sequence[str],
          cfg: MetricsConfig = WIRED, start_tick: int | None = None,
          end_tick: int | None = None) -> DataFrame:
    """The four metrics for every tick from the first request tick + 1 through the last
    request tick + timeout, zeros included (or for ``start_tick .. end_tick``)."""
    wired = cfg.wiring == "as_wired"
    st = metrics.event_session_ticks(requests, key_cols, cfg)
    ticks = series.materialize(metrics.event_tick_table(st, cfg, errors=wired))
    lo, hi = series.bounds(ticks, F.min(F.when(F.col("c_req") > 0, F.col("tick"))),
                           F.max(F.when(F.col("m_active") > 0, F.col("tick") - 1)))
    if start_tick is not None:
        lo, hi = start_tick, end_tick
    s = series.expand(spark, ticks, lo, hi, running=["d_active", "d_error"],
                      plain=["c_sub", "c_req", "c_err"])
    return stats_rows(s, cfg)


def wiring_diff_frame(spark: SparkSession, requests: DataFrame, key_cols: Sequence[str],
                      cfg: MetricsConfig = WIRED) -> DataFrame:
    """Request and error metrics as wired and as named, side by side, every tick."""
    st = metrics.event_session_ticks(requests, key_cols, cfg)
    ticks = series.materialize(metrics.event_tick_table(st, cfg))
    lo, hi = series.bounds(ticks, F.min(F.when(F.col("c_req") > 0, F.col("tick"))),
                           F.max(F.when(F.col("m_active") > 0, F.col("tick") - 1)))
    s = series.expand(spark, ticks, lo, hi, running=["d_active", "d_error"], plain=["c_req", "c_err"])
    return s.select(
        F.timestamp_seconds(F.col("tick") * cfg.tick_seconds).alias("ts"),
        F.col("d_active").alias("request_wired"),
        F.col("c_req").alias("request_named"),
        F.col("d_error").alias("error_wired"),
        F.col("c_err").alias("error_named"),
    )


def count_series(requests: DataFrame, key_cols: Sequence[str], cfg: MetricsConfig,
                 predicate, name: str) -> DataFrame:
    counts = metrics.event_counts(requests, key_cols, cfg, predicate, name)
    return single_metric(counts, name, name, cfg)


def section_hits(requests: DataFrame, key_cols: Sequence[str], prefixes: Sequence[str],
                 cfg: MetricsConfig = WIRED) -> DataFrame:
    """Requests per tick for each URL prefix; a URL matching several prefixes counts for each."""
    matched = F.filter(F.array(*[F.lit(p) for p in prefixes]), lambda p: F.col("url").startswith(p))
    rows = requests.select(
        (metrics.tick_index("ts", cfg.tick_us) + 1).alias("tick"), *key_cols,
        F.explode(matched).alias("prefix"))
    return (
        rows.dropDuplicates(["tick", "prefix", *key_cols])
        .groupBy("tick", "prefix").agg(F.count(F.lit(1)).alias("hits"))
        .select(F.timestamp_seconds(F.col("tick") * cfg.tick_seconds).alias("ts"), "prefix", "hits")
    )


def approx_sessions(requests: DataFrame, cfg: MetricsConfig = WIRED, errors_only: bool = False,
                    name: str = "active_session") -> DataFrame:
    """Estimated distinct sessions in the trailing timeout, per tick with any."""
    if errors_only:
        requests = requests.filter(is_error(F.col("response_code"), cfg.min_error_status))
    est = metrics.approx_session_counts(requests, cfg, {name: F.col("session_id")})
    return est.select(F.timestamp_seconds(F.col("tick") * cfg.tick_seconds).alias("ts"), name)


def approx_stats_frame(spark: SparkSession, requests: DataFrame, key_cols: Sequence[str],
                       cfg: MetricsConfig = WIRED) -> DataFrame:
    """Stats as wired with HyperLogLog session counts and exact /sub counts, every tick."""
    session = F.col("session_id")
    failed = is_error(F.col("response_code"), cfg.min_error_status)
    sessions = metrics.approx_session_counts(requests, cfg, {"a_active": session, "a_error": F.when(failed, session)})
    sub = metrics.event_counts(requests, key_cols, cfg,
                               is_section(F.col("url"), cfg.url_prefix), "c_sub")
    # The approximate series covers every tick with a session, so its first and last
    # ticks are the bounds of the backfill; the table is small (one row per tick).
    sessions = series.materialize(sessions)
    lo, hi = series.bounds(sessions, F.min("tick"), F.max("tick"))
    spine = series.expand(spark, sub.select("tick", "c_sub"), lo, hi, plain=["c_sub"])
    out = spine.join(sessions, "tick", "left")
    a = F.coalesce(F.col("a_active"), F.lit(0.0))
    return out.select(
        F.timestamp_seconds(F.col("tick") * cfg.tick_seconds).alias("ts"),
        a.alias("active_session"),
        F.col("c_sub").alias("sub_per_second"),
        a.alias("request_per_second"),
        F.coalesce(F.col("a_error"), F.lit(0.0)).alias("error_per_second"),
    )


def peak_sessions(active: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Peak of a per-second session series per hour (UTC); a second T belongs to the hour
    of ``T - 1 s``; ``peak_at`` is the earliest second reaching the peak."""
    hour = floor_to(F.col("ts") - F.expr("INTERVAL 1 SECOND"), bucket_seconds)
    return (
        active.withColumn("hour", hour)
        .groupBy("hour")
        .agg(
            F.max("active_session").alias("peak_active_session"),
            F.max_by("ts", F.struct(F.col("active_session"), -F.unix_micros("ts"))).alias("peak_at"),
        )
    )


def records_to_requests(records: DataFrame) -> DataFrame:
    """Parsed requests of stored topic records (copies are dropped later, by record key)."""
    return parse_records(records)


# ------------------------------------------------------------ (spark, data_dir) jobs

def _archive(spark, data_dir):
    return tables.request_archive(spark, data_dir)


def active_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sessions with a request in the trailing 30 s, per second with any (event clock)."""
    return session_series(spark, _archive(spark, data_dir), ARCHIVE_KEY)


def request_per_second_wired(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request metric as the job wires it: a copy of the 30 s distinct-session count."""
    return session_series(spark, _archive(spark, data_dir), ARCHIVE_KEY, name="request_per_second")


def error_per_second_wired(spark: SparkSession, data_dir: str) -> DataFrame:
    """The error metric as wired: distinct sessions with an error response in the trailing 30 s."""
    req = _archive(spark, data_dir)
    errors = req.filter(is_error(F.col("response_code"), WIRED.min_error_status))
    return session_series(spark, errors, ARCHIVE_KEY, name="error_per_second")


def sub_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests to the /sub section per second, by event time."""
    return count_series(_archive(spark, data_dir), ARCHIVE_KEY, WIRED,
                        is_section(F.col("url"), WIRED.url_prefix), "sub_per_second")


def request_per_second_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """All requests per second, by event time (the request metric as its name says)."""
    return count_series(_archive(spark, data_dir), ARCHIVE_KEY, WIRED, None, "request_per_second")


def error_per_second_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error responses (status >= 400) per second, by event time."""
    return count_series(_archive(spark, data_dir), ARCHIVE_KEY, WIRED,
                        is_error(F.col("response_code"), WIRED.min_error_status), "error_per_second")


def stats_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-second stats as wired from the parsed request archive, every second, zeros included."""
    return stats(spark, _archive(spark, data_dir), ARCHIVE_KEY, WIRED)


def stats_from_archive_as_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-second stats from the request archive with requests and errors counted in their own second."""
    return stats(spark, _archive(spark, data_dir), ARCHIVE_KEY, NAMED)


def metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four per-second series tagged with their names in one long table."""
    return to_long(stats(spark, _archive(spark, data_dir), ARCHIVE_KEY, WIRED))


def stats_coarse_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four stats at a one-minute tick with a 30-minute session timeout, for coarse dashboards."""
    cfg = MetricsConfig(tick_seconds=60, timeout_seconds=1800)
    return stats(spark, _archive(spark, data_dir), ARCHIVE_KEY, cfg)


def wiring_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request and error metrics as wired and as named, side by side per second."""
    return wiring_diff_frame(spark, _archive(spark, data_dir), ARCHIVE_KEY)


def section_hits_per_second(spark: SparkSession, data_dir: str,
                            prefixes: Sequence[str] = ("/main", "/doc", "/sub")) -> DataFrame:
    """Requests per second for each site section given by URL prefix."""
    return section_hits(_archive(spark, data_dir), ARCHIVE_KEY, prefixes)


def approx_active_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of the trailing-30 s session count, for very large traffic."""
    return approx_sessions(_archive(spark, data_dir))


def approx_error_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of sessions with an error in the trailing 30 s."""
    return approx_sessions(_archive(spark, data_dir), errors_only=True, name="error_per_second")


def approx_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-second stats as wired with approximate session counts and exact /sub counts."""
    return approx_stats_frame(spark, _archive(spark, data_dir), ARCHIVE_KEY)


def peak_active_sessions_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak concurrent sessions per hour and the first second reaching it."""
    return peak_sessions(session_series(spark, _archive(spark, data_dir), ARCHIVE_KEY))


def stats_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-second stats as wired from stored topic records, by event time (a backfill)."""
    requests = records_to_requests(tables.log_records(spark, data_dir))
    return stats(spark, requests, RECORD_KEY, WIRED)


def stats_backfill_as_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill of per-second stats with requests and errors counted in their own second."""
    requests = records_to_requests(tables.log_records(spark, data_dir))
    return stats(spark, requests, RECORD_KEY, NAMED)
