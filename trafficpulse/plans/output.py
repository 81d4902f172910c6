"""The output half of the job: merging emissions, widening, upserting, and stats-table upkeep."""

from __future__ import annotations

import functools
import os
import sqlite3
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficpulse.config import MetricsConfig
from trafficpulse.operators import gaps, merge
from trafficpulse.operators.ingest import RECORD_KEY
from trafficpulse.plans import event_stats
from trafficpulse.plans.ingestion import export_frame
from trafficpulse.schema import STATS
from trafficpulse.session import scratch_path, ship_package
from trafficpulse.sources import sinks, tables
from trafficpulse.sources.request_table import RequestTable

SQLITE_STATS_TABLE = (
    "CREATE TABLE IF NOT EXISTS {table} (ts TEXT PRIMARY KEY, active_session INTEGER, "
    "sub_per_second INTEGER, request_per_second INTEGER, error_per_second INTEGER)"
)


# ------------------------------------------------------------ DataFrame level

def emissions_upsert_folder(spark: SparkSession, emissions: DataFrame, folder: sinks.StatsFolder) -> DataFrame:
    """Merge and widen the emissions, put them into the folder, return what readers see."""
    folder.upsert(merge.widen(emissions))
    return folder.read(spark)


def emissions_upsert_db(spark: SparkSession, current: DataFrame, emissions: DataFrame, connect: Callable[[], object],
                        dialect: str = "mysql", table: str = "stats") -> DataFrame:
    """Put the current rows into a database table, then the merged and widened emissions; returns
    the table's rows from the first second written to the last."""
    widened = merge.widen(emissions)
    for rows in (current, widened):
        sinks.upsert_dbapi(rows, connect, dialect=dialect, table=table)
    return database_rows(current.select("ts").unionByName(widened.select("ts")), connect, dialect, table)


def database_rows(seconds: DataFrame, connect: Callable[[], object], dialect: str, table: str) -> DataFrame:
    """The rows of a database table from the first to the last of ``seconds`` (column ts)."""
    span = seconds.agg(F.min(F.unix_seconds("ts")).alias("lo"), F.max(F.unix_seconds("ts")).alias("hi")).first()
    if span["lo"] is None:
        return seconds.sparkSession.createDataFrame([], STATS)
    return sinks.read_dbapi_stats(seconds.sparkSession, connect, span["lo"], span["hi"] + 1, table=table,
                                  param="?" if dialect == "sqlite" else "%s")


def new_sqlite_table(folder: str, table: str) -> Callable[[], object]:
    """A factory of connections to a new database file with an empty stats table."""
    path = folder.removeprefix("file://").removeprefix("file:")
    if "://" in path:
        raise ValueError(f"SQLite can't keep its file in {folder}; pass a connection to a database instead")
    os.makedirs(path)
    connect = functools.partial(sqlite3.connect, f"{path}/stats.db", timeout=60)
    with connect() as conn:
        conn.execute(SQLITE_STATS_TABLE.format(table=table))
    return connect


def backfill_range(spark: SparkSession, requests: RequestTable, start_epoch: int, end_epoch: int,
                   cfg: MetricsConfig = event_stats.WIRED) -> DataFrame:
    """Stats rows for ``start < T <= end`` (epoch seconds, whole ticks) on the event clock.

    Only the hours whose requests can reach the range are read: ``[start - timeout, end)``.
    """
    needed = requests.requests(spark, (start_epoch - cfg.timeout_seconds) * 1_000_000, end_epoch * 1_000_000)
    first = start_epoch // cfg.tick_seconds + 1
    last = end_epoch // cfg.tick_seconds
    return event_stats.stats(spark, needed, RECORD_KEY, cfg, start_tick=first, end_tick=last)


def default_range(spark: SparkSession, requests: RequestTable, minutes_in: int = 10, minutes_long: int = 10) -> tuple[int, int]:
    """A range starting ``minutes_in`` after the first event minute, ``minutes_long`` long.

    It is an empty range if there are no requests.
    """
    first = requests.first_event_us(spark)
    if first is None:
        return 0, 0
    start = (first // 60_000_000 + minutes_in) * 60
    return start, start + minutes_long * 60


# ------------------------------------------------------------ (spark, data_dir) jobs

def metrics_max_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (second, metric), the largest emitted value."""
    return merge.max_merge(tables.metric_emissions(spark, data_dir))


def metrics_widen(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per second with a column per metric, merged by maximum, absent ones 0."""
    return merge.widen(tables.metric_emissions(spark, data_dir))


def emission_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds where a metric was emitted several times with different values."""
    return merge.conflicts(tables.metric_emissions(spark, data_dir))


def _seeded_folder(spark: SparkSession, data_dir: str, name: str) -> sinks.StatsFolder:
    folder = sinks.StatsFolder(scratch_path(spark, name))
    folder.upsert(tables.stats_table(spark, data_dir))
    return folder


def stats_folder_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged, widened emissions upserted into a stats folder that holds the current table."""
    folder = _seeded_folder(spark, data_dir, "stats-folder")
    return emissions_upsert_folder(spark, tables.metric_emissions(spark, data_dir), folder)


def emissions_to_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The output half of the job: emissions merged by maximum, widened and upserted by second."""
    return stats_folder_upsert(spark, data_dir)


def stats_db_upsert(spark: SparkSession, data_dir: str, connect: Callable[[], object] | None = None,
                    dialect: str = "sqlite", table: str = "stats") -> DataFrame:
    """Merged emissions upserted into a relational stats table that starts with the current rows.

    ``connect`` opens a connection on an executor, for example ``functools.partial(
    sinks.open_connection, "pymysql", host=..., user=..., password=...)`` with dialect ``mysql``;
    the table must exist.  Without it, a new SQLite file in the checkpoint folder is used, which
    suits one machine only.
    """
    ship_package(spark)
    if connect is None:
        connect = new_sqlite_table(scratch_path(spark, "stats-db"), table)
    return emissions_upsert_db(spark, tables.stats_table(spark, data_dir), tables.metric_emissions(spark, data_dir),
                               connect, dialect, table)


def stats_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stats table gap-filled to every second between its first and last row."""
    return gaps.dense(spark, tables.stats_table(spark, data_dir))


def stats_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing seconds in the stats table, for backfilling."""
    return gaps.gap_runs(tables.stats_table(spark, data_dir))


def publish_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived requests published as one keyless line each to a text folder (or a topic)."""
    path = scratch_path(spark, "published-lines")
    sinks.publish_lines(export_frame(tables.request_archive(spark, data_dir)), text_path=path)
    return sinks.read_text_lines(spark, path)


def _request_table(spark: SparkSession, data_dir: str) -> RequestTable:
    return RequestTable(scratch_path(spark, "requests")).write(tables.log_records(spark, data_dir))


def stats_backfill_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputed stats for one ten-minute range, by event time."""
    requests = _request_table(spark, data_dir)
    return backfill_range(spark, requests, *default_range(spark, requests))


def backfill_range_into(spark: SparkSession, requests: RequestTable, folder: sinks.StatsFolder,
                        start_epoch: int, end_epoch: int, cfg: MetricsConfig = event_stats.WIRED) -> DataFrame:
    """Recompute ``start < T <= end`` and upsert those rows into the stats folder; rows
    outside the range stay as they are.  Returns the whole table."""
    folder.upsert(backfill_range(spark, requests, start_epoch, end_epoch, cfg))
    return folder.read(spark)


def backfill_into(spark: SparkSession, records: DataFrame, requests: RequestTable, folder: sinks.StatsFolder,
                  cfg: MetricsConfig = event_stats.WIRED) -> DataFrame:
    """Parse stored topic records into a request table with its quarantine, and upsert the stats
    of all its requests into the stats folder.  A rerun changes nothing.  Returns the whole table."""
    folder.upsert(event_stats.stats(spark, requests.write(records).requests(spark), RECORD_KEY, cfg))
    return folder.read(spark)


# ------------------------------------------------------------ jobs that write their tables

def _backfill(spark: SparkSession, data_dir: str, cfg: MetricsConfig) -> DataFrame:
    root = scratch_path(spark, "stats-backfill")
    return backfill_into(spark, tables.log_records(spark, data_dir), RequestTable(f"{root}/requests"),
                         sinks.StatsFolder(f"{root}/stats"), cfg)


def stats_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from stored records into a new stats folder (requests and rejects are written
    beside it); returns what a reader of the folder sees."""
    return _backfill(spark, data_dir, event_stats.WIRED)


def stats_backfill_as_named_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill with requests and errors counted in their own second, otherwise like
    ``stats_backfill_job``."""
    return _backfill(spark, data_dir, event_stats.NAMED)


def stats_backfill_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute one range into a stats folder holding the current table; returns the
    range's rows as a reader of the folder sees them."""
    requests = _request_table(spark, data_dir)
    start, end = default_range(spark, requests)
    table = backfill_range_into(spark, requests, _seeded_folder(spark, data_dir, "stats-range"), start, end)
    secs = F.unix_seconds("ts")
    return table.filter((secs > start) & (secs <= end))


def stats_backfill_range_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair one time range of the stats table; returns the whole table, other rows untouched."""
    requests = _request_table(spark, data_dir)
    return backfill_range_into(spark, requests, _seeded_folder(spark, data_dir, "stats-repair"), *default_range(spark, requests))


def stats_from_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from the request archive into a new stats folder; returns the folder's view."""
    folder = sinks.StatsFolder(scratch_path(spark, "stats-archive"))
    folder.upsert(event_stats.stats_from_archive(spark, data_dir))
    return folder.read(spark)
