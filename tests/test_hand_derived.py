"""A few requests made up for the test, and what each job must return for them, worked out by hand."""

import functools
import sqlite3

import pytest

from tests.lines import at
from trafficpulse.config import METRICS
from trafficpulse.plans import arrival_stats, event_stats, ingestion, output
from trafficpulse.schema import CONSUMER_OFFSETS, LOG_RECORDS, METRIC_EMISSIONS, REQUESTS, STATS

# (id, session, event time, arrival, url, status); times in milliseconds after the start.
REQUEST_ROWS = [
    (1, "s1", 500, 600, "/sub/a", 200),
    (1, "s1", 500, 600, "/sub/a", 200),               # stored twice
    (2, "s1", 1000, 1200, "/main/b", 404),
    (3, "s2", 1500, 40_000, "/doc/c", 500),           # 38.5 s late
    (4, "s2", 2000, 32_000, "/SUB/x", 200),           # exactly 30 s late
    (5, "s3", 45_250, 45_000, "/subscribe", 399),     # dated after its arrival
]
# The same requests as topic records: (partition, offset) of each id, and two that can't be parsed.
PLACES = {1: (0, 0), 2: (0, 1), 4: (0, 2), 3: (0, 3), 5: (0, 4)}
BROKEN = [(1, 0, 1000, ""), (1, 1, 3_600_000, "1.1.1.1 2024-01-01T01:00Z GET /a 4x 5 s9"),
          (1, 1, 3_600_000, "1.1.1.1 2024-01-01T01:00Z GET /a 4x 5 s9")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")

    write("request_archive", [(i, "1.1.1.1", at(t), "GET", url, status, 5, who, at(a))
                              for i, who, t, a, url, status in REQUEST_ROWS], REQUESTS)
    line = "1.1.1.1 2024-01-01T00:00:{:06.3f}Z GET {} {} 5 {}"
    write("weblog_lines", [(*PLACES[i], at(a), line.format(t / 1000, url, status, who))
                           for i, who, t, a, url, status in REQUEST_ROWS]
          + [(p, o, at(a), text) for p, o, a, text in BROKEN], LOG_RECORDS)
    write("consumer_offsets", [(0, "group_1", 3, at(10_000)), (0, "group_1", 2, at(20_000)), (0, "other", 5, at(30_000)),
                               (1, "group_1", 1, at(5000))], CONSUMER_OFFSETS)
    write("stats_current", [(at(10_000), 1, 2, 3, 4), (at(12_000), None, 1, 0, 0), (at(15_000), 9, 9, 9, 9)], STATS)
    write("metric_emissions", [(at(1000), "active_session", v, at(2000), n) for n, v in enumerate((5, 7, 7))]
          + [(at(2000), "active_session", 3, at(3000), 0)] * 2 + [(at(1000), "Active_session", 9, at(2000), 0)], METRIC_EMISSIONS)
    return root


def result(df):
    """Rows in order, with times as whole seconds after the start."""
    second = lambda v: round((v.timestamp() - at(0).timestamp())) if hasattr(v, "timestamp") else v
    return sorted(tuple(second(v) for v in row) for row in df.collect())


def spread(*runs):
    """(first second, last second, values...) to one row per second."""
    return sorted((t, *values) for first, last, *values in runs for t in range(first, last + 1))


def test_fresh_requests(spark, folder):
    assert [r[0] for r in result(ingestion.fresh_requests(spark, folder))] == [1, 2, 4, 5]


def test_section_hits(spark, folder):
    assert result(event_stats.section_hits_per_second(spark, folder)) == [
        (1, "/sub", 1), (2, "/doc", 1), (2, "/main", 1), (46, "/sub", 1)]


EVENT_STATS = [   # first and last second, active, sub, errors as wired, requests and errors as named
    (1, 1, 1, 1, 0, 1, 0), (2, 2, 2, 0, 2, 2, 2), (3, 3, 2, 0, 2, 1, 0), (4, 31, 2, 0, 2, 0, 0),
    (32, 32, 1, 0, 0, 0, 0), (33, 45, 0, 0, 0, 0, 0), (46, 46, 1, 1, 0, 1, 0), (47, 75, 1, 0, 0, 0, 0)]


def test_wiring_diff(spark, folder):
    assert result(event_stats.wiring_diff(spark, folder)) == [
        (t, active, named, errors, errors_named) for t, active, _, errors, named, errors_named in spread(*EVENT_STATS)]


def test_metrics_long(spark, folder):
    assert result(event_stats.metrics_long(spark, folder)) == sorted(
        (t, name, value) for t, active, sub, errors, *_ in spread(*EVENT_STATS)
        for name, value in zip(METRICS, (active, sub, active, errors)))


def test_coarse_tick(spark, folder):
    assert result(event_stats.stats_coarse_tick(spark, folder)) == [
        (60 * minute, 3, 2 if minute == 1 else 0, 3, 2) for minute in range(1, 31)]


def test_hourly_peak(spark):
    series = [(2, 2), (3, 2), (3600, 1), (3601, 5), (3602, 5), (7200, 4)]      # 3600 still belongs to the first hour
    active = spark.createDataFrame([(at(1000 * t), n) for t, n in series], "ts timestamp, active_session bigint")
    assert result(event_stats.peak_sessions(active)) == [(0, 2, 2), (3600, 5, 3601)]


def test_arrival_clock(spark, folder):
    """The second session's only fresh request is too old on arrival to count in any second."""
    assert result(arrival_stats.session_activity_ticks(spark, folder)) == spread((1, 31, "s1"), (46, 75, "s3"))
    assert result(arrival_stats.clock_diff(spark, folder)) == spread(
        (1, 1, 1, 1, 0), (2, 31, 2, 1, -1), (32, 32, 1, 0, -1), (46, 75, 1, 1, 0))


def test_arrival_stats_as_named(spark, folder):
    assert result(arrival_stats.stats_arrival_as_named(spark, folder)) == spread(
        (1, 1, 1, 1, 1, 0), (2, 2, 1, 0, 1, 1), (3, 31, 1, 0, 0, 0), (32, 45, 0, 0, 0, 0),
        (46, 46, 1, 1, 1, 0), (47, 75, 1, 0, 0, 0))


def test_late_row_accounting(spark, folder):
    assert result(arrival_stats.late_row_accounting(spark, folder)) == [
        (0, 1, 0, 0, 0), (1, 1, 0, 0, 0), (32, 1, 0, 1, 0), (40, 1, 1, 1, 0), (45, 1, 0, 0, 1)]


def test_resumed_stats(spark, folder):
    """The latest commit counts, not the highest: the first new record arrives in second 32."""
    assert result(arrival_stats.stats_resume_from_offsets(spark, folder)) == spread(
        (33, 45, 0, 0, 0, 0), (46, 46, 1, 1, 1, 0), (47, 75, 1, 0, 1, 0))


def test_reject_counts(spark, folder):
    assert result(ingestion.reject_counts(spark, folder)) == [(0, "missing_field", 1), (3600, "bad_status", 1)]


def test_stats_table_upkeep(spark, folder):
    assert result(output.emission_conflicts(spark, folder)) == [(1, "active_session", 3, 2, 5, 7)]
    assert result(output.stats_gap_report(spark, folder)) == [(11, 11, 1), (13, 14, 2)]
    assert result(output.stats_dense(spark, folder)) == [
        (10, 1, 2, 3, 4), (11, 0, 0, 0, 0), (12, 0, 1, 0, 0), (13, 0, 0, 0, 0), (14, 0, 0, 0, 0), (15, 9, 9, 9, 9)]


def test_upsert_into_a_given_database(spark, folder, tmp_folder):
    connect = functools.partial(sqlite3.connect, f"{tmp_folder}/own.db", timeout=60)
    with connect() as conn:
        conn.execute(output.SQLITE_STATS_TABLE.format(table="traffic"))
    expected = [(1, 7, 0, 0, 0), (2, 3, 0, 0, 0), (10, 1, 2, 3, 4), (12, None, 1, 0, 0), (15, 9, 9, 9, 9)]
    for _ in range(2):                                # repeating it changes nothing
        assert result(output.stats_db_upsert(spark, folder, connect, "sqlite", "traffic")) == expected
    with connect() as conn:
        assert conn.execute("select count(*) from traffic").fetchone() == (5,)
