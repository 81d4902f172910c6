"""Reports on pages, visits and the stats job, for a few rows made up for the test and worked out by hand."""

import pytest

from tests.lines import at, requests
from trafficpulse.plans import monitoring, visits
from trafficpulse.schema import CONSUMER_OFFSETS, LOG_RECORDS, STATS


@pytest.fixture(scope="module")
def traffic(spark):
    rows = [
        (1, "a", 0, 0, "/home?x=1", 200),
        (2, "a", 1500, 0, "/shop", 500),
        (2, "a", 1500, 0, "/shop", 500),                  # stored twice
        (3, "b", 90_000, 0, "/shop#top", 404),            # the same outage, a minute later
        (4, "b", 200_000, 0, "/sub/a", 200),
        (5, "c", 200_000, 0, "/shop", 200),               # recovery
        (6, "c", 260_500, 0, "/shop", 503),               # one failure only
        (7, "a", 4_000_999, 0, "/subscribe", 200),
        (8, "d", 4_000_999, 0, "/SUB/a", 500),            # never recovers
        (9, "d", 4_001_000, 0, "/SUB/a", 500),
    ]
    return requests(spark, rows)


def result(df):
    """Rows in order, with times as milliseconds after the start."""
    ms = lambda v: round((v.timestamp() - at(0).timestamp()) * 1000) if hasattr(v, "timestamp") else v
    return sorted((tuple(ms(v) for v in row) for row in df.collect()), key=str)


def test_outages(traffic):
    long_ones = [("/SUB/a", 8, 4_000_999, 4_001_000, None, 2, 1), ("/shop", 2, 1500, 90_000, 200_000, 2, 2)]
    assert result(visits.outages(traffic)) == long_ones
    single = ("/shop", 6, 260_500, 260_500, None, 1, 1)
    assert result(visits.outages(traffic, least_failures=1)) == [*long_ones, single]


def test_conversion(traffic):
    assert result(visits.conversion(traffic)) == [
        ("/SUB/a", 1, 0, None), ("/home", 1, 1, 4_000_999), ("/shop", 2, 1, 110_000)]


def test_durations_and_transitions(traffic):
    distinct = traffic.dropDuplicates(["seq"])
    assert result(visits.durations(distinct)) == [
        ("a", 0, 4_000_999, 3, 4_000_999, 3_999_499), ("b", 90_000, 200_000, 2, 110_000, 110_000),
        ("c", 200_000, 260_500, 2, 60_500, 60_500), ("d", 4_000_999, 4_001_000, 2, 1, 1)]
    assert result(visits.transitions(distinct)) == [
        ("/SUB/a", "/SUB/a", 1, 1), ("/home", "/shop", 1, 1), ("/shop", "/shop", 1, 1),
        ("/shop", "/sub/a", 1, 1), ("/shop", "/subscribe", 1, 1)]


def test_page_report(traffic):
    shop = [r for r in result(visits.report(traffic.dropDuplicates(["seq"]))) if r[1] == "/shop"]
    assert shop == [(0, "/shop", 4, 3, 3, 1000, 1000)]


def test_medians_across_blocks(spark):
    values = [("k", v) for v in (5, 5, 70_000, 130_000, 130_001)] + [("l", v) for v in (1, 61_000)] + [("m", None)]
    rows = spark.createDataFrame(values, "key string, v long")
    assert result(visits.medians(rows, "key", "v")) == [("k", 70_000), ("l", 1)]


def test_audit(spark):
    row = lambda t, *v: (at(t * 1000), *v)
    expected = spark.createDataFrame([row(1, 1, 0, 1, 0), row(2, 2, 0, 2, 0), row(3, 0, 0, 0, 0)], STATS)
    stored = spark.createDataFrame([row(1, 1, None, 5, 0), row(2, 2, 0, 2, 0), row(9, 7, 7, 7, 7)], STATS)
    assert result(monitoring.audit(expected, stored)) == [
        (1000, "request_per_second", 1, 5, False), (1000, "sub_per_second", 0, None, False),
        *[(3000, m, 0, None, True) for m in ("active_session", "error_per_second", "request_per_second", "sub_per_second")]]
    assert monitoring.audit(expected, expected).count() == 0


def test_alerts(spark):
    # 60 seconds at 10 and 12 in turn: the usual value is 10, and half of them are 0 away from it.
    level = [(at((3540 + i) * 1000), 10 + 2 * (i % 2), 0, None, 0) for i in range(60)]
    last = [(at(3_600_000), 16, 6, None, 0), (at(3_601_000), 17, 7, 1, 0), (at(3_602_000), None, 0, 0, 0),
            (at(4_300_000), 99, 99, 99, 99)]                # too long after the others to be judged
    # At 3601 s the history is 30 tens, 30 twelves and a 16: the median is 12, the median distance 2.
    assert result(monitoring.alerts(spark.createDataFrame(level + last, STATS))) == [(3_601_000, "sub_per_second", 7, 0, 1)]
    higher = [(at(3_600_000), 17, 0, 0, 0), (at(3_601_000), 25, 0, 0, 0)]
    assert result(monitoring.alerts(spark.createDataFrame(level + higher, STATS))) == [
        (3_600_000, "active_session", 17, 10, 1), (3_601_000, "active_session", 25, 12, 2)]


def test_lag(spark):
    record = lambda offset, ms: (0, offset, at(ms), "x")
    records = spark.createDataFrame([record(5, 1000), record(5, 1000), record(6, 61_000), record(300_000, 125_000)], LOG_RECORDS)
    commits = spark.createDataFrame([(0, "g", 5, at(2000)), (0, "g", 7, at(120_000)), (0, "g", 6, at(120_000)), (3, "h", 1, at(180_000))],
                                    CONSUMER_OFFSETS)
    assert result(monitoring.lag(records, commits)) == [
        (120_000, "g", 0, 7, 7, 0, None), (180_000, "g", 0, 7, 300_001, 299_994, 125_000),
        (180_000, "h", 3, 1, None, 0, None), (60_000, "g", 0, 5, 6, 1, 1000)]
