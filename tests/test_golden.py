"""Seven hand-written lines (made up for the test) and their hand-derived per-second stats."""

from pyspark.sql import functions as F

from tests.lines import records
from trafficpulse.config import MetricsConfig
from trafficpulse.operators.ingest import RECORD_KEY, parse_records
from trafficpulse.plans import event_stats

GOLDEN = [
    "192.168.0.1 2024-01-01T00:00:00.100Z GET /main/page 200 1000 s1",
    "192.168.0.1 2024-01-01T00:00:00.900Z GET /sub/page 200 1100 s1",
    "192.168.0.2 2024-01-01T00:00:00.950Z POST /sub/page 404 1200 s2",
    "192.168.0.2 2024-01-01T00:00:01Z GET /doc/page 404 1300 s2",
    "192.168.0.3 2024-01-01T00:00:02.500Z GET /subscribe 399 1400 s3",
    "192.168.0.1 2024-01-01T00:00:20.000123Z GET /main/sub 400 1900 s1",
    "192.168.0.3 2024-01-01T00:01:00.250Z GET /SUB/page 500 1500 s3",
]

# (first tick, last tick, active, sub, errors as wired, requests as named, errors as named)
EXPECTED = [
    (1, 1, 2, 2, 1, 3, 1),
    (2, 2, 2, 0, 1, 1, 1),
    (3, 3, 3, 1, 1, 1, 0),
    (4, 20, 3, 0, 1, 0, 0),
    (21, 21, 3, 0, 2, 1, 1),
    (22, 31, 3, 0, 2, 0, 0),
    (32, 32, 2, 0, 1, 0, 0),
    (33, 50, 1, 0, 1, 0, 0),
    (51, 60, 0, 0, 0, 0, 0),
    (61, 61, 1, 0, 1, 1, 1),
    (62, 90, 1, 0, 1, 0, 0),
]


def expected_rows(wiring):
    out = {}
    for lo, hi, a, s, ew, rn, en in EXPECTED:
        for t in range(lo, hi + 1):
            out[t] = (a, s, a, ew) if wiring == "as_wired" else (a, s, rn, en)
    return out


def run(spark, wiring):
    req = parse_records(records(spark, GOLDEN))
    got = event_stats.stats(spark, req, RECORD_KEY, MetricsConfig(wiring=wiring))
    origin = 1704067200
    rows = got.select((F.unix_seconds("ts") - origin).alias("t"), "active_session", "sub_per_second",
                      "request_per_second", "error_per_second").collect()
    return {r["t"]: tuple(r)[1:] for r in rows}


def test_golden_as_wired(spark):
    assert run(spark, "as_wired") == expected_rows("as_wired")


def test_golden_as_named(spark):
    assert run(spark, "as_named") == expected_rows("as_named")


def test_only_nonzero_seconds_without_gap_fill(spark):
    req = parse_records(records(spark, GOLDEN))
    active = event_stats.session_series(spark, req, RECORD_KEY).collect()
    assert len(active) == 80
