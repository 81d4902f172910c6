"""Parsing of access-log lines: accepted forms, reject reasons and the export round trip.

All lines here, including the deliberately broken ones, are made up for the test.
"""

import datetime as dt

import pytest

from tests.lines import records
from trafficpulse.operators import ingest
from trafficpulse.plans.ingestion import export_frame, roundtrip_frame

BASE = "192.168.0.1 {t} GET /main/page {s} {r} s1"


def parse_one(spark, line):
    df = records(spark, [line])
    ok = ingest.parse_records(df).collect()
    bad = ingest.reject_records(df).collect()
    return (ok[0] if ok else None), (bad[0]["reject_reason"] if bad else None)


@pytest.mark.parametrize("text,expected", [
    ("2024-01-01T00:00:01.123999999Z", dt.datetime(2024, 1, 1, 0, 0, 1, 123000)),
    ("2024-01-01T00:01Z", dt.datetime(2024, 1, 1, 0, 1)),
    ("2024-01-01T09:00:01+09:00", dt.datetime(2024, 1, 1, 0, 0, 1)),
    ("2024-01-01T00:00:01-05:30", dt.datetime(2024, 1, 1, 5, 30, 1)),
    ("2024-01-01T00:00:01.5Z", dt.datetime(2024, 1, 1, 0, 0, 1, 500000)),
])
def test_event_time_forms(spark, text, expected):
    row, reason = parse_one(spark, BASE.format(t=text, s="200", r="1000"))
    assert reason is None
    assert row["ts"].replace(tzinfo=None) == expected


@pytest.mark.parametrize("line,reason", [
    ("", "missing_field"),
    (None, "missing_field"),
    ("192.168.0.1 2024-01-01T00:00:01Z GET /main/page 200 1000", "missing_field"),
    ("192.168.0.1 2024-01-01T00:00:01Z GET /main/page 200 1000 ", "missing_field"),
    ("192.168.0.1 2024-01-01T00:00:01Z GET /main/page 200 1000  s1", "missing_field"),
    ("192.168.0.1  2024-01-01T00:00:01Z GET /main/page 200 1000 s1", "bad_timestamp"),
    (BASE.format(t="2024-01-01", s="200", r="1"), "bad_timestamp"),
    (BASE.format(t="2024-01-01T00:00:01", s="200", r="1"), "bad_timestamp"),
    (BASE.format(t="2024-13-01T00:00:01Z", s="200", r="1"), "bad_timestamp"),
    (BASE.format(t="2024-01-01T00:00:01.Z", s="200", r="1"), "bad_timestamp"),
    (BASE.format(t="2024-01-01T00:00:01Z", s="4x", r="1"), "bad_status"),
    (BASE.format(t="2024-01-01T00:00:01Z", s="404.0", r="1"), "bad_status"),
    (BASE.format(t="2024-01-01T00:00:01Z", s="2147483648", r="1"), "bad_status"),
])
def test_reject_reasons(spark, line, reason):
    row, got = parse_one(spark, line)
    assert row is None
    assert got == reason


@pytest.mark.parametrize("status,code", [("+404", 404), ("0404", 404), ("-1", -1)])
def test_status_forms(spark, status, code):
    row, reason = parse_one(spark, BASE.format(t="2024-01-01T00:00:01Z", s=status, r="-"))
    assert reason is None
    assert row["response_code"] == code
    assert row["response_time"] is None


def test_extra_tokens_ignored_and_kept_verbatim(spark):
    row, reason = parse_one(spark, "﻿10.0.0.1 2024-01-01T00:00:01Z get /SUB/pé 200 1 S1\r extra")
    assert reason is None
    assert row["ip_addr"] == "﻿10.0.0.1"
    assert row["method"] == "get"
    assert row["session_id"] == "S1\r"


def test_redelivered_records_count_once(spark):
    df = records(spark, [BASE.format(t="2024-01-01T00:00:01Z", s="200", r="1")])
    doubled = df.unionByName(df)
    assert ingest.ingest_lines(doubled).count() == 1


def test_export_round_trip(spark, data_root):
    from trafficpulse.sources import tables
    req = tables.request_archive(spark, f"{data_root}/odd")
    exported = export_frame(req).count()
    back = roundtrip_frame(req)
    assert back.count() == exported
    cols = ["seq", "ip_addr", "ts", "method", "url", "response_code", "response_time", "session_id"]
    original = req.select(*cols).dropDuplicates(["seq"])
    assert back.select(*cols).exceptAll(original).count() == 0


def test_export_text_is_utc_in_any_session_zone(spark):
    from trafficpulse.functions.lines import format_line
    import pyspark.sql.functions as F
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 59, 59, 999999, tzinfo=dt.timezone.utc),)], "ts timestamp")
        c = F.lit
        line = df.select(format_line(c("ip"), F.col("ts"), c("GET"), c("/x"), c(200), c(None).cast("int"), c("s")).alias("v"))
        value = line.first()["v"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert value == "ip 2024-01-01T23:59:59.999Z GET /x 200 - s"
