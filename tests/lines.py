"""Build small topic-record tables for tests."""

import datetime as dt

from trafficpulse.schema import LOG_RECORDS, REQUESTS

ORIGIN = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def records(spark, values, arrival=None):
    arrival = arrival or ORIGIN
    rows = [(0, i, arrival, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, LOG_RECORDS)


def at(ms):
    return ORIGIN + dt.timedelta(milliseconds=ms)


def requests(spark, rows):
    """rows: (seq, session_id, ts_ms, arrival_ms[, url, status])."""
    out = []
    for r in rows:
        seq, sess, t, a = r[:4]
        url = r[4] if len(r) > 4 else "/main/page"
        status = r[5] if len(r) > 5 else 200
        out.append((seq, "10.0.0.1", at(t), "GET", url, status, 1000, sess, at(a)))
    return spark.createDataFrame(out, REQUESTS)
