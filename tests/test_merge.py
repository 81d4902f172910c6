"""Merging emissions by maximum, widening and upserting by second (values made up for the test)."""

import datetime as dt
import functools
import os
import sqlite3

from trafficpulse.plans import output
from trafficpulse.sources import tables
from trafficpulse.operators import merge
from trafficpulse.plans.output import SQLITE_STATS_TABLE
from trafficpulse.schema import METRIC_EMISSIONS, STATS
from trafficpulse.sources import sinks

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def ts(s):
    return T0 + dt.timedelta(seconds=s)


def emissions(spark):
    rows = [(1, "active_session", 2), (1, "active_session", 3), (1, "sub_per_second", 4),
            (1, "sub_per_second", 0), (2, "error_per_second", 1), (2, "other", 9)]
    return spark.createDataFrame([(ts(t), m, v, T0, 0) for t, m, v in rows], METRIC_EMISSIONS)


def as_dict(df):
    return {int((r["ts"] - T0.replace(tzinfo=None)).total_seconds()) if r["ts"].tzinfo is None
            else int((r["ts"] - T0).total_seconds()): tuple(r)[1:] for r in df.collect()}


def test_max_merge_and_widen(spark):
    wide = as_dict(merge.widen(emissions(spark)))
    assert wide == {1: (3, 4, 0, 0), 2: (0, 0, 0, 1)}


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    current = merge.widen(emissions(spark))
    updates = spark.createDataFrame([(ts(2), 5, 0, 5, 0), (ts(3), 1, 0, 1, 0)], STATS)
    once = merge.upsert_rows(current, updates)
    twice = merge.upsert_rows(once, updates)
    expected = {1: (3, 4, 0, 0), 2: (5, 0, 5, 0), 3: (1, 0, 1, 0)}
    assert as_dict(once) == expected
    assert as_dict(twice) == expected


def test_stats_folder_latest_row_wins(spark, tmp_folder):
    folder = sinks.StatsFolder(tmp_folder + "/stats")
    folder.upsert(spark.createDataFrame([(ts(1), 1, None, 1, 1), (ts(2), 2, 2, 2, 2), (ts(8000), 4, 4, 4, 4)], STATS))
    rows = spark.createDataFrame([(ts(2), 5, 0, 5, 0), (ts(3), 1, 0, 1, 0)], STATS)
    folder.upsert(rows)
    first = as_dict(folder.read(spark))
    folder.upsert(rows)
    assert as_dict(folder.read(spark)) == first == {1: (1, None, 1, 1), 2: (5, 0, 5, 0), 3: (1, 0, 1, 0), 8000: (4, 4, 4, 4)}
    assert len([name for name in os.listdir(folder.root) if name.startswith("hour=")]) == 2


class FlakyConnection:
    """Fails the first executemany of each connection, like a dropped network write."""

    def __init__(self, path):
        self.conn = sqlite3.connect(path, timeout=60)
        self.failed = False

    def cursor(self):
        outer = self

        class Cursor:
            def executemany(self, sql, rows):
                if not outer.failed:
                    outer.failed = True
                    raise sqlite3.OperationalError("simulated failure")
                return outer.conn.executemany(sql, rows)
        return Cursor()

    def commit(self):
        self.conn.commit()

    def rollback(self):
        self.conn.rollback()

    def close(self):
        self.conn.close()


def test_db_upsert_retries_and_replaces(spark, tmp_folder):
    db = f"{tmp_folder}/stats.db"
    with sqlite3.connect(db) as c:
        c.execute(SQLITE_STATS_TABLE.format(table="stats"))
    rows = spark.createDataFrame([(ts(i), i, 0, i, 0) for i in range(500)], STATS)
    sinks.upsert_dbapi(rows, functools.partial(FlakyConnection, db), dialect="sqlite")
    sinks.upsert_dbapi(rows, functools.partial(FlakyConnection, db), dialect="sqlite")
    back = sinks.read_dbapi_stats(spark, functools.partial(sqlite3.connect, db),
                                  int(T0.timestamp()), int(T0.timestamp()) + 500, 4)
    assert back.count() == 500
    assert back.filter("active_session = 499").count() == 1


def test_range_repair_leaves_other_rows(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    before = {r.ts: tuple(r) for r in tables.stats_table(spark, data_dir).collect()}
    after = {r.ts: tuple(r) for r in output.stats_backfill_range_upsert(spark, data_dir).collect()}
    repaired = {r.ts: tuple(r) for r in output.stats_backfill_range(spark, data_dir).collect()}
    assert len(repaired) == 600 and after == before | repaired
