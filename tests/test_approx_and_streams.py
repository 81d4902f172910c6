"""Approximate session counts stay within tolerance; streaming jobs equal batch jobs."""

import os
import random

from pyspark.sql import functions as F
from tests.lines import at, requests
from trafficpulse.plans import event_stats


def test_approx_sessions_within_tolerance(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    exact = event_stats.active_sessions(spark, d).withColumnRenamed("active_session", "exact")
    approx = event_stats.approx_active_sessions(spark, d)
    both = exact.join(approx, "ts", "full_outer")
    assert both.filter(F.col("exact").isNull() | F.col("active_session").isNull()).count() == 0
    bad = both.filter(
        F.when(F.col("exact") < 40, F.abs(F.col("active_session") - F.col("exact")) > 2)
        .otherwise(F.abs(F.col("active_session") - F.col("exact")) > 0.05 * F.col("exact")))
    assert bad.count() == 0


def test_approx_stats_against_exact(spark, data_root):
    d = os.path.join(data_root, "odd")
    exact = event_stats.stats_from_archive(spark, d).toPandas().set_index("ts")
    approx = event_stats.approx_stats(spark, d).toPandas().set_index("ts")
    assert list(approx.index.sort_values()) == list(exact.index.sort_values())
    both = exact.join(approx, lsuffix="_x", rsuffix="_a")
    assert (both["sub_per_second_x"] == both["sub_per_second_a"]).all()
    for col in ("active_session", "request_per_second", "error_per_second"):
        x, a = both[f"{col}_x"], both[f"{col}_a"]
        limit = (0.05 * x).where(x >= 40, 2.0)
        assert ((a - x).abs() <= limit).all(), col


def test_approximate_windows_cover_the_same_ticks(spark):
    """Few sessions are counted exactly, so every window must hold just its own ticks."""
    rng = random.Random(9)
    rows = [(i, f"s{rng.randrange(12)}", rng.choice([0, 40_000, 200_000]) + rng.randrange(60_000), 0, "/a", rng.choice([200, 404]))
            for i in range(60)]
    for errors_only in (False, True):
        used = [(t // 1000, who) for _, who, t, _, _, status in rows if status == 404 or not errors_only]
        expected = {t: len({who for k, who in used if t - 30 <= k < t}) for t in range(1, 400)}
        got = event_stats.approx_sessions(requests(spark, rows), errors_only=errors_only).collect()
        assert {int(r.ts.timestamp() - at(0).timestamp()): r.active_session for r in got} == {
            t: n for t, n in expected.items() if n}


def test_many_sessions_stay_within_five_percent(spark):
    """Each of 20,000 sessions makes one request, spread evenly over 30 seconds."""
    sessions, t = 20_000, F.timestamp_millis(F.lit(int(at(0).timestamp()) * 1000) + F.col("id") % 30 * 1000)
    rows = spark.range(sessions).select(
        F.col("id").alias("seq"), F.lit("/a").alias("url"), t.alias("ts"), t.alias("arrival_ts"),
        F.when(F.col("id") % 2 == 0, 404).otherwise(200).alias("response_code"), F.concat(F.lit("visitor "), "id").alias("session_id"))
    for errors_only in (False, True):
        used = [i % 30 for i in range(0, sessions, 2 if errors_only else 1)]
        got = {int(r.ts.timestamp() - at(0).timestamp()): r.active_session
               for r in event_stats.approx_sessions(rows, errors_only=errors_only).collect()}
        exact = {tick: sum(tick - 30 <= k < tick for k in used) for tick in range(1, 60)}
        exact = {tick: n for tick, n in exact.items() if n}
        assert got.keys() == exact.keys() and max(exact.values()) == len(used)
        assert all(abs(got[tick] - n) <= 0.05 * n for tick, n in exact.items())
