"""Arrival-clock metrics against a step-by-step model of the live job.

The model walks the seconds one by one, keeping per session the last-arrived fresh row,
exactly as the live job's state does; it is slow and only used on small inputs built here
(the rows are made up for the test).
"""

import random

from pyspark.sql import functions as F

from tests.lines import ORIGIN, requests
from trafficpulse.config import MetricsConfig
from trafficpulse.plans import arrival_stats

TIMEOUT = 30_000


def model(rows, errors_only=False):
    """rows: (seq, session, ts_ms, arrival_ms, url, status).  Returns {tick: sessions}."""
    rows = sorted(set(rows), key=lambda r: (r[3], r[0]))
    if errors_only:
        rows = [r for r in rows if r[5] >= 400]
    if not rows:
        return {}
    first = min(r[3] for r in rows) // 1000 + 1
    last = max(max(r[2], r[3]) for r in rows) // 1000 + 32
    out = {}
    for tick in range(first, last + 1):
        T = tick * 1000
        state = {}
        for r in rows:
            if r[3] < T and r[3] - r[2] <= TIMEOUT:
                state[r[1]] = r[2]
        n = sum(1 for t in state.values() if t >= T - TIMEOUT)
        if n:
            out[tick] = n
    return out


def counts_model(rows):
    out = {}
    for r in set(rows):
        a = r[3] // 1000
        if a * 1000 <= r[2] <= (a + 1) * 1000:
            out[a + 1] = out.get(a + 1, 0) + 1
    return out


def as_ticks(df, col):
    origin = int(ORIGIN.timestamp())
    return {r["t"]: r[col] for r in df.select((F.unix_seconds("ts") - origin).alias("t"), col).collect()}


FIXED = [
    (1, "a", 10000, 10200, "/main", 200),
    (2, "a", 5000, 12300, "/main", 200),
    (3, "b", 0, 30000, "/main", 200),
    (4, "c", 0, 30001, "/main", 200),
    (5, "d", 41000, 40500, "/main", 200),
    (6, "e", 41001, 40500, "/main", 200),
    (7, "f", 10900, 11050, "/main", 200),
]


def test_late_and_early_rows(spark):
    df = requests(spark, FIXED)
    got = as_ticks(arrival_stats.arrival_session_series(spark, df, ["seq"]), "active_session")
    assert got == model(FIXED)
    assert got[11] == 1 and got[35] == 2 and got[36] == 1 and got[41] == 2 and 72 not in got
    last = {r["session_id"]: r["last_ts"] for r in arrival_stats.last_seen(df, ["seq"]).collect()}
    assert (last["a"] - ORIGIN.replace(tzinfo=None)).total_seconds() == 5.0


def random_rows(seed, n=400):
    rnd = random.Random(seed)
    rows = []
    for seq in range(n):
        sess = f"s{rnd.randint(0, 12)}"
        a = rnd.randint(0, 120_000)
        lag = rnd.choice([0, 5, 150, 900, 1500, 20_000, 29_999, 30_000, 30_001, 45_000, -800, -60_000])
        status = rnd.choice([200, 200, 200, 399, 400, 404, 500])
        rows.append((seq, sess, a - lag, a, rnd.choice(["/sub/x", "/main", "/subscribe", "/SUB"]), status))
    # a few exact copies, and equal arrival times across rows of one session
    rows += rows[:20]
    rows.append((n, "s1", 50_000, rows[0][3], "/main", 200))
    return rows


def test_random_rows_match_model(spark):
    for seed in (1, 2, 3):
        rows = random_rows(seed)
        df = requests(spark, rows)
        got = as_ticks(arrival_stats.arrival_session_series(spark, df, ["seq"]), "active_session")
        assert got == model(rows), seed
        err = df.filter("response_code >= 400")
        got_e = as_ticks(arrival_stats.arrival_session_series(spark, err, ["seq"]), "active_session")
        assert got_e == model(rows, errors_only=True), seed
        got_c = as_ticks(arrival_stats.arrival_counts(df, ["seq"], MetricsConfig(), None, "n"), "n")
        assert got_c == counts_model(rows), seed


def test_neighbours_across_tiny_buckets(spark):
    """Previous/next flagged tick per key, with buckets of 3 ticks so most neighbours sit in
    another bucket; one key holds most rows (all made up for the test)."""
    from pyspark.sql import functions as F

    from trafficpulse.operators.spans import with_flagged_neighbours
    rnd = random.Random(11)
    rows = {(rnd.choice(["hot"] * 6 + ["a", "b"]), rnd.randint(0, 200)) for _ in range(500)}
    flag = {r: rnd.random() < 0.3 for r in rows}
    df = spark.createDataFrame([(k, t, flag[(k, t)]) for k, t in rows], "key string, t long, f boolean")
    got = with_flagged_neighbours(df, "key", "t", {"all": F.lit(True), "f": F.col("f")},
                                  bucket_ticks=3).collect()
    for r in got:
        same = sorted(t for k, t in rows if k == r["key"])
        flagged = [t for t in same if flag[(r["key"], t)]]
        assert r["prev_all"] == max([t for t in same if t < r["t"]], default=None)
        assert r["next_all"] == min([t for t in same if t > r["t"]], default=None)
        assert r["prev_f"] == max([t for t in flagged if t < r["t"]], default=None)
        assert r["next_f"] == min([t for t in flagged if t > r["t"]], default=None)


def test_recent_previous_tick_across_tiny_buckets(spark):
    """Previous flagged tick within a window of 4 ticks, buckets of 5 ticks (rows made up
    for the test); beyond the window the result may be null or older, never newer."""
    from pyspark.sql import functions as F

    from trafficpulse.operators.spans import with_recent_prev
    rnd = random.Random(5)
    rows = {(rnd.choice(["hot"] * 6 + ["a", "b"]), rnd.randint(0, 120)) for _ in range(400)}
    flag = {r: rnd.random() < 0.4 for r in rows}
    df = spark.createDataFrame([(k, t, flag[(k, t)]) for k, t in rows], "key string, t long, f boolean")
    got = with_recent_prev(df, "key", "t", {"all": F.lit(True), "f": F.col("f")}, within=4,
                           bucket_ticks=5).collect()
    assert len(got) == len(rows)
    for r in got:
        same = sorted(t for k, t in rows if k == r["key"])
        for name, pool in (("all", same), ("f", [t for t in same if flag[(r["key"], t)]])):
            true_prev = max([t for t in pool if t < r["t"]], default=None)
            if true_prev is not None and r["t"] - true_prev <= 4:
                assert r[f"prev_{name}"] == true_prev
            else:
                assert r[f"prev_{name}"] is None or r[f"prev_{name}"] < r["t"] - 4


def test_next_tick_across_tiny_buckets(spark):
    """Next flagged tick at any distance, buckets of 5 ticks (rows made up for the test)."""
    from pyspark.sql import functions as F

    from trafficpulse.operators.spans import with_flagged_neighbours
    rnd = random.Random(9)
    rows = {(rnd.choice(["hot"] * 6 + ["a", "b"]), rnd.randint(0, 120)) for _ in range(400)}
    flag = {r: rnd.random() < 0.4 for r in rows}
    df = spark.createDataFrame([(k, t, flag[(k, t)]) for k, t in rows], "key string, t long, f boolean")
    got = with_flagged_neighbours(df, "key", "t", {"all": F.lit(True), "f": F.col("f")},
                                  prev=False, bucket_ticks=5).collect()
    assert len(got) == len(rows)
    for r in got:
        same = sorted(t for k, t in rows if k == r["key"])
        for name, pool in (("all", same), ("f", [t for t in same if flag[(r["key"], t)]])):
            assert r[f"next_{name}"] == min([t for t in pool if t > r["t"]], default=None)
