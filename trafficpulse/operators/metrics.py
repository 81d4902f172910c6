"""The per-tick metrics on the event clock and on the arrival clock.

Event clock (backfill): a request counts by its own event time.
  sessions(T) = distinct sessions with a request in ``[T - timeout, T)``;
  count(T)    = requests in ``[T - tick, T)``.
Arrival clock (replay of the live job): requests count when they arrive.
  A row is fresh when it is at most ``timeout`` old on arrival.  sessions(T) counts,
  per session, its last-arrived fresh row with ``arrival < T`` if that row's event time
  is at least ``T - timeout`` (a late row can move a session's time backwards).
  count(T) = rows arriving in ``[T - tick, T)`` whose event time lies in
  ``[T - tick, T]``.

Both start by dropping copies of one record and collapsing a session to one row per tick, so a
busy session costs at most one row per tick from then on.  On the event clock, whose ticks may
be long, copies are dropped by record and the collapse is pre-aggregated, so no task gets all of
a busy session's tick.  On the arrival clock one shuffle by (session, tick) serves both steps.  Per-tick counts, span deltas
(``trafficpulse.operators.spans``) and plain counts form one small tick table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trafficpulse.config import MetricsConfig
from trafficpulse.functions.timecols import floor_div, micros, tick_index
from trafficpulse.operators import spans
from trafficpulse.operators.filters import is_error, is_section

# Columns of a tick table.
RUNNING = ("d_active", "d_error")
COUNTS = ("c_rows", "c_req", "c_sub", "c_err")
MARKERS = ("m_active", "m_error")


# ---------------------------------------------------------------- event clock

def event_session_ticks(requests: DataFrame, key_cols: Sequence[str],
                        cfg: MetricsConfig) -> DataFrame:
    """One row per (session, event tick): distinct requests, /sub requests, errors.

    ``requests`` needs ``ts``, ``url``, ``response_code``, ``session_id`` and the record
    key; rows sharing the key are copies and count once.
    """
    keys = list(key_cols)
    prepared = requests.select(
        "session_id",
        tick_index("ts", cfg.tick_us).alias("k"),
        *keys,
        is_section(F.col("url"), cfg.url_prefix).alias("is_sub"),
        is_error(F.col("response_code"), cfg.min_error_status).alias("is_err"),
    )
    return (
        prepared.dropDuplicates(["session_id", "k", *keys])
        .groupBy("session_id", "k")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("is_sub")).alias("n_sub"),
            F.count_if(F.col("is_err")).alias("n_err"),
        )
    )


def _tick_row(tick, **values):
    """One element of a tick table row array: every tick-table column, 0 when not given."""
    cols = [tick.cast("long").alias("tick")]
    for c in (*RUNNING, *COUNTS, *MARKERS):
        v = values.get(c, F.lit(0))
        cols.append(v.cast("long").alias(c))
    return F.struct(*cols)


def _explode_rows(df: DataFrame, items) -> DataFrame:
    """Tick table from per-row arrays of tick rows (null elements dropped), summed by tick."""
    rows = df.select(F.explode(F.array(*items)).alias("_r")).filter(F.col("_r").isNotNull())
    cols = [*RUNNING, *COUNTS, *MARKERS]
    return rows.select("_r.*").groupBy("tick").agg(*[F.sum(c).cast("long").alias(c) for c in cols])


def event_tick_table(session_ticks: DataFrame, cfg: MetricsConfig,
                     active: bool = True, errors: bool = True, counts: bool = True) -> DataFrame:
    """Tick table of the event clock from :func:`event_session_ticks`.

    One ordered pass finds, per session row, the previous request tick and the previous
    error tick within the window; each row then yields its count row and the +1/-1 edges
    of its session span and error span, all summed per tick in one aggregation.  The
    session-tick table is read once, so it needs no materialising.
    """
    n = cfg.window_ticks
    flags = {}
    if active:
        flags["act"] = F.lit(True)
    if errors:
        flags["err"] = F.col("n_err") > 0
    d = session_ticks
    if flags:
        d = spans.with_recent_prev(session_ticks, "session_id", "k", flags, within=n)
    k = F.col("k")
    end_next = k + n + 1
    items = []
    if counts:
        items.append(_tick_row(k + 1, c_req=F.col("n"), c_sub=F.col("n_sub"), c_err=F.col("n_err")))
    if active:
        start = F.greatest(k + 1, F.coalesce(F.col("prev_act") + n + 1, k + 1))
        items += [_tick_row(start, d_active=F.lit(1)),
                  _tick_row(end_next, d_active=F.lit(-1), m_active=F.lit(1))]
    if errors:
        has = F.col("n_err") > 0
        start = F.greatest(k + 1, F.coalesce(F.col("prev_err") + n + 1, k + 1))
        items += [F.when(has, _tick_row(start, d_error=F.lit(1))),
                  F.when(has, _tick_row(end_next, d_error=F.lit(-1), m_error=F.lit(1)))]
    return _explode_rows(d, items)


def event_counts(requests: DataFrame, key_cols: Sequence[str], cfg: MetricsConfig,
                 predicate=None, name: str = "value") -> DataFrame:
    """Requests per tick on the event clock (only ticks with requests), rows once per key."""
    rows = requests if predicate is None else requests.filter(predicate)
    return (
        rows.select((tick_index("ts", cfg.tick_us) + 1).alias("tick"), *key_cols)
        .dropDuplicates(["tick", *key_cols])
        .groupBy("tick")
        .agg(F.count(F.lit(1)).alias(name))
    )


def approx_session_counts(requests: DataFrame, cfg: MetricsConfig, counted: dict[str, Column],
                          lg_config_k: int = 15) -> DataFrame:
    """Approximate distinct values per tick over the trailing timeout (HyperLogLog).

    ``counted`` gives, by output column, what to count (nulls don't).  Returns ``tick`` and these
    columns as doubles, for ticks with a request in the timeout.

    One sketch per event tick and column is made in a single scan; partial aggregation makes
    copies and busy sessions cost nothing extra.  Ticks are cut into blocks as long as the
    timeout.  Any window is then the end of one block and the beginning of the next, so running
    unions from both ends of every block answer it with two sketches, however long the timeout.
    """
    n = cfg.window_ticks
    k, block = F.col("k"), F.col("block")
    sketches = requests.groupBy(tick_index("ts", cfg.tick_us).alias("k")).agg(
        *[F.hll_sketch_agg(value, lg_config_k).alias(name) for name, value in counted.items()])
    onward = Window.partitionBy("block").orderBy("k")
    backward = Window.partitionBy("block").orderBy(F.desc("k"))
    ends = sketches.withColumn("block", floor_div(k, n)).select(
        F.array(
            # Windows that end between this tick and the next one of the block.
            F.struct((k + 1).alias("lo"), F.coalesce(F.lead("k").over(onward), (block + 1) * n).alias("hi"),
                     *[F.hll_union_agg(c).over(onward).alias(c) for c in counted]),
            # Windows that begin after the block's tick before this one, and not after this one.
            F.struct((F.coalesce(F.lead("k").over(backward), block * n - 1) + 1 + n).alias("lo"), (k + n).alias("hi"),
                     *[F.hll_union_agg(c).over(backward).alias(c) for c in counted])).alias("ends"))
    covered = ends.select(F.explode("ends").alias("e")).select(
        F.explode(F.sequence("e.lo", "e.hi")).alias("tick"), *[F.col("e")[c].alias(c) for c in counted])
    return covered.groupBy("tick").agg(
        *[F.hll_sketch_estimate(F.hll_union_agg(c)).cast("double").alias(c) for c in counted])


# ---------------------------------------------------------------- arrival clock

def arrival_session_ticks(records: DataFrame, order_cols: Sequence[str],
                          cfg: MetricsConfig) -> DataFrame:
    """One row per (session, arrival tick) with what the arrival-clock metrics need.

    ``order_cols`` identify a record and break ties in arrival order after
    ``arrival_ts``.  Columns: ``c_rows`` (records), ``c_req``/``c_sub``/``c_err``
    (on-time records), ``last_t``/``last_err_t`` (event tick of the last-arrived fresh
    row, and of the last-arrived fresh error row; null when there is none).
    """
    keys = list(order_cols)
    a_us = micros("arrival_ts")
    t_us = micros("ts")
    a = floor_div(a_us, cfg.tick_us)
    fresh = (a_us - t_us) <= F.lit(cfg.timeout_us)
    on_time = (t_us >= a * F.lit(cfg.tick_us)) & (t_us <= (a + 1) * F.lit(cfg.tick_us))
    prepared = records.select(
        "session_id",
        a.alias("a"),
        floor_div(t_us, cfg.tick_us).alias("t"),
        a_us.alias("a_us"),
        *keys,
        fresh.alias("fresh"),
        on_time.alias("on_time"),
        is_section(F.col("url"), cfg.url_prefix).alias("is_sub"),
        is_error(F.col("response_code"), cfg.min_error_status).alias("is_err"),
    )
    order = F.struct("a_us", *keys)
    return (
        prepared.repartition("session_id", "a")
        .dropDuplicates(["session_id", "a", *keys])
        .groupBy("session_id", "a")
        .agg(
            F.count(F.lit(1)).alias("c_rows"),
            F.count_if(F.col("on_time")).alias("c_req"),
            F.count_if(F.col("on_time") & F.col("is_sub")).alias("c_sub"),
            F.count_if(F.col("on_time") & F.col("is_err")).alias("c_err"),
            F.max_by("t", F.when(F.col("fresh"), order)).alias("last_t"),
            F.max_by("t", F.when(F.col("fresh") & F.col("is_err"), order)).alias("last_err_t"),
            F.max(F.when(F.col("fresh"), order)).alias("last_ord"),
            F.max(F.when(F.col("fresh") & F.col("is_err"), order)).alias("last_err_ord"),
        )
    )


def merge_session_ticks(*tables: DataFrame) -> DataFrame:
    """Combine per-(session, arrival tick) tables of disjoint record sets, as one table of
    all their records would be: counts add, and the later-arrived last row wins."""
    merged = tables[0]
    for t in tables[1:]:
        merged = merged.unionByName(t)
    return merged.groupBy("session_id", "a").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("c_rows", "c_req", "c_sub", "c_err")],
        F.max_by("last_t", "last_ord").alias("last_t"),
        F.max_by("last_err_t", "last_err_ord").alias("last_err_t"),
        F.max("last_ord").alias("last_ord"),
        F.max("last_err_ord").alias("last_err_ord"),
    )


def arrival_active_spans(session_ticks: DataFrame, cfg: MetricsConfig) -> DataFrame:
    return spans.arrival_spans(
        session_ticks.filter(F.col("last_t").isNotNull()), cfg.window_ticks)


def arrival_tick_table(session_ticks: DataFrame, cfg: MetricsConfig,
                       active: bool = True, errors: bool = True, counts: bool = True) -> DataFrame:
    """Tick table of the arrival clock from :func:`arrival_session_ticks`.

    One ordered pass finds, per (session, arrival tick), the next arrival tick holding a
    fresh row and the next holding a fresh error row; each row then yields its count row
    and the edges of its non-empty spans, summed per tick in one aggregation.
    """
    n = cfg.window_ticks
    flags = {}
    if active:
        flags["act"] = F.col("last_t").isNotNull()
    if errors:
        flags["err"] = F.col("last_err_t").isNotNull()
    d = session_ticks
    if flags:
        d = spans.with_flagged_neighbours(session_ticks, "session_id", "a", flags, prev=False, nxt=True)
    a = F.col("a")
    # What begins in the tick after the arrival shares one row; each span's end has its own.
    begins = {c: F.col(c) for c in COUNTS} if counts else {}
    starts, items = F.lit(counts), []
    for flag, last, run, mark in (("act", "last_t", "d_active", "m_active"),
                                  ("err", "last_err_t", "d_error", "m_error")):
        if flag not in flags:
            continue
        expiry = F.col(last) + n
        end = F.least(expiry, F.coalesce(F.col(f"next_{flag}"), expiry))
        ok = F.col(last).isNotNull() & (a + 1 <= end)
        begins[run] = F.when(ok, 1).otherwise(0)
        starts = starts | ok
        items.append(F.when(ok, _tick_row(end + 1, **{run: F.lit(-1), mark: F.lit(1)})))
    return _explode_rows(d, [F.when(starts, _tick_row(a + 1, **begins)), *items])


def last_active_tick(marker_cols: Sequence[str], count_cols: Sequence[str]):
    """Aggregate: the last tick at which any listed series is non-zero.

    A running series is last non-zero one tick before its last span end marker.
    """
    cands = [F.max(F.when(F.col(m) > 0, F.col("tick") - 1)) for m in marker_cols]
    cands += [F.max(F.when(F.col(c) > 0, F.col("tick"))) for c in count_cols]
    return cands[0] if len(cands) == 1 else F.greatest(*cands)
