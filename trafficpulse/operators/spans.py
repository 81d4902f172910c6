"""Session activity as spans of ticks.

Both session metrics ask, for each tick ``T``, how many sessions are active.  Instead of
copying every request into each of the ``timeout / tick`` windows it falls in, each
request (after collapsing a session to one row per tick) becomes one *span*: the range
of ticks during which that row is what keeps its session active.  Spans of one session
never overlap, so the active count at ``T`` is the number of spans covering ``T``:
a +1 at each span start and a -1 after each span end, summed over ticks
(``trafficpulse.operators.series``).  The work is linear in the collapsed rows and
independent of the window length.

Neighbour lookups need rows of one session in tick order.  A plain window partitioned by
session would put a very busy session (a monitoring probe can make a third of all
traffic) into one task, so the ordered pass is partitioned by (session, bucket of ticks)
and the neighbour across a bucket edge comes from a per-bucket summary, which holds at
most one row per bucket and session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficpulse.functions.timecols import floor_div

# Ticks per bucket of the ordered pass: one hour of one-second ticks.  A session holds at
# most this many rows in one task after collapsing to one row per tick.
DEFAULT_BUCKET_TICKS = 3600


def with_neighbour_ticks(df: DataFrame, key: str, tick: str,
                         bucket_ticks: int = DEFAULT_BUCKET_TICKS,
                         prev_col: str | None = "prev_tick",
                         next_col: str | None = "next_tick") -> DataFrame:
    """Add the previous and/or next ``tick`` of the same ``key``; null when there is none.

    ``df`` must hold one row per (key, tick).  Exact across bucket edges.
    """
    bucket = "_nb_bucket"
    d = df.withColumn(bucket, floor_div(F.col(tick), bucket_ticks))
    per_bucket = d.groupBy(key, bucket).agg(
        F.min(tick).alias("_nb_first"), F.max(tick).alias("_nb_last"))
    by_bucket = Window.partitionBy(key).orderBy(bucket)
    edges = per_bucket.select(
        key,
        bucket,
        F.lag("_nb_last").over(by_bucket).alias("_nb_prev_bucket"),
        F.lead("_nb_first").over(by_bucket).alias("_nb_next_bucket"),
    )
    d = d.join(edges, [key, bucket])
    in_bucket = Window.partitionBy(key, bucket).orderBy(tick)
    if prev_col:
        d = d.withColumn(prev_col, F.coalesce(F.lag(tick).over(in_bucket), F.col("_nb_prev_bucket")))
    if next_col:
        d = d.withColumn(next_col, F.coalesce(F.lead(tick).over(in_bucket), F.col("_nb_next_bucket")))
    return d.drop(bucket, "_nb_prev_bucket", "_nb_next_bucket")


def with_flagged_neighbours(df: DataFrame, key: str, tick: str, flags: dict,
                            prev: bool = True, nxt: bool = True,
                            bucket_ticks: int = DEFAULT_BUCKET_TICKS) -> DataFrame:
    """For each named flag, add ``prev_<name>`` / ``next_<name>``: the previous / next tick
    of the same key among rows where the flag holds (null when there is none).

    One ordered pass serves every flag: running ``last(..., ignorenulls)`` frames in tick
    order (previous) and in reverse tick order (next), both linear in the rows.  ``df``
    must hold one row per (key, tick); ``flags`` maps names to boolean columns.
    """
    bucket = "_fb_bucket"
    d = df.withColumn(bucket, floor_div(F.col(tick), bucket_ticks))
    for name, cond in flags.items():
        d = d.withColumn(f"_f_{name}", F.when(cond, F.col(tick)))
    per_bucket = d.groupBy(key, bucket).agg(
        *[F.min(f"_f_{n}").alias(f"_first_{n}") for n in flags],
        *[F.max(f"_f_{n}").alias(f"_last_{n}") for n in flags])
    up = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    down = Window.partitionBy(key).orderBy(F.col(bucket).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    edge_cols = []
    for n in flags:
        if prev:
            edge_cols.append(F.last(f"_last_{n}", ignorenulls=True).over(up).alias(f"_pb_{n}"))
        if nxt:
            edge_cols.append(F.last(f"_first_{n}", ignorenulls=True).over(down).alias(f"_nb_{n}"))
    edges = per_bucket.select(key, bucket, *edge_cols)
    d = d.join(edges, [key, bucket])
    before = Window.partitionBy(key, bucket).orderBy(tick).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(key, bucket).orderBy(F.col(tick).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    out = []
    for n in flags:
        if prev:
            out.append(F.coalesce(F.last(f"_f_{n}", ignorenulls=True).over(before),
                                  F.col(f"_pb_{n}")).alias(f"prev_{n}"))
        if nxt:
            out.append(F.coalesce(F.last(f"_f_{n}", ignorenulls=True).over(after),
                                  F.col(f"_nb_{n}")).alias(f"next_{n}"))
    keep = [c for c in df.columns]
    return d.select(*keep, *out)


def with_recent_prev(df: DataFrame, key: str, tick: str, flags: dict, within: int,
                     bucket_ticks: int = DEFAULT_BUCKET_TICKS) -> DataFrame:
    """For each named flag, add ``prev_<name>``: the previous flagged tick of the same key
    when it lies at most ``within`` ticks back; otherwise the result is null or an older
    tick, which callers must treat alike (the event clock does: such a tick no longer
    overlaps the current row's window).

    Rows in the last ``within`` ticks of their bucket are copied into the next bucket as
    markers, so one window partitioned by (key, bucket) sees every neighbour that matters,
    with no per-bucket summary or join.  Adds ``within / bucket_ticks`` extra rows.
    """
    size = max(bucket_ticks, within + 1)
    t = F.col(tick)
    bucket = floor_div(t, size)
    near_end = (t - bucket * size) >= (size - within)
    copies = F.when(near_end, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    d = df.withColumn("_rp_marker", F.explode(copies)).withColumn(
        "_rp_bucket", bucket + F.col("_rp_marker").cast("long"))
    before = Window.partitionBy(key, "_rp_bucket").orderBy(tick).rowsBetween(
        Window.unboundedPreceding, -1)
    out = [F.last(F.when(cond, t), ignorenulls=True).over(before).alias(f"prev_{name}")
           for name, cond in flags.items()]
    return d.select(*df.columns, "_rp_marker", *out).filter(~F.col("_rp_marker")).drop("_rp_marker")


def arrival_spans(last_rows: DataFrame, window_ticks: int, key: str = "session_id",
                  tick: str = "a", last_tick: str = "last_t",
                  bucket_ticks: int = DEFAULT_BUCKET_TICKS) -> DataFrame:
    """Spans of the arrival clock from one row per (session, arrival tick).

    ``last_tick`` is the event tick of the session's last-arrived fresh row in arrival
    tick ``a``.  That row is the session's state for ticks ``a+1`` up to the next arrival
    tick of the session, and counts while ``T <= last_t + window``.  Empty spans (a later
    row in the same tick, or an old event time) are dropped.  Returns ``key, start, end``.
    """
    d = with_neighbour_ticks(last_rows.select(key, tick, last_tick), key, tick, bucket_ticks,
                             prev_col=None, next_col="_next")
    expiry = F.col(last_tick) + window_ticks
    end = F.least(expiry, F.coalesce(F.col("_next"), expiry))
    return (
        d.select(key, (F.col(tick) + 1).alias("start"), end.alias("end"))
        .filter(F.col("start") <= F.col("end"))
    )


def explode_spans(spans: DataFrame, key: str = "session_id", block_ticks: int = DEFAULT_BUCKET_TICKS) -> DataFrame:
    """One row per (tick, key) covered by a span: the detail behind a session count.

    A span is cut into blocks first, so that a request dated years ahead makes no array of all its seconds.
    """
    block = F.col("block") * block_ticks
    blocks = spans.filter(F.col("start") <= F.col("end")).select(key, "start", "end", F.explode(F.sequence(
        floor_div(F.col("start"), block_ticks), floor_div(F.col("end"), block_ticks))).alias("block"))
    return blocks.select(F.explode(F.sequence(
        F.greatest("start", block), F.least("end", block + block_ticks - 1))).alias("tick"), key)
