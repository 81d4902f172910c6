"""Per-second stats on the event clock from a stream, each second emitted once.

Requests get a watermark on their event time.  Time is cut into blocks as long as the timeout, so the
timeout before any second is the end of one block and the beginning of the next.  Whether a session is
active in a second of a block then follows from two times: its last request in the block before, and its
first in the block itself.  The state holds these two per session and block, and the same for requests
with an error, however long the timeout is and however busy the session.

The seconds of a block are emitted once, in append mode, when the watermark passes the block's end, and
its state is dropped.  Rows later than that are not counted, as in any watermarked stream; the query's
progress reports their number as ``numRowsDroppedByWatermark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficpulse.config import MetricsConfig
from trafficpulse.functions.timecols import floor_div, micros, tick_index, tick_to_ts
from trafficpulse.operators import ingest
from trafficpulse.operators.filters import is_error, is_section
from trafficpulse.streaming.deliveries import first_deliveries
from trafficpulse.streaming.second_counts import with_clock


def event_window_stats(records: DataFrame, clock: DataFrame | None = None, cfg: MetricsConfig = MetricsConfig(),
                       delay: str = "45 minutes") -> DataFrame:
    """Streaming frame of stats rows (as wired) labelled with each window's end.

    A request counts if it arrives up to ``delay`` after later ones.  A ``clock`` closes windows that no
    later request would.
    """
    n, block = cfg.window_ticks, cfg.timeout_seconds
    requests = with_clock(ingest.parse_records(first_deliveries(records)), clock, "ts").withWatermark("ts", delay)
    # A request to the section also counts in its own second, whatever its session.
    session, second = F.struct("session_id", F.lit(None).cast("long").alias("k")), F.struct(F.lit(None).cast("string").alias("session_id"), "k")
    counted = requests.withColumn("k", tick_index("ts", cfg.tick_us)).withColumn("of", F.explode(
        F.when(is_section(F.col("url"), cfg.url_prefix), F.array(session, second)).otherwise(F.array(session))))
    in_blocks = counted.select(
        F.window("ts", f"{2 * block} seconds", f"{block} seconds").alias("blocks"), "of", "k",
        F.col("topic_partition").isNotNull().alias("is_request"),                   # a clock's row has none
        is_error(F.col("response_code"), cfg.min_error_status).alias("is_err"))
    start = floor_div(micros("blocks.end"), cfg.tick_us) - n                        # of the second block
    before, within = F.col("is_request") & (F.col("k") < start), F.col("is_request") & (F.col("k") >= start)
    per_session = in_blocks.groupBy("blocks", "of").agg(
        F.max(F.when(before, F.col("k"))).alias("last"), F.min(F.when(within, F.col("k"))).alias("first"),
        F.max(F.when(before & F.col("is_err"), F.col("k"))).alias("last_err"),
        F.min(F.when(within & F.col("is_err"), F.col("k"))).alias("first_err"),
        F.count_if(within).alias("n"))
    active = lambda t, last, first: F.coalesce(t <= F.col(last) + n, F.lit(False)) | F.coalesce(t > F.col(first), F.lit(False))
    row = lambda t, sessions, errors, n_sub: F.struct(t.alias("tick"), sessions.alias("sessions"), errors.alias("errors"), n_sub.alias("n_sub"))
    none = F.lit(0).cast("long")
    rows = F.when(F.col("of.k").isNull(), F.transform(
        F.filter(F.sequence(start + 1, start + n), lambda t: active(t, "last", "first")),
        lambda t: row(t, F.lit(1).cast("long"), active(t, "last_err", "first_err").cast("long"), none),
    )).when(F.col("n") > 0, F.array(row(F.col("of.k") + 1, none, none, F.col("n"))))
    per_second = per_session.select("blocks", F.explode(rows).alias("row")).groupBy("blocks", "row.tick").agg(
        F.sum("row.sessions").alias("active_session"), F.sum("row.n_sub").alias("sub_per_second"),
        F.sum("row.sessions").alias("request_per_second"), F.sum("row.errors").alias("error_per_second"))
    return per_second.select(tick_to_ts("tick", cfg.tick_seconds).alias("ts"), "active_session", "sub_per_second",
                             "request_per_second", "error_per_second")
