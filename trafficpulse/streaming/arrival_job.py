"""The streaming stats job: the topic in, per-second metrics on the arrival clock out.

Structured Streaming reads the topic (Kafka, or stored records as a file stream).  Its state store
drops redelivered copies, and every micro-batch of new records goes to
:meth:`ArrivalStreamJob.process_batch`:

1. Parse; rejects go to the quarantine folder and accepted rows to the request log, both written
   per batch id (a replayed batch overwrites its own output).
2. Collapse the new rows to one row per (session, arrival tick) (counts, and the last fresh and
   last fresh error row with their arrival order) and add them to the session log, which is
   partitioned by arrival hour.
3. Recompute the seconds the new rows can change with the batch replay functions, from the part of
   the session log that counts in them, and write them as this batch's run of each output folder.
   For records in time that part is what arrived in the last timeout; for a late record it is the
   hours around its arrival.  Every stats row carries all four metrics.

Readers of an output folder see, per second, the rows of the latest batch that covered it,
which equals one uninterrupted run in whatever order the records reach the job.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from trafficpulse.config import METRICS, MetricsConfig
from trafficpulse.functions.timecols import floor_div, micros
from trafficpulse.operators import ingest, metrics
from trafficpulse.operators.ingest import RECORD_KEY
from trafficpulse.plans.arrival_stats import stats_from_session_ticks
from trafficpulse.schema import PARSED_RECORDS, STATS
from trafficpulse.sources.clock import wall_clock
from trafficpulse.streaming.deliveries import first_deliveries
from trafficpulse.streaming.tick_folder import TickFolder

# Last second written, last arrival second, last heartbeat, first arrival second that still counts
# after the last one, and by how many seconds a request was dated ahead of its arrival at most.
PROGRESS = StructType([StructField(n, LongType()) for n in ("hi", "max_a", "beat", "live_from", "ahead")])
# Topic partition that marks the rows of a clock (real partitions are never negative).
HEARTBEAT_PARTITION = -1

Keep = Callable[[DataFrame], DataFrame]


def at_once(*actions: Callable[[], object]) -> list:
    """Run independent Spark actions side by side; their results in order, or the first error.

    A micro-batch has little data and many small writes, which would otherwise wait in line.
    """
    session = SparkSession.active()
    with ThreadPoolExecutor(len(actions)) as pool:
        return [f.result() for f in [pool.submit(inheritable_thread_target(session)(a)) for a in actions]]


@dataclass
class ArrivalStreamJob:
    """Paths and parameters of one streaming stats job.

    root: folder that holds the job's checkpoint, logs and output folders.
    changes_only: write a second again only if one of its values has changed.  Each micro-batch then
        reads the stats of the seconds it recomputes.
    upsert: called with each batch's stats rows to replace them in a database as well, e.g.
        :func:`trafficpulse.sources.sinks.upsert_dbapi` with its connection bound.
    """

    root: str
    cfg: MetricsConfig = field(default_factory=MetricsConfig)
    changes_only: bool = False
    upsert: Callable[[DataFrame], None] | None = None

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def stats(self) -> TickFolder:
        return TickFolder(self.path("stats"), STATS)

    # ------------------------------------------------------------ stream wiring

    def with_heartbeat(self, records: DataFrame, clock: DataFrame | None = None) -> DataFrame:
        """Union a clock's rows (partition -1, no text) into a stream of records.

        A micro-batch that holds one writes rows through that second even when no record arrived, as
        a live job reports idle seconds.  The clock is the time of day unless another is given, as for
        a replay, whose records arrived long ago.
        """
        clock = wall_clock(records.sparkSession) if clock is None else clock
        return records.unionByName(clock.select(
            F.lit(HEARTBEAT_PARTITION).cast("int").alias("topic_partition"),
            F.unix_seconds("timestamp").alias("msg_offset"),
            F.col("timestamp").alias("arrival_ts"),
            F.lit(None).cast("string").alias("value")))

    def start(self, records: DataFrame, available_now: bool = True, processing_time: str | None = None):
        writer = (
            first_deliveries(records).writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.path("_checkpoint"))
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime=processing_time or "1 second")
        return writer.start()

    def run_available(self, records: DataFrame) -> None:
        """Process everything available now and stop."""
        q = self.start(records, available_now=True)
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()

    # ------------------------------------------------------------ one micro-batch

    def _batch(self, name: str, batch_id: int) -> str:
        return f"{self.path(name)}/batch={int(batch_id):012d}"

    def _progress(self, spark: SparkSession, batch_id: int) -> dict:
        """How far the job was after a micro-batch (every one notes it)."""
        if batch_id < 0:
            return dict.fromkeys(PROGRESS.fieldNames())
        return spark.read.schema(PROGRESS).parquet(self._batch("progress", batch_id)).first().asDict()

    def session_log(self, spark: SparkSession, first: int, last: int) -> DataFrame:
        """Rows of the session log that arrived in ticks ``first`` to ``last``; reads only their hours."""
        hours = [t * self.cfg.tick_seconds // 3600 for t in (first, last)]
        log = spark.read.parquet(self.path("session_log"))
        return log.filter(F.col("hour").between(*hours) & F.col("a").between(first, last))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        kept: list[DataFrame] = []

        def keep(df: DataFrame) -> DataFrame:
            kept.append(df.persist())
            return kept[-1]

        try:
            self._process(batch, batch_id, keep)
        finally:
            for df in kept:
                df.unpersist()

    def _process(self, batch: DataFrame, batch_id: int, keep: Keep) -> None:
        """Every table that is read twice is cached for this batch only; all of them start from
        the batch and from files, so a lost executor costs a short recomputation."""
        spark = batch.sparkSession
        cfg, latest = self.cfg, lambda *ticks: max((t for t in ticks if t is not None), default=None)
        is_beat = F.col("topic_partition") == HEARTBEAT_PARTITION
        # A clock's rows have no text, so they come out among the rejects.
        new, rejects = ingest.split_records(batch, keep)
        ticks = keep(metrics.arrival_session_ticks(new, RECORD_KEY, cfg))
        dated = F.greatest("last_t", "last_err_t") - F.col("a")
        hour = F.floor(F.col("a") * cfg.tick_seconds / 3600)
        got, beats, before, *_ = at_once(
            lambda: ticks.agg(F.min("a").alias("lo"), F.max("a").alias("max_a"), F.max(dated).alias("ahead")).first(),
            lambda: rejects.filter(is_beat).agg(F.max(floor_div(micros("arrival_ts"), cfg.tick_us)).alias("beat")).first(),
            lambda: self._progress(spark, batch_id - 1),
            lambda: rejects.filter(~is_beat).write.mode("overwrite").parquet(self._batch("rejects", batch_id)),
            lambda: new.write.mode("overwrite").parquet(self._batch("requests", batch_id)),
            # In order of arrival, so that a task writes few hours, and an hour has few files.
            lambda: ticks.withColumns({"hour": hour, "batch": F.lit(batch_id)}).repartitionByRange("a", "session_id")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour", "batch")
            .parquet(self.path("session_log")))

        now = {n: latest(got[n], before[n]) for n in ("max_a", "ahead")} | {
            "beat": latest(beats["beat"], before["beat"]), "hi": before["hi"], "live_from": before["live_from"]}
        writes = []
        if now["max_a"] is not None and (got["lo"] is not None or latest(now["beat"], before["hi"]) != before["hi"]):
            first, last, through = self._reach(got["lo"], got["max_a"], before, now)
            rows = ticks
            if before["max_a"] is not None:
                # Only ticks that earlier batches reached can have rows of both.
                shared = F.col("a") <= before["max_a"]
                earlier = self.session_log(spark, first, last).filter(F.col("batch") < batch_id).drop("hour", "batch")
                rows = ticks.filter(~shared).unionByName(
                    keep(metrics.merge_session_ticks(earlier, ticks.filter(shared))))
            lo = min(t + 1 for t in (got["lo"], before["hi"]) if t is not None)
            hi, writes = self._outputs(spark, rows, lo, before["hi"], batch_id, now["beat"], through, keep)
            now["hi"] = latest(hi, before["hi"])
            if through is None:
                now["live_from"] = self._live_from(rows, now["max_a"])
        noted = spark.range(1, numPartitions=1).select(
            *[F.lit(now[f.name]).cast(f.dataType).alias(f.name) for f in PROGRESS.fields])
        at_once(*writes)
        noted.write.mode("overwrite").parquet(self._batch("progress", batch_id))

    def _reach(self, lo: int | None, hi: int | None, before: dict, now: dict) -> tuple[int, int, int | None]:
        """The first and last arrival tick that count in the seconds to recompute, for new rows that
        arrived in ticks ``lo`` to ``hi``; and the last of these seconds, if later ones stay as they are.

        A request counts for the timeout after its own time, which is at most ``ahead`` after its
        arrival.
        """
        live = [t for t in (before["live_from"], before["max_a"], lo) if t is not None]
        if lo is None or before["max_a"] is None or lo >= before["max_a"]:
            return min(live), now["max_a"], None
        span = self.cfg.window_ticks + max(now["ahead"] or 0, 0) + 1
        if hi + span < min(before["hi"] or 0, before["max_a"]):
            return lo - span, hi + span, hi + span
        return min(lo - span, *live), now["max_a"], None

    def _live_from(self, rows: DataFrame, max_a: int) -> int | None:
        """The first arrival tick of a request that keeps its session active after tick ``max_a``."""
        lasts = ("last_t", "last_err_t")
        at = {c: F.when(F.col(c).isNotNull(), F.col("a")) for c in lasts}
        state = rows.groupBy("session_id").agg(
            *[F.max(at[c]).alias(f"{c}_a") for c in lasts], *[F.max_by(c, at[c]).alias(c) for c in lasts])
        active = [F.min(F.when(F.col(c) + self.cfg.window_ticks > max_a, F.col(f"{c}_a"))) for c in lasts]
        return state.agg(F.least(*active)).first()[0]

    def _outputs(self, spark: SparkSession, rows: DataFrame, lo: int, written: int | None, batch_id: int,
                 beat: int | None, through: int | None, keep: Keep) -> tuple[int | None, list[Callable[[], None]]]:
        """The last second to report, and the writes of the seconds from ``lo`` on; those through
        ``written`` replace earlier rows even where nothing is left to report.  With ``through``, later
        seconds are left alone."""
        cfg = self.cfg
        tick = floor_div(micros("ts"), cfg.tick_us)
        stats = stats_from_session_ticks(spark, rows, cfg, first_tick=lo, through_tick=through or beat, keep=keep)
        stats = keep(stats if through is None else stats.filter(tick <= through))
        last = stats.agg(F.max(tick).alias("hi")).first()["hi"]
        end = through or max(t for t in (last, written, lo - 1) if t is not None)
        covered = spark.range(lo, end + 1, numPartitions=1).select(
            F.timestamp_seconds(F.col("id") * cfg.tick_seconds).alias("ts"))
        if self.changes_only and written is not None:
            stats, covered = self.stats.changes(stats, covered, batch_id, keep)
        writes = [lambda: self.stats.write(stats, covered, batch_id)]
        if self.upsert is not None:
            dense = covered.join(stats, "ts", "left").fillna(0, list(METRICS))
            writes.append(lambda: self.upsert(dense))
        return last, writes

    # ------------------------------------------------------------ outputs

    def read_stats(self, spark: SparkSession) -> DataFrame:
        return self.stats.read(spark)

    def read_rejects(self, spark: SparkSession) -> DataFrame:
        from trafficpulse.schema import REJECTS
        return spark.read.schema(REJECTS).parquet(self.path("rejects"))

    def read_requests(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(PARSED_RECORDS).parquet(self.path("requests"))


def run_stats_job(spark: SparkSession, root: str, bootstrap_servers: str | None = None,
                  topic: str = "webLog", group_id: str = "group_1", tick_seconds: int = 1,
                  timeout_seconds: int = 30, url_prefix: str = "/sub", min_error_status: int = 400,
                  records: DataFrame | None = None, heartbeat: bool = True,
                  processing_time: str = "1 second", available_now: bool = False,
                  upsert: Callable[[DataFrame], None] | None = None):
    """Start the live stats job: the topic from the earliest offset into the stats folder
    under ``root``, one row per second with all four metrics, checkpointed under ``root``.

    ``upsert`` also replaces the rows in a database.  With ``available_now`` the job stops once
    it has caught up.

    ``records`` replaces the Kafka source (any stream with the record schema).  Returns
    the running query; a restart with the same ``root`` resumes from its checkpoint.
    """
    from trafficpulse.sources.topic import kafka_records
    cfg = MetricsConfig(tick_seconds=tick_seconds, timeout_seconds=timeout_seconds,
                        url_prefix=url_prefix, min_error_status=min_error_status)
    job = ArrivalStreamJob(root, cfg=cfg, upsert=upsert)
    if records is None:
        if not bootstrap_servers:
            raise ValueError("give bootstrap_servers or a records stream")
        records = kafka_records(spark, bootstrap_servers, topic, group_id)
    if heartbeat:
        records = job.with_heartbeat(records)
    return job.start(records, available_now=available_now, processing_time=processing_time)
