"""Sinks of the stats table and of access-log lines.

* :class:`StatsFolder` keeps the stats as a Parquet folder keyed by second, where new rows
  replace earlier ones of the same seconds.
* :func:`upsert_dbapi` replaces whole rows of a relational ``stats`` table, writing from
  every partition in batches (200 rows or 200 ms) with up to 5 retries per batch, through
  any DB-API 2 connection factory (MySQL, PostgreSQL, SQLite, ...).
* :func:`publish_lines` writes lines as keyless records to a Kafka topic or as a
  line-per-row text folder.
"""

from __future__ import annotations

import importlib
import time
from collections.abc import Callable, Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from trafficpulse.config import DB_BATCH_INTERVAL_MS, DB_BATCH_ROWS, DB_MAX_RETRIES, METRICS
from trafficpulse.functions.timecols import tick_index, utc_text
from trafficpulse.schema import STATS

STATS_BY_HOUR = StructType([*STATS.fields, StructField("hour", LongType())])


class StatsFolder:
    """A stats table kept as Parquet, with one sub-folder per hour and one row per second.

    An upsert replaces whole rows by second, and rewrites only the hours it has rows for, so the
    table's files grow with its hours and not with its upserts.  Each hour is replaced at once;
    after a failure between two hours, the same upsert again completes it.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _rows(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(STATS_BY_HOUR).parquet(self.root)

    def upsert(self, rows: DataFrame) -> None:
        """Put rows into the table, in place of those of the same seconds."""
        spark = rows.sparkSession
        merged = (rows.select(*STATS.fieldNames()).dropDuplicates(["ts"])
                  .withColumn("hour", tick_index("ts", 3_600_000_000)).checkpoint())
        try:
            held = self._rows(spark)
        except AnalysisException as problem:
            if problem.getCondition() != "PATH_NOT_FOUND":
                raise
        else:
            kept = held.join(merged.select("hour").distinct(), "hour", "left_semi").join(merged.select("ts"), "ts", "left_anti")
            # Written down first, as its hours are about to be replaced.
            merged = merged.unionByName(kept).checkpoint()
        (merged.repartition("hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("hour").parquet(self.root))

    def read(self, spark: SparkSession) -> DataFrame:
        return self._rows(spark).select(*STATS.fieldNames())


# ---------------------------------------------------------------- relational table

UPSERT_STATEMENTS = {
    # MySQL: REPLACE deletes the row with the same key and inserts the new one.
    "mysql": ("REPLACE INTO {table} (ts, active_session, sub_per_second, request_per_second, "
              "error_per_second) VALUES (%s, %s, %s, %s, %s)"),
    "sqlite": ("INSERT OR REPLACE INTO {table} (ts, active_session, sub_per_second, "
               "request_per_second, error_per_second) VALUES (?, ?, ?, ?, ?)"),
    "postgres": ("INSERT INTO {table} (ts, active_session, sub_per_second, request_per_second, "
                 "error_per_second) VALUES (%s, %s, %s, %s, %s) ON CONFLICT (ts) DO UPDATE SET "
                 "active_session = EXCLUDED.active_session, sub_per_second = EXCLUDED.sub_per_second, "
                 "request_per_second = EXCLUDED.request_per_second, "
                 "error_per_second = EXCLUDED.error_per_second"),
}


def open_connection(driver: str, **options):
    """A connection from any DB-API module, e.g. ``pymysql`` with host, user and password.

    Bind the arguments with ``functools.partial`` to get a factory that executors can call.
    """
    return importlib.import_module(driver).connect(**options)


def _flush(conn, statement: str, batch: list, max_retries: int) -> None:
    for attempt in range(max_retries + 1):
        try:
            cur = conn.cursor()
            cur.executemany(statement, batch)
            conn.commit()
            return
        except Exception:
            try:
                conn.rollback()
            except Exception:
                pass
            if attempt == max_retries:
                raise
            time.sleep(min(1.0, 0.05 * 2 ** attempt))


def _partition_writer(connect: Callable, statement: str, batch_rows: int, interval_ms: int,
                      max_retries: int, columns: Sequence[str]):
    def write(rows: Iterable) -> None:
        conn = connect()
        try:
            batch: list = []
            started = time.monotonic()
            for row in rows:
                if not batch:
                    started = time.monotonic()
                batch.append(tuple(row[c] for c in columns))
                waited_ms = (time.monotonic() - started) * 1000
                if len(batch) >= batch_rows or waited_ms >= interval_ms:
                    _flush(conn, statement, batch, max_retries)
                    batch = []
            if batch:
                _flush(conn, statement, batch, max_retries)
        finally:
            conn.close()
    return write


def upsert_dbapi(rows: DataFrame, connect: Callable[[], object], dialect: str = "mysql",
                 table: str = "stats", batch_rows: int = DB_BATCH_ROWS,
                 batch_interval_ms: int = DB_BATCH_INTERVAL_MS,
                 max_retries: int = DB_MAX_RETRIES) -> None:
    """Replace whole rows of ``table`` keyed by ``ts`` from every partition of ``rows``.

    ``connect`` opens a DB-API connection on an executor (it must be picklable, e.g. a
    module-level function or ``functools.partial``); URL, user and password are whatever
    the caller binds into it.  A batch is flushed at ``batch_rows`` rows or after
    ``batch_interval_ms``, and retried up to ``max_retries`` times; the statement replaces
    rows by key, so a retried batch leaves the same rows as one successful attempt.
    """
    statement = UPSERT_STATEMENTS[dialect].format(table=table)
    columns = STATS.fieldNames()
    # Seconds are bound as UTC text, formatted on the JVM side in any session time zone.
    rows = rows.withColumn("ts", utc_text(F.col("ts"), 6, " "))
    rows.select(*columns).foreachPartition(
        _partition_writer(connect, statement, batch_rows, batch_interval_ms, max_retries, columns))


def read_dbapi_stats(spark: SparkSession, connect: Callable[[], object], lo_epoch: int,
                     hi_epoch: int, num_partitions: int = 8, table: str = "stats",
                     param: str = "?") -> DataFrame:
    """Read the stats table in ``num_partitions`` slices of ``ts`` (like a partitioned JDBC
    read), one query per task; ``lo_epoch``/``hi_epoch`` bound ts in epoch seconds."""
    step = max(1, -(-(hi_epoch - lo_epoch + 1) // num_partitions))
    query = (f"SELECT ts, active_session, sub_per_second, request_per_second, error_per_second "
             f"FROM {table} WHERE ts >= {param} AND ts < {param}")

    def read_slices(batches):
        import datetime as _dt

        import pandas as pd
        conn = connect()
        try:
            for pdf in batches:
                for i in pdf["id"]:
                    lo = lo_epoch + int(i) * step
                    bounds = [
                        _dt.datetime.fromtimestamp(x, _dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
                        for x in (lo, lo + step)]
                    cur = conn.cursor()
                    cur.execute(query, bounds)
                    got = cur.fetchall()
                    out = pd.DataFrame(got, columns=STATS.fieldNames())
                    out["ts"] = pd.to_datetime(out["ts"], utc=True)
                    for m in METRICS:
                        out[m] = out[m].astype("Int64")
                    yield out
        finally:
            conn.close()

    return spark.range(0, num_partitions, numPartitions=num_partitions).mapInPandas(read_slices, STATS)


# ---------------------------------------------------------------- access-log lines

def publish_lines(lines: DataFrame, topic: str | None = None, bootstrap_servers: str | None = None,
                  text_path: str | None = None, kafka_options: dict | None = None) -> None:
    """Write a ``value`` column as keyless records to ``topic``, or as a text folder.

    Appends: republishing the same input publishes the same lines again.
    """
    values = lines.select("value")
    if text_path is not None:
        values.write.mode("append").option("lineSep", "\n").text(text_path)
        return
    if not (topic and bootstrap_servers):
        raise ValueError("give text_path, or topic and bootstrap_servers")
    writer = (values.write.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic))
    for k, v in (kafka_options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path)
