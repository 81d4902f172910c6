"""Upkeep of the archive of parsed requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from trafficpulse.functions.timecols import floor_div, micros
from trafficpulse.operators.ingest import RECORD_KEY
from trafficpulse.schema import LOG_RECORDS, REQUESTS
from trafficpulse.session import scratch_path
from trafficpulse.sources import tables
from trafficpulse.sources.request_table import RequestTable

_POSITION = [LOG_RECORDS[c] for c in RECORD_KEY]
_ARCHIVE = StructType([*REQUESTS.fields, *_POSITION])


def number_rows(rows: DataFrame, after: int, time_col: str, *ties: str) -> DataFrame:
    """Add ``seq``: ``after`` + 1, + 2 and so on in the order of a time and then of ``ties``.

    Rows are ranked within their second.  The counts of earlier seconds are summed up within
    each hour, and the counts of earlier hours over the few hours there are.
    """
    rows = rows.withColumn("second", floor_div(micros(time_col), 1_000_000))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    seconds = rows.groupBy("second").agg(F.count("*").alias("n")).withColumn("hour", floor_div(F.col("second"), 3600))
    hours = (seconds.groupBy("hour").agg(F.sum("n").alias("n"))
             .select("hour", F.coalesce(F.sum("n").over(before(Window.orderBy("hour"))), F.lit(0)).alias("hours_before")))
    starts = (seconds.withColumn("n", F.coalesce(F.sum("n").over(before(Window.partitionBy("hour").orderBy("second"))), F.lit(0)))
              .join(hours, "hour").select("second", (F.col("n") + F.col("hours_before") + after).alias("start")))
    rank = F.row_number().over(Window.partitionBy("second").orderBy(time_col, *ties))
    return rows.withColumn("rank", rank).join(starts, "second").withColumn("seq", F.col("start") + F.col("rank")).drop("second", "rank", "start")


class RequestArchive:
    """An archive folder that remembers which topic record each of its requests came from."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _rows(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(_ARCHIVE).parquet(self.root)

    def read(self, spark: SparkSession) -> DataFrame:
        """The archived requests, one row per seq."""
        return self._rows(spark).select(*REQUESTS.fieldNames())

    def start_with(self, requests: DataFrame) -> RequestArchive:
        """Fill a new archive with requests whose topic records aren't known."""
        (requests.dropDuplicates(["seq"]).select(*REQUESTS.fieldNames())
         .withColumns({f.name: F.lit(None).cast(f.dataType) for f in _POSITION}).write.parquet(self.root))
        return self

    def missing(self, requests: DataFrame) -> DataFrame:
        """Those of the requests that the archive doesn't hold yet, known by topic partition and offset.

        Offsets past the last one that the archive has of their partition are new.  Only the others are
        compared with it, so a topic that goes on isn't shuffled.
        """
        held = self._rows(requests.sparkSession).where(F.col("msg_offset").isNotNull()).select(*RECORD_KEY)
        ends = held.groupBy("topic_partition").agg(F.max("msg_offset").alias("end"))
        placed = requests.join(F.broadcast(ends), "topic_partition", "left")
        earlier = F.coalesce(F.col("msg_offset") <= F.col("end"), F.lit(False))
        return placed.where(~earlier).unionByName(placed.where(earlier).join(held, list(RECORD_KEY), "left_anti")).drop("end")

    def append(self, requests: DataFrame) -> None:
        """Add parsed requests that the archive doesn't hold yet, numbered on in order of arrival.

        A rerun adds nothing.
        """
        after = self._rows(requests.sparkSession).agg(F.coalesce(F.max("seq"), F.lit(0)).alias("seq")).first()["seq"]
        new = number_rows(self.missing(requests), after, "arrival_ts", *RECORD_KEY)
        new.select(*_ARCHIVE.fieldNames()).write.mode("append").parquet(self.root)


# ------------------------------------------------------------ (spark, data_dir) jobs

def archive_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request archive, brought up to date from the log topic; rejected records go to a quarantine."""
    parsed = RequestTable(scratch_path(spark, "requests")).write(tables.log_records(spark, data_dir))
    archive = RequestArchive(scratch_path(spark, "archive")).start_with(tables.request_archive(spark, data_dir))
    archive.append(parsed.requests(spark))
    return archive.read(spark)
