"""The typed request table: Parquet partitioned by event hour, with its quarantine beside it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from trafficpulse.functions import lines
from trafficpulse.functions.timecols import floor_div, micros
from trafficpulse.operators.ingest import RECORD_KEY, with_reject_reason
from trafficpulse.schema import PARSED_RECORDS, REJECTS

HOUR_US = 3_600_000_000
_HOUR = StructField("hour", LongType())


class RequestTable:
    """Requests parsed from topic records, in one folder per event hour.

    One pass over the records writes ``<root>/verdict=accepted/hour=<hours since 1970>`` and
    ``<root>/verdict=rejected``.  A reader of some hours opens only their folders.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def write(self, records: DataFrame, files_per_hour: int = 4) -> RequestTable:
        """Parse the distinct records and write them, in place of what the table held of their hours.

        Copies of a record have the same text and so the same hour: the shuffle that lays the
        hours out also brings copies together.  ``files_per_hour`` tasks share an hour.
        """
        tagged = with_reject_reason(records)
        accepted = F.col("reject_reason").isNull()
        request = F.struct(*lines.request_fields(F.col("value")))
        rows = (tagged.select(*RECORD_KEY, "arrival_ts", F.when(accepted, request).alias("request"),
                              F.when(~accepted, F.col("value")).alias("value"), "reject_reason",
                              F.when(accepted, F.lit("accepted")).otherwise(F.lit("rejected")).alias("verdict"))
                .select(*RECORD_KEY, "arrival_ts", "request.*", "value", "reject_reason", "verdict",
                        F.coalesce(floor_div(micros("request.ts"), HOUR_US), F.lit(0)).alias("hour"))
                .withColumn("share", F.pmod(F.xxhash64(*RECORD_KEY), F.lit(files_per_hour))))
        layout = ["verdict", "hour", "share"]
        (rows.repartition(*layout).dropDuplicates([*layout, *RECORD_KEY]).drop("share")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("verdict", "hour").parquet(self.root))
        return self

    def _read(self, spark: SparkSession, verdict: str, schema: StructType) -> DataFrame:
        known = StructType([*schema.fields, StructField("verdict", PARSED_RECORDS["url"].dataType), _HOUR])
        return spark.read.schema(known).parquet(self.root).where(F.col("verdict") == verdict)

    def requests(self, spark: SparkSession, start_us: int | None = None, end_us: int | None = None) -> DataFrame:
        """Requests with event times in ``[start_us, end_us)``, microseconds since 1970; else all."""
        rows = self._read(spark, "accepted", PARSED_RECORDS)
        if start_us is not None:
            rows = rows.where((F.col("hour") >= start_us // HOUR_US) & (micros("ts") >= start_us))
        if end_us is not None:
            rows = rows.where((F.col("hour") <= (end_us - 1) // HOUR_US) & (micros("ts") < end_us))
        return rows.select(*PARSED_RECORDS.fieldNames())

    def rejects(self, spark: SparkSession) -> DataFrame:
        """Records that the parser can't accept, each with the first reason."""
        return self._read(spark, "rejected", REJECTS).select(*REJECTS.fieldNames())

    def first_event_us(self, spark: SparkSession) -> int | None:
        """The earliest event time; only the folder of the first hour is read for it."""
        rows = self._read(spark, "accepted", PARSED_RECORDS)
        hour = rows.agg(F.min("hour").alias("hour")).first()["hour"]
        return None if hour is None else rows.where(F.col("hour") == hour).agg(F.min(micros("ts")).alias("us")).first()["us"]
