"""Clocks for streams: they let time go on when no record arrives.

A clock is a stream with a column ``timestamp``.  Joined to a stream of records, it lets a job report
idle seconds, and close the last windows of a topic that has gone quiet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_BEGINNING = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
_END = dt.datetime(9999, 1, 1, tzinfo=dt.timezone.utc)


def wall_clock(spark: SparkSession) -> DataFrame:
    """The time of day, once a second; for live streams."""
    return spark.readStream.format("rate").option("rowsPerSecond", 1).load().select("timestamp")


class ReplayClock:
    """A clock that shows the times it is set to; for replays of stored records.

    The times are kept in ``folder``, so that a replay gives the same rows whenever it runs.
    """

    def __init__(self, spark: SparkSession, folder: str, at: dt.datetime = _BEGINNING):
        self.spark, self.folder = spark, folder
        self.set(at)

    def set(self, at: dt.datetime) -> None:
        micros = int(at.timestamp()) * 1_000_000 + at.microsecond
        self.spark.range(1, numPartitions=1).select(F.timestamp_micros(F.lit(micros)).alias("timestamp")).write.mode(
            "append").parquet(self.folder)

    def end(self) -> None:
        """No record comes any more: every window can close."""
        self.set(_END)

    def stream(self) -> DataFrame:
        return self.spark.readStream.schema("timestamp timestamp").parquet(self.folder)
