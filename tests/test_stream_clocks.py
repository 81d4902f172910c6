"""Seconds that are written once, only when they change, or although nothing arrives."""

import datetime as dt
import os

from pyspark.sql import functions as F
from trafficpulse.operators import spans
from trafficpulse.schema import LOG_RECORDS


def append(spark, folder, rows):
    spark.createDataFrame(rows, LOG_RECORDS).coalesce(1).write.mode("append").parquet(folder)


def test_long_spans_are_listed_in_blocks(spark):
    rows = spark.createDataFrame([("far", -5, 20_000), ("one", 7, 7), ("none", 8, 7)], "session_id string, start bigint, end bigint")
    got = spans.explode_spans(rows, block_ticks=100).groupBy("session_id").agg(
        F.count("tick"), F.count_distinct("tick"), F.min("tick"), F.max("tick"))
    assert sorted(map(tuple, got.collect())) == [("far", 20_006, 20_006, -5, 20_000), ("one", 1, 1, 7, 7)]
