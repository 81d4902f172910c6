"""Ingestion, quarantine, deduplication and export of access-log records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficpulse.functions import lines
from trafficpulse.operators import ingest
from trafficpulse.operators.filters import (
    distinct_by,
    error_requests as _errors,
    fresh_requests as _fresh,
    on_time_requests as _on_time,
    section_requests as _section,
)
from trafficpulse.session import scratch_path
from trafficpulse.sources import tables
from trafficpulse.sources.request_table import RequestTable


# ------------------------------------------------------------ DataFrame level

def export_frame(requests: DataFrame, key_cols=("seq",)) -> DataFrame:
    """One access-log line per distinct request, in the exact form the parser reads.

    Requests whose text fields are empty or hold a space, or with no status, cannot be
    written as seven tokens and are left out.
    """
    c = F.col
    ok = lines.exportable(c("ip_addr"), c("method"), c("url"), c("response_code"),
                          c("session_id"), c("ts"))
    line = lines.format_line(c("ip_addr"), c("ts"), c("method"), c("url"),
                             c("response_code"), c("response_time"), c("session_id"))
    return distinct_by(requests, key_cols).filter(ok).select(*key_cols, line.alias("value"))


def roundtrip_frame(requests: DataFrame) -> DataFrame:
    """Exported lines read back through the parser (rejected lines are dropped)."""
    exported = export_frame(requests)
    accepted = exported.filter(lines.reject_reason(F.col("value")).isNull())
    return accepted.select("seq", *lines.request_fields(F.col("value")))


# ------------------------------------------------------------ (spark, data_dir) jobs

def ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed request table of the distinct accepted topic records, and the quarantine of
    the others; returns the requests."""
    return RequestTable(scratch_path(spark, "requests")).write(tables.log_records(spark, data_dir)).requests(spark)


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine of distinct topic records the parser rejects, with the first reason."""
    rejects, path = ingest.ingest_rejects(tables.log_records(spark, data_dir)), scratch_path(spark, "rejects")
    rejects.write.parquet(path)
    return spark.read.schema(rejects.schema).parquet(path)


def dedupe_redelivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records with redelivered copies removed."""
    return ingest.dedupe_records(tables.log_records(spark, data_dir))


def reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records per arrival hour and reason, to watch log quality."""
    return ingest.reject_counts(tables.log_records(spark, data_dir))


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access-log lines of the archived requests, in the form the parser reads."""
    return export_frame(tables.request_archive(spark, data_dir))


def export_ingest_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported lines read back through the parser, to check the round trip."""
    return roundtrip_frame(tables.request_archive(spark, data_dir))


def sub_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests to the /sub section (case-sensitive prefix)."""
    return distinct_by(_section(tables.request_archive(spark, data_dir)), ["seq"])


def error_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests answered with status 400 or more."""
    return distinct_by(_errors(tables.request_archive(spark, data_dir)), ["seq"])


def fresh_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests at most 30 s old on arrival (future-dated ones pass)."""
    return distinct_by(_fresh(tables.request_archive(spark, data_dir)), ["seq"])


def on_time_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose event time lies in the second they arrive in."""
    return distinct_by(_on_time(tables.request_archive(spark, data_dir)), ["seq"])
