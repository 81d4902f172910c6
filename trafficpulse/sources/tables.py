"""Stored tables, read with explicit schemas (no inference, columns pruned by Catalyst)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficpulse.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the job's Parquet tables under ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored records of the access-log topic (``weblog_lines``)."""
    return read_table(spark, data_dir, "weblog_lines")


def request_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed requests of an earlier period (``request_archive``)."""
    return read_table(spark, data_dir, "request_archive")


def stats_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-second stats table as it stands (``stats_current``)."""
    return read_table(spark, data_dir, "stats_current")


def metric_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-metric values emitted by a running job (``metric_emissions``)."""
    return read_table(spark, data_dir, "metric_emissions")


def consumer_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit log of consumer positions on the topic (``consumer_offsets``)."""
    return read_table(spark, data_dir, "consumer_offsets")
