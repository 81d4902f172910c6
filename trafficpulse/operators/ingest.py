"""Raw topic records to typed requests and a quarantine of rejects."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficpulse.functions import lines
from trafficpulse.functions.timecols import floor_to

RECORD_KEY = ("topic_partition", "msg_offset")


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per topic record: redelivered copies share partition and offset.

    Lines with the same text under another offset are producer retries and are kept.
    Shuffles once on the record key, which spreads evenly.
    """
    return records.dropDuplicates(list(RECORD_KEY))


def with_reject_reason(records: DataFrame) -> DataFrame:
    """Add ``reject_reason``: null for an accepted record, else the first failed test."""
    return records.withColumn("reject_reason", lines.reject_reason(F.col("value")))


def parse_records(records: DataFrame) -> DataFrame:
    """Typed requests of the accepted records; record position and arrival are kept.

    Works on streaming frames.  The input is not deduplicated here.
    """
    accepted = records.filter(lines.reject_reason(F.col("value")).isNull())
    return accepted.select(
        "topic_partition", "msg_offset", "arrival_ts", *lines.request_fields(F.col("value"))
    )


def reject_records(records: DataFrame) -> DataFrame:
    """Records the parser cannot accept, each with the first reason it fails."""
    return (
        with_reject_reason(records)
        .filter(F.col("reject_reason").isNotNull())
        .select("topic_partition", "msg_offset", "arrival_ts", "value", "reject_reason")
    )


def ingest_lines(records: DataFrame) -> DataFrame:
    """Typed request table: one row per distinct accepted record."""
    return parse_records(dedupe_records(records))


def ingest_rejects(records: DataFrame) -> DataFrame:
    """Quarantine table: one row per distinct rejected record.

    Copies of a record share its verdict, so rejects are filtered first and only they are
    deduplicated: the shuffle carries the few rejected records, not the whole topic.
    """
    return dedupe_records(reject_records(records))


def reject_counts(records: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Rejected records per arrival hour (UTC) and reason (each record once)."""
    return (
        ingest_rejects(records)
        .groupBy(floor_to(F.col("arrival_ts"), bucket_seconds).alias("hour"), "reject_reason")
        .agg(F.count(F.lit(1)).alias("rejects"))
    )


def split_records(records: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> tuple[DataFrame, DataFrame]:
    """Parsed requests and rejects of the same input, which is parsed once.

    Both are filters of one table.  ``keep`` caches it for a caller that writes both.
    """
    fields = lines.request_fields(F.col("value"))
    parsed = records.select("topic_partition", "msg_offset", "arrival_ts", "value",
                            lines.lacks_field(F.col("value")).alias("missing"), *fields)
    reason = lines.first_failure(F.col("missing"), F.col("ts"), F.col("response_code"))
    # Only the text of rejects is needed from here on.
    tagged = keep(parsed.withColumns({"reject_reason": reason, "value": F.when(reason.isNotNull(), F.col("value"))})
                  .drop("missing"))
    accepted = F.col("reject_reason").isNull()
    return (tagged.filter(accepted).drop("value", "reject_reason"),
            tagged.filter(~accepted).select("topic_partition", "msg_offset", "arrival_ts", "value", "reject_reason"))
