"""Content-addressed web archive: payloads stored once, record headers kept apart.

An archive folder holds two tables.  ``payloads`` has each distinct payload once, addressed by
its SHA-256.  ``headers`` has the exact WARC/1.1 header block of every record with that address.
Joining the two gives every original record back, byte for byte.  Of the records with one large
payload the one with the highest id is the response, and the others are revisits that refer to
it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _field(name: str, value: Column) -> Column:
    """One header line, or nothing for a null value; line breaks can't end the field early."""
    safe = F.regexp_replace(value.cast("string"), r"[\r\n]+", " ")
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit("\r\n")), F.lit(""))


def _record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))


def write_archive(pages: DataFrame, path: str, captured_at: str = "1970-01-01T00:00:00Z",
                  revisit_bytes: int = 1000, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html") -> None:
    """Write one WARC record per page to a new archive folder ``path``.

    The payload is the page in UTF-8, empty if null.  Payloads under ``revisit_bytes`` are all
    responses.  ``captured_at`` is the date the records carry.  Rows with a null id get records
    without an id, always responses; rows that share an id and a payload are alike.
    """
    payload = F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).cast("bigint").alias("page"), F.col(url_col).alias("url"),
                        payload.alias("payload")).withColumn("address", F.sha2("payload", 256))
    # Partial aggregation leaves each task one copy of a payload before anything is shuffled.
    rows.groupBy("address").agg(F.first("payload").alias("payload")).write.parquet(f"{path}/payloads")

    small = rows.select("page", "url", "address", F.sha1("payload").alias("sha1"), F.length("payload").alias("bytes"))
    newest = (small.where(F.col("bytes") >= revisit_bytes).groupBy("address").agg(F.max("page").alias("newest")))
    revisit = F.coalesce(F.col("page") < F.col("newest"), F.lit(False))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _record_id(F.col("page"))),
        _field("WARC-Date", F.lit(captured_at)),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Refers-To", F.when(revisit, _record_id(F.col("newest")))),
        _field("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        _field("Content-Type", F.when(~revisit, F.lit("text/html; charset=utf-8"))),
        _field("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("bytes"))),
        F.lit("\r\n"))
    (small.join(newest, "address", "left").select(F.encode(header, "UTF-8").alias("header"), "address")
     .write.parquet(f"{path}/headers"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Records of an archive, reconstructed and parsed from their headers.

    Columns: page_id, record_type, refers_to, url, payload (in full, for revisits too),
    payload_bytes, payload_digest (bare SHA-1, recomputed) and record (the bytes of the WARC
    record: header, then the payload unless a revisit, then two line ends).  A payload that no
    longer matches its address or its header's digest fails the read.
    """
    payloads = (
        spark.read.schema("address string, payload binary").parquet(f"{path}/payloads")
        .withColumn("actual", F.sha2("payload", 256))
        .withColumn("payload_digest", F.when(F.col("actual") == F.col("address"), F.sha1("payload"))
                    .otherwise(F.raise_error(F.concat(F.lit("archive payload is damaged: "), "address"))))
        .withColumn("payload_bytes", F.length("payload").cast("bigint")).drop("actual"))
    headers = (spark.read.schema("header binary, address string").parquet(f"{path}/headers")
               .withColumn("text", F.decode("header", "UTF-8")))

    def field(name: str, value: str = r"([^\r\n]*)") -> Column:
        found = F.regexp_extract("text", rf"\r\n{name}: {value}\r\n", 1)
        return F.when(found != "", found)

    records = headers.select(
        "header", "address",
        field("WARC-Record-ID", r"<urn:page:(-?\d+)>").cast("bigint").alias("page_id"),
        field("WARC-Type").alias("record_type"),
        field("WARC-Refers-To", r"<urn:page:(-?\d+)>").cast("bigint").alias("refers_to"),
        field("WARC-Target-URI").alias("url"),
        field("WARC-Payload-Digest", r"sha1:([0-9a-f]{40})").alias("stated"))
    body = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    digest = F.when(F.col("payload_digest") == F.col("stated"), F.col("payload_digest")).otherwise(
        F.raise_error(F.concat(F.lit("record and payload digests differ: "), "address")))
    return (records.join(payloads, "address")
            .select("page_id", "record_type", "refers_to", "url", "payload", "payload_bytes",
                    digest.alias("payload_digest"),
                    F.concat("header", body, F.lit(b"\r\n\r\n")).alias("record")))
