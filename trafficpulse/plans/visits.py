"""Reports on pages and visits from the archive of parsed requests, on the event clock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trafficpulse.functions.timecols import floor_div, floor_to, micros
from trafficpulse.operators.filters import is_error, is_section
from trafficpulse.sources import tables

# Sessions and pages are read in stretches of this length, so that even the busiest fit into tasks.
STRETCH_SECONDS = 60


def page_of(url: Column) -> Column:
    """The address without its query and fragment, otherwise as logged."""
    return F.regexp_replace(url, r"(?s)[?#].*$", "")


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.request_archive(spark, data_dir).dropDuplicates(["seq"])


def _stretch() -> Column:
    return floor_div(micros("ts"), STRETCH_SECONDS * 1_000_000)


def durations(requests: DataFrame) -> DataFrame:
    """Per session: first and last request, their number, and the longest pause between two."""
    inside = Window.partitionBy("session_id", "stretch").orderBy("us")
    along = Window.partitionBy("session_id").orderBy("stretch")
    stretches = (requests.select("session_id", micros("ts").alias("us"), _stretch().alias("stretch"))
                 .withColumn("pause", F.col("us") - F.lag("us").over(inside))
                 .groupBy("session_id", "stretch")
                 .agg(F.min("us").alias("first"), F.max("us").alias("last"), F.count("*").alias("n"), F.max("pause").alias("pause"))
                 .withColumn("pause", F.greatest("pause", F.col("first") - F.lag("last").over(along))))
    return (stretches.groupBy("session_id")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("requests"), F.max("pause").alias("pause"))
            .select("session_id", F.timestamp_micros("first").alias("first_ts"), F.timestamp_micros("last").alias("last_ts"),
                    "requests", floor_div(F.col("last") - F.col("first"), 1000).alias("duration_ms"),
                    floor_div(F.col("pause"), 1000).alias("longest_pause_ms")))


def report(requests: DataFrame, min_error_status: int = 400) -> DataFrame:
    """Requests, visitors, errors and response times per hour and page."""
    share = lambda p: F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY response_time)").cast("int")
    return (requests.groupBy(floor_to(F.col("ts"), 3600).alias("hour"), page_of(F.col("url")).alias("page"))
            .agg(F.count("*").alias("requests"), F.countDistinct("session_id").alias("sessions"),
                 F.count(F.when(F.col("response_code") >= min_error_status, 1)).alias("errors"),
                 share(0.5).alias("median_response_time"), share(0.95).alias("p95_response_time")))


def transitions(requests: DataFrame) -> DataFrame:
    """How often each page is followed by each other page within a session, and in how many."""
    rows = requests.select("session_id", _stretch().alias("stretch"), F.struct("ts", "seq", page_of(F.col("url")).alias("page")).alias("at"))
    inside = Window.partitionBy("session_id", "stretch").orderBy("at")
    along = Window.partitionBy("session_id").orderBy("stretch")
    steps = rows.select("session_id", F.col("at.page").alias("from_page"), F.lead("at").over(inside)["page"].alias("to_page"))
    ends = rows.groupBy("session_id", "stretch").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    between = ends.select("session_id", F.col("last.page").alias("from_page"), F.lead("first").over(along)["page"].alias("to_page"))
    return (steps.unionByName(between).where("to_page is not null")
            .groupBy("from_page", "to_page", "session_id").count()
            .groupBy("from_page", "to_page").agg(F.sum("count").alias("transitions"), F.count("*").alias("sessions")))


def outages(requests: DataFrame, least_failures: int = 2, min_error_status: int = 400) -> DataFrame:
    """Unbroken runs of failed requests to a page, with its first request after them.

    Copies of a request (same seq) count once.  Failures belong together if the page's next
    successful request is the same.
    """
    rows = (requests.select(page_of(F.col("url")).alias("page"), _stretch().alias("stretch"), micros("ts").alias("us"), "seq",
                            "session_id", is_error(F.col("response_code"), min_error_status).alias("failed"))
            .withColumn("success", F.when(~F.col("failed"), F.struct("us", "seq"))))
    back = Window.partitionBy("page", "stretch").orderBy(F.desc("us"), F.desc("seq"))
    failures = (rows.withColumn("recovery", F.last("success", ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, 0)))
                .withColumn("copy", F.lag("seq").over(back).eqNullSafe(F.col("seq")))
                .where("failed and not copy"))
    along = Window.partitionBy("page").orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    later = (rows.groupBy("page", "stretch").agg(F.min("success").alias("success"))
             .select("page", "stretch", F.last("success", ignorenulls=True).over(along).alias("later")))
    return (failures.join(later, ["page", "stretch"])
            .groupBy("page", F.coalesce("recovery", "later").alias("recovery"))
            .agg(F.min(F.struct("us", "seq")).alias("start"), F.max("us").alias("end"), F.count("*").alias("failures"),
                 F.countDistinct("session_id").alias("sessions"))
            .where(F.col("failures") >= least_failures)
            .select("page", F.col("start.seq").alias("first_seq"), F.timestamp_micros("start.us").alias("start_ts"),
                    F.timestamp_micros("end").alias("last_failure_ts"), F.timestamp_micros("recovery.us").alias("recovered_ts"),
                    "failures", "sessions"))


def medians(rows: DataFrame, key: str, value: str, width: int = 60_000) -> DataFrame:
    """Per key, the smallest value that at least half of its (non-null) whole numbers don't exceed.

    Numbers are first counted in blocks of ``width``; only the block that holds the median is
    looked into, so a key with very many values fills no task.
    """
    counts = (rows.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count("*").alias("n"))
              .withColumn("block", floor_div(F.col(value), width)))
    holds_middle = "2 * upto >= total and 2 * (upto - n) < total"
    blocks = (counts.groupBy(key, "block").agg(F.sum("n").alias("n"))
              .withColumn("upto", F.sum("n").over(Window.partitionBy(key).orderBy("block")))
              .withColumn("total", F.sum("n").over(Window.partitionBy(key)))
              .where(holds_middle).select(key, "block", "total", (F.col("upto") - F.col("n")).alias("before")))
    return (counts.join(blocks, [key, "block"])
            .withColumn("upto", F.col("before") + F.sum("n").over(Window.partitionBy(key, "block").orderBy(value)))
            .where(holds_middle).select(key, value))


def conversion(requests: DataFrame, prefix: str = "/sub") -> DataFrame:
    """Per landing page: sessions, how many reach a section of the site, and how long they take.

    Only the earliest requests of a session matter, so copies of a request change nothing.
    """
    us = micros("ts")
    visits = (requests.groupBy("session_id")
              .agg(F.min(F.struct(us.alias("us"), "seq", page_of(F.col("url")).alias("page"))).alias("first"),
                   F.min(F.when(is_section(F.col("url"), prefix), us)).alias("reached_us"))
              .select(F.col("first.page").alias("landing_page"),
                      floor_div(F.col("reached_us") - F.col("first.us"), 1000).alias("median_ms_to_sub")))
    return (visits.groupBy("landing_page").agg(F.count("*").alias("sessions"), F.count("median_ms_to_sub").alias("reached"))
            .join(medians(visits, "landing_page", "median_ms_to_sub"), "landing_page", "left"))


# ------------------------------------------------------------ (spark, data_dir) jobs

def session_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, first and last request, their number and the longest pause."""
    return durations(_requests(spark, data_dir))


def page_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly traffic per page: requests, visitors, errors, typical and slow response times."""
    return report(_requests(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How visitors move from page to page within their sessions."""
    return transitions(_requests(spark, data_dir))


def page_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which every request to a page failed, and how many visitors they hit."""
    return outages(tables.request_archive(spark, data_dir))


def sub_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which landing pages bring visitors to /sub, and how long they take to get there."""
    return conversion(tables.request_archive(spark, data_dir))
