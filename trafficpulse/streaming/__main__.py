"""Run the live stats job: access-log lines in, one stats row per second out.

    spark-submit --packages org.apache.spark:spark-sql-kafka-0-10_2.13:4.1.2 \\
        --py-files trafficpulse.zip trafficpulse/streaming/__main__.py \\
        --root /shared/stats-job --bootstrap-servers broker:9092 \\
        --db-driver pymysql --db host=db --db user=stats --db database=traffic

The database password is read from the environment variable STATS_DB_PASSWORD.
"""

from __future__ import annotations

import argparse
import os
import sys
from functools import partial

from pyspark.sql import SparkSession

from trafficpulse.config import DEFAULT_GROUP_ID, DEFAULT_TOPIC
from trafficpulse.session import ship_package
from trafficpulse.sources.sinks import UPSERT_STATEMENTS, open_connection, upsert_dbapi
from trafficpulse.sources.topic import file_records
from trafficpulse.streaming.arrival_job import run_stats_job


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="trafficpulse.streaming", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--root", required=True, help="shared folder for the stats, the state and the checkpoint")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--bootstrap-servers", help="Kafka brokers")
    source.add_argument("--records", help="folder of stored topic records (Parquet) to read instead")
    parser.add_argument("--topic", default=DEFAULT_TOPIC)
    parser.add_argument("--group-id", default=DEFAULT_GROUP_ID)
    parser.add_argument("--catch-up", action="store_true", help="stop once everything there has been read")
    parser.add_argument("--db-driver", help="DB-API module of a database that gets the rows too")
    parser.add_argument("--db", action="append", default=[], metavar="NAME=VALUE", help="connection option")
    parser.add_argument("--db-dialect", default="mysql", choices=sorted(UPSERT_STATEMENTS))
    parser.add_argument("--db-table", default="stats")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("trafficpulse-live").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    upsert = None
    if args.db_driver:
        ship_package(spark)
        options = dict(o.split("=", 1) for o in args.db)
        if "STATS_DB_PASSWORD" in os.environ:
            options["password"] = os.environ["STATS_DB_PASSWORD"]
        upsert = partial(upsert_dbapi, connect=partial(open_connection, args.db_driver, **options),
                         dialect=args.db_dialect, table=args.db_table)
    query = run_stats_job(
        spark, args.root, args.bootstrap_servers, args.topic, args.group_id,
        records=file_records(spark, args.records) if args.records else None,
        heartbeat=not (args.records or args.catch_up), available_now=args.catch_up, upsert=upsert)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
