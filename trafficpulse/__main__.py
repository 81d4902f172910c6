"""Run one job by name and write its result as Parquet.

    spark-submit --py-files trafficpulse.zip trafficpulse/__main__.py stats_backfill \\
        --data-dir /data/weblog --out /data/out/stats_backfill

(or ``python -m trafficpulse ...`` for a local session).  ``--list`` prints the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from trafficpulse.plans import archive, arrival_stats, event_stats, ingestion, monitoring, output, stream_jobs, visits

MODULES = (event_stats, arrival_stats, ingestion, archive, output, stream_jobs, visits, monitoring)
JOBS = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_")
    and function.__module__ == module.__name__
    and function.__code__.co_varnames[:2] == ("spark", "data_dir")
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="trafficpulse", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("--data-dir", help="folder holding the input tables as Parquet")
    parser.add_argument("--out", help="output folder (Parquet, overwritten)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in JOBS or not args.data_dir or not args.out:
        parser.error("give a known job, --data-dir and --out")
    spark = SparkSession.builder.appName(f"trafficpulse-{args.job}").getOrCreate()
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    JOBS[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
