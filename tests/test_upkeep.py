"""Upserting backfills into a stats folder and resuming from committed positions."""

import os

from pyspark.sql import functions as F

from tests.compare import frames_equal
from trafficpulse.operators import ingest
from trafficpulse.plans import archive, arrival_stats, event_stats, output
from trafficpulse.sources import sinks, tables
from trafficpulse.sources.request_table import RequestTable


def test_range_upsert_leaves_other_rows(spark, data_root, tmp_folder):
    d = os.path.join(data_root, "sf0.001")
    requests = RequestTable(f"{tmp_folder}/requests").write(tables.log_records(spark, d))
    folder = sinks.StatsFolder(f"{tmp_folder}/stats")
    current = tables.stats_table(spark, d)
    folder.upsert(current)
    start, end = output.default_range(spark, requests)
    table = output.backfill_range_into(spark, requests, folder, start, end)
    inside = (F.unix_seconds("ts") > start) & (F.unix_seconds("ts") <= end)
    ok, msg = frames_equal(table.filter(~inside).toPandas(), current.filter(~inside).toPandas())
    assert ok, msg
    ok, msg = frames_equal(table.filter(inside).toPandas(),
                           output.backfill_range(spark, requests, start, end).toPandas())
    assert ok, msg


def test_backfill_rerun_gives_same_table(spark, data_root, tmp_folder):
    d = os.path.join(data_root, "odd")
    records = tables.log_records(spark, d)
    requests, folder = RequestTable(f"{tmp_folder}/requests"), sinks.StatsFolder(f"{tmp_folder}/stats")
    first = output.backfill_into(spark, records, requests, folder).toPandas()
    again = output.backfill_into(spark, records, requests, folder).toPandas()
    ok, msg = frames_equal(first, again)
    assert ok, msg
    ok, msg = frames_equal(first, event_stats.stats_backfill(spark, d).toPandas())
    assert ok, msg


def test_range_reads_only_its_hours(spark, data_root, tmp_folder):
    requests = RequestTable(f"{tmp_folder}/requests").write(tables.log_records(spark, os.path.join(data_root, "odd")))
    start, end = output.default_range(spark, requests)
    everything, part = requests.requests(spark), requests.requests(spark, start * 1_000_000, end * 1_000_000)
    inside = (F.unix_micros("ts") >= start * 1_000_000) & (F.unix_micros("ts") < end * 1_000_000)
    assert part.count() == everything.where(inside).count() > 0
    hours = {path.split("hour=")[1].split("/")[0] for (path,) in part.select(F.input_file_name()).distinct().collect()}
    assert hours <= {str(h) for h in range(start // 3600, (end - 1) // 3600 + 1)}
    assert "PartitionFilters" in part._jdf.queryExecution().toString() and "(hour" in part._jdf.queryExecution().toString()


def test_archive_takes_each_record_once(spark, data_root, tmp_folder):
    d = os.path.join(data_root, "odd")
    requests = ingest.ingest_lines(tables.log_records(spark, d))
    older = requests.where("msg_offset % 3 > 0")
    held = archive.RequestArchive(f"{tmp_folder}/archive").start_with(tables.request_archive(spark, d))
    before = held.read(spark).count()
    for rows in (older, older, requests, requests):
        held.append(rows)
    ids = [r.seq for r in held.read(spark).select("seq").collect()]
    assert len(set(ids)) == len(ids) == before + requests.count()
    added = sorted(ids)[before:]
    assert added == list(range(added[0], added[0] + len(added)))


def test_later_offsets_are_not_compared_with_the_archive(spark, data_root, tmp_folder):
    d = os.path.join(data_root, "sf0.001")
    requests = ingest.parse_records(tables.log_records(spark, d))
    held = archive.RequestArchive(f"{tmp_folder}/archive").start_with(tables.request_archive(spark, d))
    new = held.missing(requests)
    assert len(new.collect()) == requests.count()
    final = new._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "Union" in final and "Exchange" not in final and "LeftAnti" not in final


def test_resume_writes_rows_then_commits(spark, data_root, tmp_folder):
    d = os.path.join(data_root, "sf0.001")
    records = tables.log_records(spark, d)
    offsets = tables.consumer_offsets(spark, d)
    log = f"{tmp_folder}/commits"
    offsets.write.parquet(log)
    folder = sinks.StatsFolder(f"{tmp_folder}/stats")
    table = arrival_stats.resume_and_commit(spark, records, offsets, folder, log)
    ok, msg = frames_equal(table.toPandas(), arrival_stats.stats_resume_from_offsets(spark, d).toPandas())
    assert ok, msg
    after = spark.read.parquet(log)
    others = offsets.filter(F.col("group_id") != "group_1")
    assert after.filter(F.col("group_id") != "group_1").exceptAll(others).count() == 0
    latest = arrival_stats.restart_positions(after).collect()
    ends = {r["topic_partition"]: r["m"] + 1 for r in
            records.groupBy("topic_partition").agg(F.max("msg_offset").alias("m")).collect()}
    assert {r["topic_partition"]: r["position"] for r in latest} == ends
