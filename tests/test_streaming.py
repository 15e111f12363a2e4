"""Streaming jobs: micro-batches and restarts give the batch result."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F
from alertflow.plans import alerts, feeds
from alertflow.sources.tables import read_table, spread_rows
from alertflow.streaming import jobs


def _split_folder(spark, source, target, parts=4, keep=None):
    """A copy of the small tables with alert_records split into files by
    arrival time; keep limits how many of the files are present."""
    os.makedirs(target, exist_ok=True)
    for name in ("net_intel", "prior_blocks", "siem_pages", "endpoint_lines"):
        shutil.copy(os.path.join(source, f"{name}.parquet"), os.path.join(target, f"{name}.parquet"))
    staging = os.path.join(target, "_staging")
    records = read_table(spark, source, "alert_records")
    records.repartitionByRange(parts, "received_at").sortWithinPartitions("received_at").write.parquet(staging)
    files = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    table = os.path.join(target, "alert_records.parquet")
    os.makedirs(table, exist_ok=True)
    for f in files[: keep if keep is not None else len(files)]:
        shutil.copy(os.path.join(staging, f), os.path.join(table, f))
    return files, staging, table


def test_stream_matches_batch_across_batches_and_restart(spark, small_folder, scratch_dir):
    folder = os.path.join(scratch_dir, "tables")
    files, staging, table = _split_folder(spark, small_folder, folder, parts=4, keep=2)
    out_root = os.path.join(scratch_dir, "stream")
    jobs.run_alert_stream(spark, folder, out_root, max_files_per_trigger=1)
    for f in files[2:]:
        shutil.copy(os.path.join(staging, f), os.path.join(table, f))
    jobs.run_alert_stream(spark, folder, out_root, max_files_per_trigger=1)
    streamed = jobs.stream_result(spark, out_root)
    batch = alerts.alert_outcomes(spark, small_folder)
    assert streamed.count() == batch.count()
    want = batch.select("id", F.array_join("actions_taken", ", ").alias("actions_taken"), "action_status")
    assert streamed.select("id", "actions_taken", "action_status").exceptAll(want).count() == 0
    assert spark.read.parquet(f"{out_root}/processed").select("batch_id").distinct().count() >= 2
    new_ips = {r["ip"] for r in jobs.stream_blocklist_table(spark, folder, out_root).filter(F.col("origin") == "new").collect()}
    assert new_ips == {r["ip"] for r in alerts.block_decisions(spark, small_folder).collect()}
    report = jobs.stream_run_report(spark, out_root).first()
    assert report["alerts_processed"] == batch.count() and report["errors"] == 0


def test_level_counts_and_cases_stream(spark, small_folder, scratch_dir):
    folder = os.path.join(scratch_dir, "tables")
    _split_folder(spark, small_folder, folder, parts=3)
    out_root = os.path.join(scratch_dir, "levels")
    jobs.run_level_count_stream(spark, folder, out_root, max_files_per_trigger=1)
    got = {r["risk_level"]: r["alerts"] for r in jobs.running_level_counts(spark, out_root).collect()}
    want = {r["risk_level"]: r["alerts"] for r in alerts.risk_level_counts(spark, small_folder).collect()}
    assert got == want
    cases_root = os.path.join(scratch_dir, "cases")
    jobs.run_siem_case_stream(spark, folder, cases_root)
    jobs.run_siem_case_stream(spark, folder, cases_root)
    streamed = spark.read.parquet(f"{cases_root}/cases").select("case_id", "alert_id")
    batch = feeds.feed_case_run(spark, small_folder).select("case_id", "alert_id")
    assert sorted(streamed.collect()) == sorted(batch.collect())


def test_stream_writes_response_tables(spark, small_folder, scratch_dir):
    out_root = os.path.join(scratch_dir, "responses")
    jobs.run_alert_stream(spark, small_folder, out_root)
    processed = spark.read.parquet(f"{out_root}/processed").count()
    assert spark.read.parquet(f"{out_root}/alert_log").count() == processed
    assert spark.read.parquet(f"{out_root}/monitoring").count() == processed
    assert spark.read.parquet(f"{out_root}/tickets").count() == alerts.incident_tickets(spark, small_folder).count()
    assert spark.read.parquet(f"{out_root}/outbox").count() == alerts.notification_outbox(spark, small_folder).count()
    audit_before = spark.read.parquet(f"{out_root}/audit").count()
    jobs.run_alert_stream(spark, small_folder, out_root)
    assert spark.read.parquet(f"{out_root}/audit").count() == audit_before


def test_a_backlog_of_small_files_is_one_batch(spark, small_folder, scratch_dir):
    folder = os.path.join(scratch_dir, "tables")
    _split_folder(spark, small_folder, folder, parts=5)
    out_root = os.path.join(scratch_dir, "levels")
    jobs.run_level_count_stream(spark, folder, out_root)
    assert spark.read.parquet(f"{out_root}/level_counts").select("batch_id").distinct().count() == 1
    got = {r["risk_level"]: r["alerts"] for r in jobs.running_level_counts(spark, out_root).collect()}
    assert got == {r["risk_level"]: r["alerts"] for r in alerts.risk_level_counts(spark, small_folder).collect()}


def test_rows_of_one_row_group_are_spread(spark, scratch_dir):
    path = os.path.join(scratch_dir, "one.parquet")
    spark.range(10_000).coalesce(1).write.parquet(path)
    held = spread_rows(spark.read.parquet(path)).groupBy(F.spark_partition_id()).count().collect()
    assert len(held) == spark.sparkContext.defaultParallelism
    assert sum(r["count"] for r in held) == 10_000
