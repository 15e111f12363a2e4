"""The batch and stream jobs on empty input, in several runs and after changes."""

from __future__ import annotations

import os
import shutil

import pytest

from alertflow import schemas
from alertflow.functions import net, parsing
from alertflow.plans import alerts, runs
from alertflow.streaming import jobs

TABLES = ("alert_records", "net_intel", "prior_blocks")


@pytest.fixture()
def folder(spark, small_folder, scratch_dir):
    """Copies of the alert tables that a test may replace."""
    for name in TABLES:
        shutil.copyfile(os.path.join(small_folder, f"{name}.parquet"), os.path.join(scratch_dir, f"{name}.parquet"))
    return scratch_dir


@pytest.fixture()
def empty_folder(spark, folder, tmp_path):
    spark.createDataFrame([], schemas.ALERT_RECORD_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/alert_records.parquet")
    for name in TABLES[1:]:
        shutil.copyfile(os.path.join(folder, f"{name}.parquet"), f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_empty_input_gives_a_row_of_zeros(spark, empty_folder, scratch_dir):
    row = runs.run_alert_batch(spark, empty_folder, f"{scratch_dir}/batch").collect()
    assert len(row) == 1 and set(row[0]) == {0}


def test_later_runs_honour_earlier_blocks_and_retries_replace_their_rows(spark, folder, scratch_dir):
    out = f"{scratch_dir}/out"
    first = runs.run_alert_batch(spark, folder, out, "2025-07-01 00:00:00").first()
    again = runs.run_alert_batch(spark, folder, out, "2025-07-01 00:00:00").first()
    later = runs.run_alert_batch(spark, folder, out, "2025-07-02 00:00:00").first()
    assert first == again and first["new_block_rows"] > 0
    assert later["new_block_rows"] == 0 and later["processed"] == first["processed"]
    blocks = spark.read.parquet(f"{out}/blocklist")
    assert blocks.count() == blocks.select("ip").distinct().count() == first["new_block_rows"]
    assert spark.read.parquet(f"{out}/processed").count() == 2 * first["processed"]
    assert runs.run_report(spark, f"{out}/run_stats").first()["successful_runs"] == 2


def test_a_replaced_table_gives_fresh_results(spark, folder):
    before = alerts.triage_summary(spark, folder).first()
    path = os.path.join(folder, "alert_records.parquet")
    half = spark.createDataFrame(spark.read.parquet(path).limit(40).collect(), schemas.ALERT_RECORD_SCHEMA)
    half.coalesce(1).write.mode("overwrite").parquet(path)
    assert alerts.triage_summary(spark, folder).first() != before


def test_batches_without_rows_can_be_read(spark, scratch_dir):
    empty = spark.createDataFrame([], "case_id string")
    jobs._write_batch(empty, f"{scratch_dir}/cases", 0)
    assert spark.read.parquet(f"{scratch_dir}/cases").count() == 0


def test_a_final_line_feed_makes_addresses_and_times_invalid(spark):
    row = spark.createDataFrame([("45.33.9.9\n", "::1\n", "2025-06-01T00:00:00\n")], "a string, b string, c string")
    from pyspark.sql import functions as F

    got = row.select(net.is_ipv4(F.col("a")), F.col("b").rlike(net._IPV6_COMPRESSED), F.col("c").rlike(parsing.ISO_PATTERN)).first()
    assert tuple(got) == (False, False, False)
